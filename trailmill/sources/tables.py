"""Read and write Parquet tables stored at `<location>/<name>.parquet`."""

import uuid
from functools import partial
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from trailmill.plans.frames import create_empty_df, run_concurrently
from trailmill.schemas import STORED_TABLES, column_names, get_table_schema
from trailmill.sources.filesystem import Check, Folder, write_atomically

# SQL statements can refer to the stored tables by their plural or singular names.
SINGULAR_NAMES = {
    "users": "User",
    "activities": "Activity",
    "trackpoints": "TrackPoint",
}

# Directory of changes that have been committed but not yet fully published by their jobs.
COMMIT_MARKER = "_committed"


class TableNotEmptyError(RuntimeError):
    """Raised when a job requires an empty target table but the table already has rows."""


def table_path(location: str, name: str) -> str:
    return f"{location}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table by name with its declared schema. Raise ValueError if the name is unknown."""
    return read_with_schema(spark, table_path(location, name), name)


def table_exists(spark: SparkSession, location: str, name: str) -> bool:
    return Folder(spark, table_path(location, name)).exists()


def read_table_or_empty(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table does not exist yet."""
    if table_exists(spark, location, name):
        return read_table(spark, location, name)
    return create_empty_df(spark, get_table_schema(name))


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files under `path` with the declared schema of the table `name`."""
    schema = get_table_schema(name)
    return (
        spark.read.schema(schema)
        .parquet(path, recursiveFileLookup=True)
        .selectExpr(*column_names(schema))
    )


def read_tracks(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Read the activities and trackpoints tables, the inputs to most analyses."""
    return read_table(spark, location, "activities"), read_table(
        spark, location, "trackpoints"
    )


def list_pending_commits(spark: SparkSession, location: str) -> list[str]:
    return [
        f"{location}/{COMMIT_MARKER}/{name}"
        for name in Folder(spark, f"{location}/{COMMIT_MARKER}").names()
    ]


def require_empty(spark: SparkSession, location: str, *names: str) -> None:
    """Raise TableNotEmptyError if any of the tables has rows, including committed rows that are not yet visible."""
    for base_path, name in product(
        [location, *list_pending_commits(spark, location)], names
    ):
        if (
            table_exists(spark, base_path, name)
            and not read_table(spark, base_path, name).isEmpty()
        ):
            raise TableNotEmptyError(
                f"{table_path(base_path, name)} already holds rows"
            )


def conform_to_schema(rows: DataFrame, name: str, *extra_exprs: str) -> DataFrame:
    """Select and cast the table's declared columns in schema order, followed by `extra_exprs`."""
    fields = (field.split() for field in get_table_schema(name).split(", "))
    return rows.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in fields),
        *extra_exprs,
    )


def create_table(
    rows: DataFrame, location: str, name: str, check: Check | None = None
) -> DataFrame:
    """Write a declared table atomically and return it. Fail if it has rows, so a rerun cannot duplicate data."""
    spark = rows.sparkSession
    path = table_path(location, name)
    require_empty(spark, location, name)
    write_atomically(
        conform_to_schema(rows, name), get_append_path(spark, path), check=check
    )
    return read_table(spark, location, name)


def get_append_path(spark: SparkSession, table_dir: str) -> str:
    """Return the rename target for an atomic append: a new subdirectory, or `table_dir` if it does not exist yet."""
    return (
        f"{table_dir}/added-{uuid.uuid4().hex}"
        if Folder(spark, table_dir).exists()
        else table_dir
    )


def write_result(
    rows: DataFrame,
    location: str,
    name: str,
    partition_by: str | None = None,
    check: Check | None = None,
) -> DataFrame:
    """Write a new table with any schema and read it back. Raise an error if the table already exists."""
    path = table_path(location, name)
    write_atomically(rows, path, partition_by, check)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def read_result(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table that has no declared schema, inferring the schema from its files."""
    return spark.read.parquet(table_path(location, name), recursiveFileLookup=True)


class StoredTables(NamedTuple):
    """The three tables that a load produces."""

    users: DataFrame
    activities: DataFrame
    trackpoints: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> Self:
        return cls(*(read_table(spark, location, name) for name in STORED_TABLES))

    @property
    def spark(self) -> SparkSession:
        return self.users.sparkSession

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()

    def create_at(self, location: str) -> Self:
        """Write all three tables to `location` and read them back. The target tables must be absent or empty."""
        require_empty(self.spark, location, *STORED_TABLES)
        writes = (
            partial(create_table, df, location, name)
            for name, df in self.by_name().items()
        )
        return type(self)(*run_concurrently(self.spark, writes))

    def sql(self, statement: str) -> DataFrame:
        """Register the tables as temp views and run a Spark SQL statement. Invalid SQL raises an error."""
        for name, df in self.by_name().items():
            df.createOrReplaceTempView(name)
            df.createOrReplaceTempView(SINGULAR_NAMES[name])
        return self.spark.sql(statement)
