"""Stored tables in the Spark catalog, bucketed by activity.

Nearly every analysis sorts track points within each activity and joins them to activities. Bucketing both tables
by activity ID lets Spark do this without a shuffle, so points are shuffled once on write instead of once per job.
"""

from pyspark.sql import SparkSession

from trailmill.schemas import STORED_TABLES
from trailmill.sources.tables import StoredTables, conform_to_schema, table_path

# Sort columns for each table; the first is also the bucketing column.
LAYOUTS = {"users": ["id"], "activities": ["id"], "trackpoints": ["activity_id", "id"]}


def save_bucketed(
    tables: StoredTables, database: str, n_buckets: int, location: str | None = None
) -> StoredTables:
    """Create bucketed tables in `database`, stored at `location` or in the warehouse directory.

    Each bucket is read by one task, so choose `n_buckets` to give about 1 GB of track points per bucket.
    Raises an error if a table already exists.
    """
    tables.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
    )
    for name, df in tables.by_name().items():
        sort_cols = LAYOUTS[name]
        writer = (
            conform_to_schema(df, name)
            .repartition(n_buckets, sort_cols[0])
            .write.bucketBy(n_buckets, sort_cols[0])
            .sortBy(*sort_cols)
        )
        if location:
            writer = writer.option("path", table_path(location, name))
        writer.saveAsTable(f"{database}.{name}", format="parquet")
    return read_database(tables.spark, database)


def read_database(spark: SparkSession, database: str) -> StoredTables:
    return StoredTables(*(spark.table(f"{database}.{name}") for name in STORED_TABLES))
