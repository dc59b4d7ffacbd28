"""Helpers for building and comparing small test corpora."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Text = tuple[int | None, str | None]


def frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def make_documents_df(
    spark: SparkSession, rows: list[Text], *extra_columns: str
) -> DataFrame:
    """Create a `doc_id, text` DataFrame with extra columns whose names may collide with an operator's own."""
    return with_extra_columns(
        frame(spark, rows, "doc_id BIGINT, text STRING"), *extra_columns
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def table(location: str, name: str) -> list[dict]:
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def sorted_rows(rows: DataFrame | list) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def assert_matches_sql(df: DataFrame, location: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{location}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert sorted_rows(df) == sorted_rows(expected.fetchall())
