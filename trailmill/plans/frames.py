"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

CONCURRENT_ACTIONS = 6


def aggregate(
    df: DataFrame, keys: Sequence[str | Column], *agg_exprs: str
) -> DataFrame:
    """Group by `keys` and evaluate the given SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


def suffix_columns(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append `_<suffix>` to every column name not in `exclude`, to disambiguate one side of a self-join."""
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )


def symmetrize_pairs(df: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Emit each row twice, the second time with the two columns swapped. Unlike a union, this scans `df` once."""
    other_columns = [
        name for name in df.columns if name not in (left_column, right_column)
    ]
    swapped = (
        f"struct({right_column} AS {left_column}, {left_column} AS {right_column})"
    )
    return df.selectExpr(
        f"inline(array(struct({left_column}, {right_column}), {swapped}))",
        *other_columns,
    )


def with_columns_no_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Add expensive SQL columns while blocking predicate pushdown for later filters on them.

    Spark inlines a column's expression into every filter that it pushes down, and evaluates each copy. It
    does not push filters through a generator, so the columns are produced by a single-row generator.
    """
    return df.selectExpr("*", f"inline(array(struct({', '.join(columns)})))")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
