"""Skew detection and salted joins for groups that are too large for one task.

Adaptive query execution splits skewed join partitions by byte size. It cannot split a window partition, and it
does not account for the quadratic growth of a many-to-many join. For both cases, group sizes are measured first,
so unskewed data keeps the regular plan. The thresholds only affect the plan, never the result.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.plans.frames import aggregate
from trailmill.plans.workspace import checkpoint
from trailmill.sources.filesystem import read_parquet_row_count

MAX_GROUP_ROWS_SETTING = "spark.trailmill.maxGroupRows"
MAX_PAIRING_ROWS_SETTING = "spark.trailmill.maxPairingRows"

MAX_BROADCAST_ROWS = 100_000

# Up to this many files, reading Parquet footers is faster than running a job to count rows per group.
MAX_FOOTERS = 16

_NON_EXPANDING_PLAN_NODES = {
    "Relation",
    "Project",
    "Filter",
    "Aggregate",
    "Window",
    "Sort",
}


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that one task may sort or hold."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "1000000"))


def get_max_pairing_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that one task may match in a many-to-many join."""
    return int(spark.conf.get(MAX_PAIRING_ROWS_SETTING, "2000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages that are compute-heavy relative to their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `n_rows` is small enough; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


@dataclass(frozen=True)
class HotGroups:
    """Groups that exceed a size limit. `table` holds their keys and row counts (`group_rows`)."""

    table: DataFrame
    keys: list[str]
    n_groups: int
    n_rows: int

    def inside(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.table, self.keys, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.table, self.keys, "left_anti")


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> HotGroups | None:
    """Return the groups with more than `limit` rows, or None if there are none. Keys must not be null."""
    if _is_small_parquet_scan(rows, limit):
        return None
    counts_df = aggregate(rows, keys, "count(*) AS group_rows").where(
        f"group_rows > {limit}"
    )
    # There are almost always few enough hot groups to collect to the driver, which takes a single job.
    collected = counts_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if not len(collected):
        return None
    if len(collected) <= MAX_BROADCAST_ROWS:
        broadcast_df = F.broadcast(
            rows.sparkSession.createDataFrame(collected, counts_df.schema)
        )
        return HotGroups(
            broadcast_df,
            list(keys),
            len(collected),
            sum(collected["group_rows"].to_pylist()),
        )
    counts_df = checkpoint(counts_df)
    return HotGroups(
        counts_df,
        list(keys),
        *counts_df.selectExpr("count(*)", "sum(group_rows)").first(),
    )


def _is_small_parquet_scan(rows: DataFrame, limit: int) -> bool:
    """Check whether the plan reads at most `limit` rows from a few Parquet files, with no join or generator.

    File size is not a reliable proxy for row count, because a regular track compresses extremely well.
    """
    files = rows.inputFiles()
    if not 0 < len(files) <= MAX_FOOTERS or not all(
        file.endswith(".parquet") for file in files
    ):
        return False
    plan_nodes = re.findall(
        r"^\W*(\w+)",
        rows._jdf.queryExecution().optimizedPlan().toString(),
        re.MULTILINE,
    )
    return (
        set(plan_nodes) <= _NON_EXPANDING_PLAN_NODES
        and sum(read_parquet_row_count(rows.sparkSession, file) for file in files)
        <= limit
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
    size: int | None = None,
) -> DataFrame:
    """Join to a staged lookup table with few rows per key. Broadcast it if small; otherwise salt the hot keys.

    The lookup table must be narrow. If it contains arrays, pass their total element count as `size`.
    """
    if (lookup_df.count() if size is None else size) <= MAX_BROADCAST_ROWS:
        return join_where(rows, F.broadcast(lookup_df), keys, condition, how)
    return salted_join(
        rows, lookup_df, keys, condition, how, get_max_group_rows(rows.sparkSession)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: str = "true",
    how: str = "inner",
    limit: int | None = None,
) -> DataFrame:
    """Run a many-to-many inner, left, semi or anti join, salting hot keys to spread them across tasks.

    A hot key's left rows are hashed into salt buckets of about `limit` rows; its right rows are replicated per bucket.
    `left` is evaluated more than once, so it should be cheap or checkpointed.
    """
    spark = left.sparkSession
    limit = limit or get_max_pairing_rows(spark)
    hot_groups = find_hot_groups(left, keys, limit)
    if hot_groups is None:
        return join_where(left, right, keys, condition, how)
    n_salts_expr = f"coalesce(ceil(group_rows / {limit}), 1)"
    salted_left = left.join(hot_groups.table, hot_groups.keys, "left").selectExpr(
        *left.columns,
        f"pmod(xxhash64({', '.join(left.columns)}), {n_salts_expr}) AS _lot",
    )
    replicated_right = right.join(hot_groups.table, hot_groups.keys, "left").selectExpr(
        *right.columns, f"explode(sequence(0, {n_salts_expr} - 1)) AS _lot"
    )
    salted_keys = [*keys, "_lot"]
    salted_left = salted_left.repartition(get_shuffle_partitions(spark), *salted_keys)
    return join_where(salted_left, replicated_right, salted_keys, condition, how).drop(
        "_lot"
    )


def join_where(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on `keys` with an additional SQL condition. Non-key column names must differ between the sides."""
    aliases = {key: f"_right_{key}" for key in keys}
    key_condition = " AND ".join(f"{key} = {alias}" for key, alias in aliases.items())
    joined_df = left.join(
        right.withColumnsRenamed(aliases),
        F.expr(f"{key_condition} AND ({condition})"),
        how,
    )
    return joined_df.drop(*aliases.values())
