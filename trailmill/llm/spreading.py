"""Skew-resistant joins and prefix sums, with helpers for staging DataFrames and limiting Arrow batch sizes."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.llm.arrays import CHUNK_BYTES
from trailmill.plans.frames import aggregate
from trailmill.plans.skew import get_shuffle_partitions
from trailmill.plans.workspace import stage, temporary_stage

# The JVM and the Python worker each hold several copies of a batch off-heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": f"{CHUNK_BYTES}b"}

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_CONF,
}

# A key is hot if its row count exceeds the average partition size divided by this value.
_BUCKETS_PER_PARTITION = 4
_MIN_BUCKET_ROWS = 32

Materializer = Callable[[DataFrame], DataFrame]


def use_small_batches(spark: SparkSession) -> None:
    """Use small Arrow batches for the rest of the session, including when the caller writes results."""
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches within the block, and restore the session configuration on exit."""
    with _temporary_conf(spark, SMALL_BATCH_CONF):
        yield


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared staging directory, and let Spark clean up the upstream shuffle files."""
    with _temporary_conf(rows.sparkSession, _STAGING_CONF):
        return stage(rows)


@contextmanager
def scratch_space() -> Iterator[Materializer]:
    """Yield a function like `settle` for large intermediate results. Its staging directories are deleted on exit."""
    with ExitStack() as stack:

        def materialize(rows: DataFrame) -> DataFrame:
            with _temporary_conf(rows.sparkSession, _STAGING_CONF):
                return stack.enter_context(temporary_stage(rows))

        yield materialize


@contextmanager
def _temporary_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in values.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def attach(
    rows: DataFrame, facts: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to the staged lookup table `facts`, which has one row per key, salting hot keys.

    `facts.n_rows` is the row count for each key. Rows of a hot key are hashed into salt buckets by the
    `spread_by` columns, and the lookup row is replicated per bucket. There are at most four hot keys per shuffle
    partition, which bounds the size of the broadcast hot-key list.
    """
    total = facts.selectExpr("coalesce(sum(n_rows), 0)").first()[0]
    bucket_rows = max(
        total // (_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)),
        _MIN_BUCKET_ROWS,
    )
    n_buckets = f"ceil(n_rows / {bucket_rows})"
    hot_keys = facts.where(f"n_rows > {bucket_rows}").selectExpr(
        key, f"{n_buckets} AS _lots"
    )
    salted = rows.join(F.broadcast(hot_keys), key, "left")
    salted = salted.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), coalesce(_lots, 1)) AS _lot"
    ).drop("_lots")
    replicated = facts.selectExpr(
        "*", f"explode(sequence(0, {n_buckets} - 1)) AS _lot"
    ).drop("n_rows")
    return salted.join(replicated, [key, "_lot"], how).drop("_lot")


def with_exclusive_prefix_sum(
    rows: DataFrame, keys: Sequence[str], hash_col: str, value: str, name: str
) -> DataFrame:
    """Add `name`, the exclusive prefix sum of `value` within each group of non-null `keys`, ordered by `hash_col`.

    `hash_col` is a 64-bit hash, so its leading bits split any group into balanced, ordered buckets without sampling.
    `rows` is read twice.
    """
    bits = get_shuffle_partitions(rows.sparkSession).bit_length()
    bucketed = rows.selectExpr("*", f"shiftright({hash_col}, {64 - bits}) AS _lot")
    bucket = [*keys, "_lot"]
    totals = aggregate(bucketed, bucket, f"sum({value}) AS _total")
    offsets = totals.selectExpr(
        *bucket, f"{_exclusive_prefix_sum_sql('_total', keys, '_lot')} AS _offset"
    )
    summed = bucketed.join(offsets, bucket).selectExpr(
        "*", f"_offset + {_exclusive_prefix_sum_sql(value, bucket, hash_col)} AS {name}"
    )
    return summed.drop("_lot", "_offset")


def _exclusive_prefix_sum_sql(value: str, keys: Sequence[str], order: str) -> str:
    return f"sum({value}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order} ROWS UNBOUNDED PRECEDING) - ({value})"
