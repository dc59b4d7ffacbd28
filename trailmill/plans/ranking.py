"""Distributed row ranking that does not require a whole group to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trailmill.plans.frames import aggregate
from trailmill.plans.skew import broadcast_if_small
from trailmill.plans.workspace import stage


def with_rank(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based `rank` by `order_by` within each group of non-null `keys`, and the group size `n_ranked`.

    Rows are range-partitioned, sorted and staged with their positions. Rank offsets then come from one row per
    partition and group, which avoids shuffling the data again. Ties are broken arbitrarily. `df` is read twice.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = stage(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() _place",
        )
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets = aggregate(
        indexed, [*keys, "_range"], "min(_place) AS _first", "count(*) AS _n"
    ).selectExpr(
        *keys,
        "_range",
        f"sum(_n) OVER ({partition_clause} ORDER BY _range) - _n - _first AS _shift",
        f"sum(_n) OVER ({partition_clause}) AS n_ranked",
    )
    offsets = stage(offsets)
    with_offsets = indexed.join(
        broadcast_if_small(offsets, offsets.count()), [*keys, "_range"]
    )
    return with_offsets.selectExpr(*df.columns, "_place + _shift AS rank", "n_ranked")
