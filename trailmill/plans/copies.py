"""Deduplication for similarity joins: compare one canonical item per set of duplicates, then expand the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trailmill.plans.frames import aggregate, suffix_columns
from trailmill.plans.skew import salted_join
from trailmill.plans.workspace import stage


def fingerprint_expr(*columns: str) -> str:
    """Return a SQL aggregate that computes an order-independent hash of a group's rows."""
    return f"sum(CAST(xxhash64({', '.join(columns)}) AS DECIMAL(28)))"


def with_canonical_id(items: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Add `original`, the minimum `item` among rows with the same `dedup_keys`. The keys must be non-null."""
    return items.join(
        aggregate(items, dedup_keys, "min(item) AS original"), list(dedup_keys)
    )


def expand_pairs(
    pairs: DataFrame, items: DataFrame, duplicate_metric_expr: str
) -> DataFrame:
    """Expand canonical pairs `original_a, original_b, <metric>` into item pairs, each once in arbitrary order.

    Duplicates of the same canonical item are also paired, with `duplicate_metric_expr` as their metric. The
    columns of `items` are returned with `_a` and `_b` suffixes.
    """
    duplicated_ids = items.where("item != original").select("original").distinct()
    pairs = pairs.unionByName(
        duplicated_ids.selectExpr(
            "original AS original_a", "original AS original_b", duplicate_metric_expr
        )
    )
    left_expanded = stage(
        salted_join(suffix_columns(items, "a"), pairs, ["original_a"])
    )
    return salted_join(
        left_expanded,
        suffix_columns(items, "b"),
        ["original_b"],
        "original_a != original_b OR item_a < item_b",
    )
