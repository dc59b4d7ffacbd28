"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.skew import find_hot_groups, get_max_group_rows
from trailmill.plans.workspace import checkpoint


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str, median_of: str, name: str
) -> DataFrame:
    """Run `aggregate` and add the exact median of the non-null column `median_of` as `name`.

    Spark's `median` holds a group's values in memory, so hot groups are ranked in slices instead.
    """
    df = checkpoint(df)
    median_expr = f"median({median_of}) AS {name}"
    hot_groups = find_hot_groups(df, keys, get_max_group_rows(df.sparkSession))
    if hot_groups is None:
        return aggregate(df, keys, *agg_exprs, median_expr)

    histogram = checkpoint(
        aggregate(hot_groups.inside(df), [*keys, median_of], "count(*) AS n_equal")
    )
    cumulative_counts = (
        OrderedGroups.per_group(histogram, keys, [median_of])
        .with_running_sum(n_up_to="n_equal")
        .rows
    )
    middle_values = cumulative_counts.join(hot_groups.table, hot_groups.keys).where(
        "group_rows BETWEEN 2 * (n_up_to - n_equal) AND 2 * n_up_to"
    )
    medians = aggregate(middle_values, keys, f"avg({median_of}) AS {name}").unionByName(
        aggregate(hot_groups.outside(df), keys, median_expr)
    )
    return aggregate(df, keys, *agg_exprs).join(medians, hot_groups.keys)
