"""The train/test split shared by all models."""

from pyspark.sql import DataFrame

from trailmill.plans.skew import get_shuffle_partitions

# Hold out whole days, so that duplicate trips and trips taken together cannot leak across the split.
HELD_OUT = "day(start_date_time) IN (5, 10, 15, 20, 25, 30)"

ROLE = "CASE WHEN actual_mode IS NULL THEN 'unlabelled' WHEN held_out THEN 'test' ELSE 'train' END"


def order_deterministically(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort by `keys` for reproducible training, since seeded estimators sample by row position."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
