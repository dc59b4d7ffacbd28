"""ID uniqueness checks that avoid a full shuffle.

A run of rows whose IDs increase in step with their scan positions cannot contain duplicates. Tables written in
ID order consist of a few such runs, about one per file, and the scan aggregates each to its min and max ID.
Duplicates can then occur only where two runs overlap.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.plans.frames import aggregate
from trailmill.plans.skew import broadcast_if_small
from trailmill.plans.workspace import stage

# Runs are split into blocks of 2^16 IDs, so overlaps can be detected per block without a global sort.
_BLOCK_BITS = 16

# Overlap detection shuffles two rows per run, so it is only worthwhile for sufficiently long runs.
_MIN_MEAN_RUN_LENGTH = 4
_SAMPLE_ROWS = 10_000


def prefilter_for_duplicate_check(df: DataFrame, key: str) -> DataFrame:
    """Apply `find_duplicate_candidates` if the first rows have runs of consecutive IDs; otherwise return all rows.

    Intended for tables of unknown layout. Both results include every duplicate, so the sample only affects cost.
    """
    sample_ids = [value for (value,) in df.select(key).dropna().take(_SAMPLE_ROWS)]
    n_runs = np.count_nonzero(np.diff(sample_ids) != 1) + 1
    return (
        find_duplicate_candidates(df, key)
        if len(sample_ids) >= _MIN_MEAN_RUN_LENGTH * n_runs
        else df
    )


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` falls where runs overlap. These include every row with a duplicate ID.

    The result is correct for any row order, but the order of `df` must be deterministic across reads.
    """
    block_expr = f"shiftright({key}, {_BLOCK_BITS})"
    run_ids_df = df.where(f"{key} IS NOT NULL").selectExpr(
        f"{key} AS key",
        f"{block_expr} AS _block",
        f"pmod({key}, {2**_BLOCK_BITS}) - monotonically_increasing_id() AS run",
    )
    runs_df = aggregate(
        run_ids_df, ["_block", "run"], "min(key) AS low", "max(key) AS high"
    )
    preceding_window = "PARTITION BY _block ORDER BY low, high ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    ranges_df = aggregate(
        runs_df, ["_block", "low", "high"], "count(*) AS n"
    ).selectExpr("*", f"IF(n > 1, high, max(high) OVER ({preceding_window})) AS reach")
    overlaps_df = aggregate(
        ranges_df.where("low <= reach"),
        ["_block"],
        "min(low) _low",
        "max(least(high, reach)) _high",
    )
    overlaps_df = stage(overlaps_df)
    if not (n_overlaps := overlaps_df.count()):
        return df.limit(0)
    in_overlap = F.expr(f"{block_expr} = _block AND {key} BETWEEN _low AND _high")
    return df.join(broadcast_if_small(overlaps_df, n_overlaps), in_overlap, "left_semi")
