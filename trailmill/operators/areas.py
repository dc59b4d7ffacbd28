"""Find users who visit similar sets of map cells, whether or not they ever meet."""

import math

from pyspark.sql import DataFrame

from trailmill.functions.geo import COORDINATES_IN_RANGE
from trailmill.operators.maps import CELL_KEYS, CELL_EXPRS
from trailmill.plans.copies import expand_pairs, fingerprint_expr, with_canonical_id
from trailmill.plans.frames import aggregate, suffix_columns
from trailmill.plans.skew import lookup_join, salted_join
from trailmill.plans.workspace import checkpoint, stage

HASHES_PER_BAND = 4


def find_similar_users(
    activities: DataFrame,
    points: DataFrame,
    min_jaccard: float = 0.5,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Return user pairs whose areas (sets of visited cells) have a Jaccard index of at least `min_jaccard`.

    MinHash LSH generates candidate pairs, which are then verified exactly. A pair at the threshold is missed
    with probability `miss_rate`, more similar pairs far less often, and identical areas never.
    """
    if not (0 < min_jaccard < 1 and 0 < miss_rate < 1):
        raise ValueError("min_jaccard and miss_rate must lie strictly between 0 and 1")
    activity_cells = (
        points.where(COORDINATES_IN_RANGE)
        .selectExpr("activity_id", *CELL_EXPRS)
        .distinct()
    )
    users = activities.selectExpr("id AS activity_id", "user_id AS item")
    user_cells = checkpoint(
        activity_cells.join(users, "activity_id").select("item", *CELL_KEYS).distinct()
    )
    fingerprints = aggregate(
        user_cells,
        ["item"],
        "count(*) AS n_cells",
        f"{fingerprint_expr(*CELL_KEYS)} AS shape",
    )
    areas = stage(with_canonical_id(fingerprints, ["n_cells", "shape"]))
    canonical_cells = user_cells.join(areas.where("item = original"), "item")

    n_bands = math.ceil(
        math.log(miss_rate) / math.log(1 - min_jaccard**HASHES_PER_BAND)
    )
    buckets = checkpoint(_compute_lsh_buckets(canonical_cells, n_bands))
    candidates = salted_join(
        suffix_columns(buckets, "a", ["bucket"]),
        suffix_columns(buckets, "b", ["bucket"]),
        ["bucket"],
        f"original_a < original_b AND least(n_cells_a, n_cells_b) / greatest(n_cells_a, n_cells_b) >= {min_jaccard}D",
    )
    similar_pairs = _compute_jaccard(
        candidates.drop("bucket").distinct(), canonical_cells
    ).where(f"jaccard >= {min_jaccard}D")
    return expand_pairs(
        similar_pairs, areas.select("item", "original"), "1D AS jaccard"
    ).selectExpr(
        "least(item_a, item_b) AS user_a",
        "greatest(item_a, item_b) AS user_b",
        "jaccard",
    )


def _compute_lsh_buckets(cells: DataFrame, n_bands: int) -> DataFrame:
    """Return one LSH bucket per area and band. Two areas share a bucket if all of the band's MinHash values match."""
    minhash_exprs = ", ".join(
        f"min(xxhash64(band, {seed}, cell_y, cell_x))"
        for seed in range(HASHES_PER_BAND)
    )
    banded = cells.selectExpr("*", f"explode(sequence(1, {n_bands})) AS band")
    return aggregate(
        banded, ["original", "n_cells", "band"], f"xxhash64({minhash_exprs}) AS bucket"
    ).drop("band")


def _compute_jaccard(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute each pair's Jaccard index, using a 64-bit mask per 8x8 tile to avoid collecting areas into arrays."""
    tiled = cells.selectExpr(
        "original",
        "shiftright(cell_y, 3) AS tile_y",
        "shiftright(cell_x, 3) AS tile_x",
        "shiftleft(1L, 8 * (cell_y & 7) + (cell_x & 7)) AS bit",
    )
    tile_keys = ["tile_y", "tile_x"]
    masks = stage(aggregate(tiled, ["original", *tile_keys], "bit_or(bit) AS mask"))
    left_masks = salted_join(
        checkpoint(pairs), suffix_columns(masks, "a", tile_keys), ["original_a"]
    )
    mask_pairs = lookup_join(
        left_masks, suffix_columns(masks, "b", tile_keys), ["original_b", *tile_keys]
    )
    intersections = aggregate(
        mask_pairs, pairs.columns, "sum(bit_count(mask_a & mask_b)) AS n_shared"
    )
    return intersections.selectExpr(
        "original_a",
        "original_b",
        "n_shared / (n_cells_a + n_cells_b - n_shared) AS jaccard",
    )
