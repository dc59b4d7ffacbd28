"""Find trips that follow the same route, regardless of when they were recorded."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailmill.functions.geo import (
    AXES,
    EARTH_RADIUS_METERS,
    COORDINATES_IN_RANGE,
    XYZ_COLUMNS,
    distance_meters,
    to_ecef,
)
from trailmill.functions.grid import TOLERANCE, Axis, Grid, bounding_box
from trailmill.functions.vectors import chord_meters, positions
from trailmill.operators.tracks import owners, get_track_endpoints
from trailmill.plans.copies import expand_pairs, fingerprint_expr, with_canonical_id
from trailmill.plans.frames import aggregate, suffix_columns
from trailmill.plans.skew import (
    get_max_pairing_rows,
    get_shuffle_partitions,
    salted_join,
)
from trailmill.plans.sorted_groups import map_sorted_groups
from trailmill.plans.workspace import checkpoint, stage
from trailmill.schemas import column_names

_PAIR_KEYS = ["original_a", "original_b"]
_ENDPOINTS = ("first", "last")

# With six axes, this cell size replicates each route summary about six times.
CELL_SIZE_IN_RADII = 6

# Distance matrices are computed in batches of about this many entries, so they fit in the CPU cache.
MATRIX_ENTRIES = 30_000

# Approximate size of a block of routes, measured in full track chunks.
PIECES_PER_BLOCK = 8

# Number of sample points per route checked against all its candidates before the full comparison.
PROBES = 4

_CHORD_SCHEMA = (
    "original_a BIGINT, original_b BIGINT, piece BIGINT, position BIGINT, chord DOUBLE"
)


def find_similar_routes(
    activities: DataFrame, points: DataFrame, max_meters: float = 200.0
) -> DataFrame:
    """Return all pairs of trips whose starts, ends and full tracks (by Hausdorff distance) are within `max_meters`.

    Identical tracks are deduplicated before comparison. Candidate pairs are found from compact summaries, and
    only their points are shuffled for the full comparison.
    """
    summaries = get_track_endpoints(
        points.selectExpr("*", *XYZ_COLUMNS),
        *bounding_box(AXES),
        f"{fingerprint_expr('lat', 'lon')} AS shape",
    )
    summaries = summaries.where("n_points >= 2").drop(
        "first_date_time", "last_date_time"
    )
    with_users = checkpoint(
        summaries.join(owners(activities), "activity_id").withColumnRenamed(
            "activity_id", "item"
        )
    )
    trips = stage(
        with_canonical_id(
            with_users, ["shape", "first_lat", "first_lon", "last_lat", "last_lon"]
        )
    )
    routes = trips.where("item = original").drop("item", "user_id", "shape")

    routes = _with_block_counts(routes, max_meters)
    candidates = stage(_find_candidate_pairs(routes, max_meters))
    similar_pairs = _compute_hausdorff_distances(candidates, points, max_meters).where(
        f"hausdorff_meters <= {max_meters}D"
    )
    return expand_pairs(
        similar_pairs,
        trips.select("item", "original", "user_id"),
        "0D AS hausdorff_meters",
    ).selectExpr(
        "least(item_a, item_b) AS activity_a",
        "greatest(item_a, item_b) AS activity_b",
        "user_id_a = user_id_b AS same_user",
        "hausdorff_meters",
    )


def _build_grid(max_meters: float) -> Grid:
    coords = [
        coord
        for end in _ENDPOINTS
        for coord in to_ecef(f"{end}_lat", f"{end}_lon").values()
    ]
    return Grid(
        [Axis(coord, CELL_SIZE_IN_RADII * max_meters, max_meters) for coord in coords]
    )


def _with_block_counts(routes: DataFrame, max_meters: float) -> DataFrame:
    """Add the grid cell of a route's endpoints (`area`), its `n_blocks`, and the route's chunk count (`n_pieces`)."""
    chunk_size = get_max_pairing_rows(routes.sparkSession)
    with_area = _build_grid(max_meters).home(routes).withColumnRenamed("cell", "area")
    areas = aggregate(
        with_area,
        ["area"],
        f"ceil(sum(n_points) / {chunk_size * PIECES_PER_BLOCK}) AS n_blocks",
    )
    return stage(
        with_area.join(stage(areas), "area").selectExpr(
            "*", f"ceil(n_points / {chunk_size}) AS n_pieces"
        )
    )


def _find_candidate_pairs(routes: DataFrame, max_meters: float) -> DataFrame:
    """Pair routes with close endpoints and bounding boxes. Box bounds differ by at most the Hausdorff distance."""
    grid = _build_grid(max_meters)
    bbox_columns = [f"{axis}_{bound}" for axis in AXES for bound in ("low", "high")]
    conditions = [
        "original_a < original_b",
        *(
            f"abs({name}_a - {name}_b) <= {max_meters + TOLERANCE}D"
            for name in bbox_columns
        ),
        *(
            f"{distance_meters(f'{end}_lat_a', f'{end}_lon_a', f'{end}_lat_b', f'{end}_lon_b')} <= {max_meters}D"
            for end in _ENDPOINTS
        ),
    ]
    indexed = suffix_columns(grid.home(routes), "a", ["cell"])
    probes = suffix_columns(grid.within_reach(routes), "b", ["cell"])
    columns = (
        f"{name}_{side}"
        for name in ("original", "area", "n_blocks", "n_pieces")
        for side in "ab"
    )
    return salted_join(indexed, probes, ["cell"], " AND ".join(conditions)).select(
        *columns
    )


def _compute_hausdorff_distances(
    pairs: DataFrame, points: DataFrame, max_meters: float
) -> DataFrame:
    """Compute the Hausdorff distance of each pair, dropping pairs found to exceed `max_meters`.

    Long tracks are hashed into chunks, and chunks into blocks. Each pair of blocks forms a tile, which receives
    its candidate pairs as IDs and each chunk's points only once.
    """
    for side in "ab":
        pairs = pairs.selectExpr(
            "*", f"explode(sequence(0, n_pieces_{side} - 1)) AS piece_{side}"
        )
    block_keys = (
        f"area_{side}, pmod(xxhash64(original_{side}, piece_{side}), n_blocks_{side})"
        for side in "ab"
    )
    pairs = pairs.selectExpr("*", f"xxhash64({', '.join(block_keys)}) AS tile")
    stack_args = ", ".join(
        f"original_{side}, n_pieces_{side}, piece_{side}" for side in "ab"
    )
    tile_chunks = stage(
        pairs.selectExpr(
            "tile", f"stack(2, {stack_args}) AS (activity_id, n_pieces, piece)"
        ).distinct()
    )

    candidate_points = points.where(COORDINATES_IN_RANGE).join(
        tile_chunks.select("activity_id", "n_pieces").distinct(), "activity_id"
    )
    chunks = aggregate(
        candidate_points.selectExpr("*", "pmod(xxhash64(lat, lon), n_pieces) AS piece"),
        ["activity_id", "piece"],
        "sort_array(collect_set(struct(lat, lon))) AS path",
    )
    paths = tile_chunks.join(chunks, ["activity_id", "piece"]).selectExpr(
        "tile", "activity_id AS original_a", "piece AS piece_a", "n_pieces", "path"
    )
    tile_rows = paths.unionByName(
        pairs.select("tile", *_PAIR_KEYS, "piece_a", "piece_b"),
        allowMissingColumns=True,
    )
    limit = chord_meters(max_meters) + TOLERANCE
    n_partitions = get_shuffle_partitions(points.sparkSession)
    compute_chords = partial(_compute_nearest_chords, limit=limit)
    chords = map_sorted_groups(
        tile_rows, ["tile"], "original_a", compute_chords, _CHORD_SCHEMA, n_partitions
    )
    nearest_chords = aggregate(
        chords, [*_PAIR_KEYS, "piece", "position"], "min(chord) AS chord"
    )
    hausdorff_chords = aggregate(
        nearest_chords, _PAIR_KEYS, "max(chord) AS chord"
    ).where(f"chord <= {limit}D")
    diameter = 2 * EARTH_RADIUS_METERS
    return hausdorff_chords.selectExpr(
        *_PAIR_KEYS, f"{diameter}D * asin(chord / {diameter}D) AS hausdorff_meters"
    )


def _compute_nearest_chords(
    batch: pa.RecordBatch, bounds: np.ndarray, limit: float
) -> pa.RecordBatch:
    """Compute the chord distance from each point in a chunk to its nearest neighbour in the paired chunk.

    If the paired chunk is a whole track, those distances are final, so only the maximum is kept. Chunks of
    `original_b` are numbered from -1 downwards.
    """
    columns = ("original_a", "piece_a", "original_b", "piece_b", "n_pieces")
    rows = list(zip(*(batch[name].to_pylist() for name in columns)))
    paths = batch["path"]
    xyz = positions(*paths.flatten().flatten())
    offsets = np.r_[0, np.cumsum(paths.value_lengths().fill_null(0))]
    results = []
    for start, stop in pairwise(bounds):
        chunks, candidates = {}, defaultdict(list)
        for i in range(start, stop):
            if rows[i][4]:
                chunks[rows[i][:2]] = _TrackChunk(
                    *rows[i][:2], rows[i][4] == 1, xyz[offsets[i] : offsets[i + 1]]
                )
            else:
                candidates[rows[i][:2]].append(rows[i][2:4])
        for key in candidates.keys() & chunks.keys():
            results += _compare_chunks(
                chunks[key],
                [chunks[other] for other in candidates[key] if other in chunks],
                limit,
            )
    dtypes = [pa.int64()] * 4 + [pa.float64()]
    arrays = [
        pa.array([row[i] for row in results], dtype) for i, dtype in enumerate(dtypes)
    ]
    return pa.record_batch(arrays, column_names(_CHORD_SCHEMA))


class _TrackChunk(NamedTuple):
    route: int
    number: int
    is_whole: bool
    xyz: np.ndarray


def _compare_chunks(
    chunk: _TrackChunk, candidates: list[_TrackChunk], limit: float
) -> Iterator[tuple]:
    """Yield `_CHORD_SCHEMA` rows for each candidate, pruning whole tracks further than `limit` from a sample point."""
    if not candidates:
        return
    lower_bounds = _compute_nearest_distances(
        chunk.xyz[:: len(chunk.xyz) // PROBES + 1], candidates
    )[0].max(axis=0)
    pruned = [
        other.is_whole and lower_bound > limit
        for other, lower_bound in zip(candidates, lower_bounds.tolist())
    ]
    yield from (
        (chunk.route, other.route, chunk.number, 0, math.inf)
        for other in compress(candidates, pruned)
    )
    if not (
        candidates := [
            other for other, is_pruned in zip(candidates, pruned) if not is_pruned
        ]
    ):
        return
    forward, backward, offsets = _compute_nearest_distances(chunk.xyz, candidates)
    max_forward = forward.max(axis=0).tolist()
    max_backward = np.maximum.reduceat(backward, offsets[:-1]).tolist()
    for i, other in enumerate(candidates):
        forward_chords = [max_forward[i]] if other.is_whole else forward[:, i].tolist()
        backward_chords = (
            [max_backward[i]]
            if chunk.is_whole
            else backward[offsets[i] : offsets[i + 1]].tolist()
        )
        for chunk_id, chords in (
            (chunk.number, forward_chords),
            (~other.number, backward_chords),
        ):
            yield from (
                (chunk.route, other.route, chunk_id, *entry)
                for entry in enumerate(chords)
            )


def _compute_nearest_distances(
    points: np.ndarray, chunks: list[_TrackChunk]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return nearest distances from `points` to each chunk and from each chunk point back, plus the chunk offsets."""
    offsets = np.cumsum([0, *(len(chunk.xyz) for chunk in chunks)])
    chunk_coords = np.ascontiguousarray(
        np.concatenate([chunk.xyz for chunk in chunks]).T
    )
    forward = []
    backward = np.full(offsets[-1], np.inf)
    batch_size = MATRIX_ENTRIES // offsets[-1] + 1
    for start in range(0, len(points), batch_size):
        squared_distances = sum(
            np.square(a[:, None] - b)
            for a, b in zip(points[start : start + batch_size].T, chunk_coords)
        )
        forward.append(np.minimum.reduceat(squared_distances, offsets[:-1], axis=1))
        np.minimum(backward, squared_distances.min(axis=0), out=backward)
    return np.sqrt(np.concatenate(forward)), np.sqrt(backward), offsets
