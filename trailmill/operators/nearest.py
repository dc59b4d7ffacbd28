"""k-nearest-neighbour (kNN) search for the trips closest to query positions, with no distance limit.

Points are indexed in a hierarchy of Earth-centred cubes, which each query (the `seeker` column) traverses top-down.
Every cube stores one representative point for each of up to k trips. The distance to the k-th nearest trip seen
so far, across all cubes, is an upper bound on the search radius (`reach`), and cubes beyond it are pruned. A query
therefore reads only the points near its results, in both dense and sparse areas. Candidate cubes that are still
dense are subdivided, so the work per query does not grow with point density.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.geo import (
    AXES,
    EARTH_RADIUS_METERS,
    COORDINATES_IN_RANGE,
    XYZ_COLUMNS,
    distance_meters,
    to_ecef,
)
from trailmill.functions.grid import bounding_box
from trailmill.operators.tracks import owners
from trailmill.plans import skew
from trailmill.plans.frames import aggregate, union_all
from trailmill.plans.workspace import stage

# Cube width at each index level, as log2 of metres. The first level covers the whole Earth.
LEVELS = (25, 21, 17, 13, 9)

# A candidate cube with more than MAX_SPOTS_PER_TRIP * k points is subdivided using FINER_LEVELS.
MAX_SPOTS_PER_TRIP = 100
FINER_LEVELS = (6, 3, 0, -3, -6)

MAX_PAIRS_PER_TASK = 500_000

# Distances are rounded to millimetres for comparison, so bounds need a tolerance to avoid pruning near-ties.
_SLACK_METERS = 0.01

_BBOX_COLUMNS = [f"{axis}_{bound}" for axis in AXES for bound in ("low", "high")]
_MERGE_BBOX_AGGS = [
    f"{'min' if column.endswith('low') else 'max'}({column}) AS {column}"
    for column in _BBOX_COLUMNS
]
_FIRST_POINT_AGGS = [
    "min(point_id) AS point_id",
    *(f"min_by({axis}, point_id) AS {axis}" for axis in AXES),
]
_QUERY_COLUMNS = ["seeker", "own_lat", "own_lon", *(f"own_{axis}" for axis in AXES)]
_SQUARED_CHORD_EXPR = " + ".join(
    f"pow({value} - own_{axis}, 2)" for axis, value in to_ecef().items()
)
_WITHIN_SEARCH_RADIUS = f"gap <= reach + {_SLACK_METERS}D"


def find_nearest_trips(
    activities: DataFrame, points: DataFrame, positions: DataFrame, k: int = 5
) -> DataFrame:
    """Return the `k` nearest activities, each with its closest point, for every in-range `<key>, lat, lon` row.

    Distances are compared to the millimetre. Ties are broken by lowest point id within an activity, and by
    lowest activity id between activities.
    """
    key = positions.columns[0]
    queries = (
        positions.where(COORDINATES_IN_RANGE)
        .selectExpr(key, "lat", "lon", *XYZ_COLUMNS)
        .toDF(*_QUERY_COLUMNS)
    )
    deduped_points = stage(_deduplicate_positions(activities, points, k))
    candidate_cubes = _descend(queries, stage(_build_cube_index(deduped_points, k)), k)
    pairs = union_all(_find_closest_points_by_level(candidate_cubes, deduped_points, k))
    trips = aggregate(
        pairs, ["seeker", "activity_id", "user_id"], "min(closest) AS closest"
    )
    rank_expr = "row_number() OVER (PARTITION BY seeker ORDER BY closest.rounded, activity_id) AS rank"
    ranked = trips.selectExpr(
        f"seeker AS {key}", rank_expr, "activity_id", "user_id", "closest.*"
    )
    return ranked.where(f"rank <= {k}").drop("rounded")


def get_latest_positions(feed: DataFrame) -> DataFrame:
    """Return `device_id, lat, lon` of each device's latest in-range fix, breaking ties by lowest `lat`, then `lon`."""
    latest = aggregate(
        feed.where(COORDINATES_IN_RANGE),
        ["device_id"],
        "max(struct(received_at, -lat, -lon, lat, lon)) AS fix",
    )
    return latest.select("device_id", "fix.lat", "fix.lon")


def _deduplicate_positions(
    activities: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    """Keep the first point per activity and position.

    Only the `k` lowest activity ids are kept at each position, since no others can rank in the top k.
    """
    visits = aggregate(
        points.where(COORDINATES_IN_RANGE),
        ["activity_id", "lat", "lon"],
        "min(id) AS point_id",
        "min_by(date_time, id) date_time",
    ).join(owners(activities), "activity_id")
    ranked = visits.selectExpr(
        "*", "row_number() OVER (PARTITION BY lat, lon ORDER BY activity_id) AS nth"
    )
    return _assign_cubes(ranked.where(f"nth <= {k}").drop("nth"), LEVELS[-1])


def _assign_cubes(points: DataFrame, level: int) -> DataFrame:
    return points.selectExpr("*", *XYZ_COLUMNS).selectExpr(
        *points.columns, f"{_cube_id_expr(level)} AS cube"
    )


def _cube_id_expr(level: int | str, suffix: str = "") -> str:
    """Build SQL for a cube id. Ids of distant cubes under 8 m wide can collide, which only adds candidates."""
    indexes = (
        f"floor(({axis}{suffix} + {EARTH_RADIUS_METERS + 1}D) / pow(2, {level}))"
        for axis in AXES
    )
    return f"({' | '.join(f'shiftleft({index} & {2**21 - 1}, {21 * n})' for n, index in enumerate(indexes))})"


def _summarize_trips_per_cube(points: DataFrame, *keys: str) -> DataFrame:
    """Compute the bounding box and first point of each trip in each cube."""
    return aggregate(
        points.selectExpr("*", *XYZ_COLUMNS),
        [*keys, "activity_id"],
        *bounding_box(AXES),
        *_FIRST_POINT_AGGS,
    )


def _build_bounding_boxes(
    trip_summaries: DataFrame, group_col: str, k: int
) -> DataFrame:
    """Build bounding boxes per `group_col`.

    Each non-empty `cube` gets one box, plus a single-point box for each of its `k` lowest `trip` ids.
    """
    ranked = trip_summaries.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {group_col}, cube ORDER BY activity_id) AS nth",
    )
    point_bbox_exprs = (f"{column[0]} AS {column}" for column in _BBOX_COLUMNS)
    representatives = ranked.where(f"nth <= {k}").selectExpr(
        group_col, "activity_id AS trip", *point_bbox_exprs
    )
    return aggregate(
        trip_summaries, [group_col, "cube"], *_MERGE_BBOX_AGGS
    ).unionByName(representatives, allowMissingColumns=True)


def _build_cube_index(points: DataFrame, k: int) -> DataFrame:
    """Build the bounding boxes for all `LEVELS` below the root, keyed by `level` and `parent`."""
    # Pre-aggregate each trip to one box per leaf cube before exploding it across the coarser levels.
    leaves = stage(_summarize_trips_per_cube(points, "cube"))
    exploded = leaves.selectExpr(
        "* EXCEPT (cube)", f"explode(array{LEVELS[1:-1]}) AS level"
    ).selectExpr("*", f"{_cube_id_expr('level', '_low')} AS cube")
    ancestors = stage(
        aggregate(
            exploded,
            ["level", "cube", "activity_id"],
            *_MERGE_BBOX_AGGS,
            *_FIRST_POINT_AGGS,
        )
    )
    boxes = _build_bounding_boxes(
        ancestors.unionByName(leaves.selectExpr("*", f"{LEVELS[-1]} AS level")),
        "level",
        k,
    )
    return boxes.selectExpr(
        "*", f"{_cube_id_expr(f'level + {LEVELS[0] - LEVELS[1]}', '_low')} AS parent"
    )


def _descend(seekers: DataFrame, cubes: DataFrame, k: int) -> DataFrame:
    """Traverse the index and return each query's candidate cubes at the last of the `LEVELS`."""
    candidate_cubes = stage(
        seekers.selectExpr("*", "0L AS cube", "double('inf') AS reach")
    )
    for level in LEVELS[1:]:
        candidate_cubes = _expand_child_cubes(
            candidate_cubes, cubes.where(f"level = {level}"), k
        )
    return candidate_cubes


def _expand_child_cubes(
    candidate_cubes: DataFrame, boxes: DataFrame, k: int
) -> DataFrame:
    """Descend one level: tighten each query's `reach` to the k-th nearest trip seen and prune cubes beyond it."""
    parents = candidate_cubes.withColumnRenamed("cube", "parent")
    distance_expr = _vector_norm_expr(
        "greatest({0}_low - own_{0}, own_{0} - {0}_high, 0)"
    )
    is_new_expr = "trip IS NOT NULL AND row_number() OVER (PARTITION BY seeker, trip ORDER BY gap) = 1 AS is_new"
    n_seen_expr = "count_if(is_new) OVER (PARTITION BY seeker ORDER BY gap ROWS UNBOUNDED PRECEDING) AS n_seen"
    radius_expr = f"least(reach, min(IF(n_seen >= {k}, gap, NULL)) OVER (PARTITION BY seeker)) AS reach"
    return stage(
        _find_candidates(parents, boxes, "parent", distance_expr)
        .selectExpr(*_QUERY_COLUMNS, "cube", "reach", "gap", is_new_expr)
        .selectExpr("*", n_seen_expr)
        .selectExpr(*_QUERY_COLUMNS, "cube", "gap", radius_expr)
        .where(f"cube IS NOT NULL AND {_WITHIN_SEARCH_RADIUS}")
        .drop("gap")
    )


def _find_closest_points_by_level(
    candidate_cubes: DataFrame, points: DataFrame, k: int
) -> Iterator[DataFrame]:
    """For each level, yield the `closest` point per query and trip in the cubes that need no further subdivision."""
    for level in FINER_LEVELS:
        candidate_points = points.select("cube").join(
            candidate_cubes.select("cube").distinct(), "cube", "left_semi"
        )
        cube_counts = aggregate(candidate_points, ["cube"], "count(*) AS n_spots")
        dense_cubes = stage(
            cube_counts.where(f"n_spots > {MAX_SPOTS_PER_TRIP * k}").select("cube")
        )
        if not (n_dense := dense_cubes.count()):
            break
        dense_cubes = skew.broadcast_if_small(dense_cubes, n_dense)
        yield _find_closest_point_per_trip(
            candidate_cubes.join(dense_cubes, "cube", "left_anti"), points
        )
        subdivided = stage(
            _assign_cubes(
                points.join(dense_cubes, "cube", "left_semi").withColumnRenamed(
                    "cube", "parent"
                ),
                level,
            )
        )
        boxes = stage(
            _build_bounding_boxes(
                _summarize_trips_per_cube(subdivided, "parent", "cube"), "parent", k
            )
        )
        candidate_cubes = _expand_child_cubes(
            candidate_cubes.join(dense_cubes, "cube", "left_semi"), boxes, k
        )
        points = subdivided.drop("parent")
    yield _find_closest_point_per_trip(candidate_cubes, points)


def _find_closest_point_per_trip(
    candidate_cubes: DataFrame, points: DataFrame
) -> DataFrame:
    candidates = _find_candidates(
        candidate_cubes, points, "cube", f"sqrt({_SQUARED_CHORD_EXPR})"
    )
    pairs = candidates.selectExpr(
        "*", f"{distance_meters('own_lat', 'own_lon', 'lat', 'lon')} AS meters"
    )
    closest_agg = "min(struct(round(meters, 3) AS rounded, point_id, date_time, meters)) AS closest"
    return aggregate(pairs, ["seeker", "activity_id", "user_id"], closest_agg)


def _find_candidates(
    candidate_cubes: DataFrame, entries: DataFrame, key: str, distance_expr: str
) -> DataFrame:
    """Return the cube entries within each query's search radius, with their distance (`gap`), partitioned by query.

    Spark sizes tasks by input bytes, but this join fans out a few bytes of queries into thousands of rows to sort.
    The pairs are therefore counted first to choose the number of partitions.
    """
    spark = candidate_cubes.sparkSession
    key_counts = aggregate(candidate_cubes, [key], "count(*) AS n_seekers").join(
        aggregate(entries, [key], "count(*) AS n"), key
    )
    key_counts = stage(key_counts)
    n_keys, n_pairs = key_counts.selectExpr(
        "count(*)", "nvl(sum(n_seekers * n), 0)"
    ).first()
    n_partitions = max(
        math.ceil(n_pairs / MAX_PAIRS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    matched_entries = entries.join(
        skew.broadcast_if_small(key_counts.select(key), n_keys), key, "left_semi"
    )
    pairs = skew.salted_join(
        candidate_cubes, matched_entries.repartition(n_partitions, key), [key]
    )
    return (
        pairs.selectExpr("*", f"{distance_expr} AS gap")
        .where(_WITHIN_SEARCH_RADIUS)
        .repartition(n_partitions, "seeker")
    )


def _vector_norm_expr(component: str) -> str:
    return f"sqrt({' + '.join(f'pow({component.format(axis)}, 2)' for axis in AXES)})"
