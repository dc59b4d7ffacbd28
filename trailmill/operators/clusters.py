"""Find frequently visited places by exact clustering of arrivals (grid-based DBSCAN; Gan and Tao, SIGMOD 2015).

Arrivals at the same coordinates are merged into one weighted location (`spot`). Locations are grouped into
microcells (`pocket`), which are small enough that all their locations are neighbours. In a microcell with enough
arrivals, every location is core without any distance checks. Neighbours are enumerated only for locations in sparse
microcells, whose number per area is bounded, so a hotspot with millions of arrivals never materializes its pairs.
"""

import math

from pyspark.sql import DataFrame

from trailmill.functions.closeness import PAIR_DISTANCE_METERS
from trailmill.functions.geo import AXES, XYZ_COLUMNS
from trailmill.functions.grid import (
    Axis,
    Grid,
    bounding_box,
    boxes_within_distance,
    clique_cell_width,
)
from trailmill.operators.places import get_arrivals
from trailmill.plans.components import connected_components
from trailmill.plans.frames import aggregate, suffix_columns, union_all
from trailmill.plans.skew import get_max_pairing_rows, salted_join
from trailmill.plans.workspace import checkpoint, stage

_MICROCELL_PAIR_KEY = ["pocket_a", "pocket_b"]

# A box smaller than this is a single position with several coordinate representations (e.g. at a pole).
MIN_BOX_METERS = 1e-6


def cluster_arrivals(
    activities: DataFrame,
    points: DataFrame,
    meters: float = 50.0,
    min_arrivals: int = 5,
) -> DataFrame:
    """Return the `kind` and `cluster_id` of every activity's arrival.

    An arrival is 'core' if at least `min_arrivals` lie within `meters`, itself included. Connected core
    arrivals form a cluster, identified by their lowest activity id. A 'border' arrival takes the lowest
    cluster id among its core neighbours, and the rest are 'noise'.
    """
    arrivals = checkpoint(
        get_arrivals(activities, points).select("activity_id", "lat", "lon")
    )
    microcell_exprs = ", ".join(
        f"floor({axis} / {clique_cell_width(meters)}D)" for axis in AXES
    )
    locations = stage(
        aggregate(
            arrivals, ["lat", "lon"], "min(activity_id) AS spot", "count(*) AS weight"
        )
        .selectExpr("*", *XYZ_COLUMNS)
        .selectExpr("*", f"concat_ws(' ', {microcell_exprs}) AS box")
    )
    sparse_microcells = aggregate(locations, ["box"], "sum(weight) AS weight").where(
        f"weight < {min_arrivals}"
    )
    nearby_pairs = _join_within_distance(
        locations,
        locations.join(sparse_microcells, "box", "left_semi"),
        meters,
        f"{PAIR_DISTANCE_METERS} <= {meters}D",
    )
    neighbours = checkpoint(
        nearby_pairs.selectExpr(
            "spot_b AS spot", "spot_a AS neighbour", "weight_a AS weight"
        )
    )
    non_core = aggregate(neighbours, ["spot"], "sum(weight) AS weight").where(
        f"weight < {min_arrivals}"
    )

    core_clusters = checkpoint(
        _cluster_core_points(
            checkpoint(locations.join(non_core, "spot", "left_anti")), meters
        )
    )
    neighbour_clusters = aggregate(
        neighbours.join(
            core_clusters.withColumnRenamed("spot", "neighbour"), "neighbour"
        ),
        ["spot"],
        "min(cluster) AS nearby",
    )
    assignments = locations.join(core_clusters, "spot", "left").join(
        neighbour_clusters, "spot", "left"
    )
    return arrivals.join(assignments, ["lat", "lon"]).selectExpr(
        "activity_id",
        "CASE WHEN cluster IS NOT NULL THEN 'core' WHEN nearby IS NOT NULL THEN 'border' ELSE 'noise' END AS kind",
        "coalesce(cluster, nearby) AS cluster_id",
    )


def _join_within_distance(
    build: DataFrame, probe: DataFrame, radius: float, condition: str
) -> DataFrame:
    """Join `build` (`_a`) to `probe` (`_b`) on a condition that must imply a distance of at most `radius` per axis."""
    grid = Grid([Axis(axis, 2 * radius, radius) for axis in AXES])
    return salted_join(
        suffix_columns(grid.home(build), "a", ["cell"]),
        suffix_columns(grid.within_reach(probe), "b", ["cell"]),
        ["cell"],
        condition,
    )


def _cluster_core_points(core_locations: DataFrame, meters: float) -> DataFrame:
    """Return `spot, cluster` for core locations. Those in one microcell share a cluster, so microcells are the graph nodes."""
    microcells = stage(_compute_bounding_boxes(core_locations, ["box"]))
    members = core_locations.join(microcells.select("box", "pocket"), "box")
    self_loops = microcells.selectExpr("pocket AS pocket_a", "pocket AS pocket_b")
    components = connected_components(
        _find_connected_microcells(core_locations, microcells, meters).unionByName(
            self_loops
        )
    )
    return members.join(components.toDF("pocket", "cluster"), "pocket").select(
        "spot", "cluster"
    )


def _compute_bounding_boxes(locations: DataFrame, keys: list[str]) -> DataFrame:
    """Return the bounding box of each group of locations, with its lowest `spot` as id and representative."""
    representative_exprs = (
        f"min_by({column}, spot) AS {column}" for column in ("lat", "lon", *AXES)
    )
    boxes = aggregate(
        locations,
        keys,
        "min(spot) AS pocket",
        "count(*) AS n_spots",
        *bounding_box(AXES),
        *representative_exprs,
    )
    return boxes.selectExpr(
        "*",
        f"greatest({', '.join(f'{axis}_high - {axis}_low' for axis in AXES)}) AS size",
    )


def _find_connected_microcells(
    locations: DataFrame, boxes: DataFrame, meters: float
) -> DataFrame:
    """Return the microcell pairs connected by two locations within `meters` of each other.

    A pair is accepted if its representatives are in range, and pruned if its bounding boxes are not. Unresolved
    boxes are subdivided and rechecked, so only the facing edges of two dense microcells are compared in detail.
    """
    boxes_in_range = boxes_within_distance(AXES, meters)
    pairs = _join_within_distance(
        boxes,
        boxes,
        meters + 2 * clique_cell_width(meters),
        f"pocket_a < pocket_b AND {boxes_in_range}",
    )
    edge_dfs = []
    while True:
        pairs = stage(
            pairs.selectExpr(
                *_MICROCELL_PAIR_KEY,
                "box_a AS parent_a",
                "box_b AS parent_b",
                f"{PAIR_DISTANCE_METERS} <= {meters}D AS proven",
                f"greatest(size_a, size_b) > {MIN_BOX_METERS}D AS divisible",
            )
        )
        edge_dfs.append(pairs.where("proven").select(*_MICROCELL_PAIR_KEY).distinct())
        unresolved = pairs.where("divisible").join(
            edge_dfs[-1], _MICROCELL_PAIR_KEY, "left_anti"
        )
        if unresolved.isEmpty():
            return union_all(edge_dfs)
        boxes_to_split = boxes.join(
            unresolved.selectExpr("explode(array(parent_a, parent_b)) AS box"),
            "box",
            "left_semi",
        )
        locations = stage(_subdivide_boxes(locations, boxes_to_split))
        boxes = _compute_bounding_boxes(locations, ["parent", "box"]).drop("pocket")
        pairs = (
            unresolved.join(suffix_columns(boxes, "a"), "parent_a")
            .join(suffix_columns(boxes, "b"), "parent_b")
            .where(boxes_in_range)
        )


def _subdivide_boxes(locations: DataFrame, boxes: DataFrame) -> DataFrame:
    """Assign locations to boxes a quarter the size of their `parent`, or to one box each if it has few locations."""
    brute_force_limit = math.isqrt(get_max_pairing_rows(locations.sparkSession))
    subcell_exprs = ", ".join(
        f"floor(4 * ({axis} - {axis}_low) / size)" for axis in AXES
    )
    child_key = f"""CASE WHEN size <= {MIN_BOX_METERS}D THEN ''
                    WHEN n_spots <= {brute_force_limit} THEN string(spot)
                    ELSE concat({subcell_exprs}) END"""
    bounds = boxes.select("box", "n_spots", "size", *(f"{axis}_low" for axis in AXES))
    return locations.join(bounds, "box").selectExpr(
        "spot",
        "lat",
        "lon",
        *AXES,
        "box AS parent",
        f"concat(box, '/', {child_key}) AS box",
    )
