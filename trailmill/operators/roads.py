"""Infer a road network from GPS tracks.

Moving segments are rasterized onto a fine grid and aggregated by cell-to-cell transition. After that, the cost
depends on the area covered rather than the number of points. Cells are clustered around the highest-weight
nearby cell, which merges the parallel traces that GPS noise creates along a street (see Stanojevic et al.,
"Robust road map inference", SDM 2018). Links used by several trips form the network, and the chains of links
between intersections and dead ends are the streets.

Each segment expands into several transitions, cells and links, so segments are partitioned by map tile before
they are expanded. Only links that may belong to a street are shuffled again.
"""

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from trailmill.functions.clock import MAX_GAP_SECONDS
from trailmill.functions.geo import (
    AXES,
    COORDINATES_IN_RANGE,
    XYZ_COLUMNS,
    to_ecef,
    ecef_to_latitude,
    ecef_to_longitude,
)
from trailmill.functions.grid import Axis, Grid
from trailmill.functions.modes import collate_ci_ai
from trailmill.operators.road_tiles import (
    CELL_METERS,
    LINK_SCHEMA,
    MARGIN_CELLS,
    build_tile_links,
)
from trailmill.operators.tracks import build_segments
from trailmill.plans.components import connected_components
from trailmill.plans.frames import aggregate, union_all
from trailmill.plans.skew import find_hot_groups, get_max_group_rows
from trailmill.plans.workspace import stage

OFF_ROAD_MODES = ("airplane", "boat", "kayak", "subway", "train")

# Slower segments are GPS jitter while stationary; faster ones are measurement errors or not road travel.
MIN_KMH, MAX_KMH = 2.5, 160

# A longer segment may cut a corner. Unless it is aligned with a neighbour or the corner can be reconstructed,
# its weight in the street geometry is inversely proportional to its length. It always counts as traffic.
SHORT_SEGMENT_KM = 0.15
MAX_TURN_DEGREES = 4

# Maximum ratio of the path through a reconstructed corner to the direct distance; a right angle needs 1.42.
MAX_CORNER_DETOUR = 1.6

# A way is a street if at least this share of its length has enough passes.
MIN_PROVEN_SHARE = 0.25

# `trust` is quantized to this unit, so its sums are exact in any order and all tiles agree on the highest-weight cell.
TRUST_UNIT = 2.0**-28

TILE_CELLS = 384
POINTS_PER_TASK = 200_000

_TILE_KEYS = [f"tile_{axis}" for axis in AXES]
_ENDPOINT_COLUMNS = [f"{coord}_{end}" for end in "ab" for coord in ("lat", "lon")]
_LINK_COLUMNS = [
    "link",
    "node_a",
    "node_b",
    "meters",
    "n_passes",
    "kmh_sum",
    *_ENDPOINT_COLUMNS,
]
_IS_PROVEN = f"try_divide(proven_meters, way_meters) >= {MIN_PROVEN_SHARE}D"
_HEADING_EXPR = f"struct({', '.join(f'd{axis} / sqrt(dx * dx + dy * dy + dz * dz) AS d{axis}' for axis in AXES)})"

# A transition that ends in a tile's margin starts at most one cell further out. The extra metre covers rounding.
_MARGIN_METERS = (MARGIN_CELLS + 1) * CELL_METERS + 1


class RoadNetwork(NamedTuple):
    """A road graph: `streets` connect `junctions` (intersections and dead ends) and consist of straight `links`."""

    streets: DataFrame
    junctions: DataFrame
    links: DataFrame


def infer_road_network(
    activities: DataFrame, points: DataFrame, min_passes: int = 3
) -> RoadNetwork:
    """Build a road network from the ways traversed at least `min_passes` times, by more than one trip."""
    tile_links = _build_links_by_tile(
        _replicate_to_tiles(_extract_road_segments(activities, points)),
        points,
        min_passes,
    )
    proven_links = stage(
        _filter_ways_by_traffic(stage(tile_links.where(f"is_cut OR {_IS_PROVEN}")))
    )
    links = _assign_street_ids(
        proven_links.join(stage(_find_dead_ends(proven_links)), "link", "left_anti")
    )

    endpoints = _explode_link_endpoints(links)
    junction_nodes = aggregate(endpoints, ["node"], "count(*) AS degree").where(
        "degree != 2"
    )
    junction_endpoints = stage(
        endpoints.select("node", "lat", "lon", "street_id", "n_passes").join(
            junction_nodes, "node", "left_semi"
        )
    )
    junctions = aggregate(
        junction_endpoints,
        ["node"],
        "min(lat) AS lat",
        "min(lon) AS lon",
        "count(*) AS n_streets",
        "ceil(sum(n_passes) / least(count(*), 2)) AS n_passes",
    )
    street_endpoints = aggregate(
        junction_endpoints,
        ["street_id"],
        "min(struct(node AS from_junction, lat AS from_lat, lon AS from_lon)) AS start",
        "max(struct(node AS to_junction, lat AS to_lat, lon AS to_lon)) AS finish",
    )
    streets = aggregate(
        links,
        ["street_id"],
        "sum(meters) AS meters",
        "bigint(round(sum(n_passes * meters) / sum(meters))) AS n_passes",
        "sum(kmh_sum) / sum(n_passes) AS mean_kmh",
    )
    return RoadNetwork(
        streets=streets.join(street_endpoints, "street_id", "left").select(
            "street_id", "start.*", "finish.*", "meters", "n_passes", "mean_kmh"
        ),
        junctions=junctions.selectExpr(
            "node AS junction_id", "lat", "lon", "n_streets", "n_passes"
        ),
        links=links.select(
            "street_id", "lat_a", "lon_a", "lat_b", "lon_b", "meters", "n_passes"
        ),
    )


def _extract_road_segments(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return straight legs of road travel, with end position `x, y, z`, displacement `dx, dy, dz` and weight `trust`.

    A segment that turns between two straight stretches is split into two legs at the intersection of those stretches.
    """
    is_off_road = collate_ci_ai().isin(*OFF_ROAD_MODES).eqNullSafe(True)
    start = to_ecef("previous_lat", "previous_lon")
    segments = (
        build_segments(
            points, of=activities.where(~is_off_road).selectExpr("id AS activity_id")
        )
        .with_columns(kmh="try_divide(km * 3600, gap_seconds)", **to_ecef())
        .where(
            f"gap_seconds <= {MAX_GAP_SECONDS} AND kmh BETWEEN {MIN_KMH} AND {MAX_KMH}"
        )
        .with_columns(**{f"d{axis}": f"{axis} - {start[axis]}" for axis in AXES})
        .with_previous(before=_HEADING_EXPR)
        .with_next(after=_HEADING_EXPR)
        .with_columns(
            is_straight=f"least({_turn_angle_expr('before')}, {_turn_angle_expr('after')}, 180) <= {MAX_TURN_DEGREES}"
        )
        .with_previous(straight_before="is_straight")
        .with_next(straight_after="is_straight")
    )
    # Solve d = meters_in * before + meters_out * after, where before and after are the neighbours' unit vectors.
    cosine = _dot_product_expr("before.", "after.")
    determinant = f"nullif(1 - pow({_dot_product_expr('before.', 'after.')}, 2), 0)"
    with_leg_lengths = segments.rows.selectExpr(
        "*",
        f"({_dot_product_expr('', 'before.')} - {_dot_product_expr('', 'after.')} * {cosine}) / {determinant} AS meters_in",
        f"({_dot_product_expr('', 'after.')} - {_dot_product_expr('', 'before.')} * {cosine}) / {determinant} AS meters_out",
    )
    is_corner = f"""NOT is_straight AND straight_before AND straight_after AND least(meters_in, meters_out) > 0
                AND meters_in + meters_out <= {1000 * MAX_CORNER_DETOUR}D * km"""
    corner_offset = {axis: f"meters_in * before.d{axis}" for axis in AXES}
    to_corner = _leg_struct_expr(
        {axis: f"{axis} - d{axis} + {corner_offset[axis]}" for axis in AXES},
        corner_offset,
        "1D",
    )
    end = {axis: axis for axis in AXES}
    displacement = {axis: f"d{axis}" for axis in AXES}
    from_corner = _leg_struct_expr(
        end, {axis: f"d{axis} - {corner_offset[axis]}" for axis in AXES}, "1D"
    )
    length_weight = f"rint({SHORT_SEGMENT_KM}D / km / {TRUST_UNIT}D) * {TRUST_UNIT}D"
    direct_leg = _leg_struct_expr(
        end, displacement, f"IF(is_straight, 1D, least({length_weight}, 1D))"
    )
    legs = f"inline(IF({is_corner}, array({to_corner}, {from_corner}), array({direct_leg})))"
    return with_leg_lengths.selectExpr("activity_id", "kmh", legs)


def _dot_product_expr(left_prefix: str, right_prefix: str) -> str:
    return f"({' + '.join(f'{left_prefix}d{axis} * {right_prefix}d{axis}' for axis in AXES)})"


def _turn_angle_expr(neighbour: str) -> str:
    """Return SQL for the angle in degrees between a segment and a neighbour's heading; null without that neighbour."""
    cosine = (
        f"{_dot_product_expr('', f'{neighbour}.')} / sqrt({_dot_product_expr('', '')})"
    )
    return f"IF({neighbour} IS NULL, NULL, degrees(acos(greatest(least({cosine}, 1), -1))))"


def _leg_struct_expr(end: dict[str, str], vector: dict[str, str], trust: str) -> str:
    fields = ", ".join(
        f"{end[axis]} AS {axis}, {vector[axis]} AS d{axis}" for axis in AXES
    )
    return f"struct({fields}, {trust} AS trust)"


def _tile_index_expr(meters: str) -> str:
    return f"int(floor(({meters}) / {TILE_CELLS * CELL_METERS}D))"


def _replicate_to_tiles(legs: DataFrame) -> DataFrame:
    """Replicate each leg to every tile that its bounding box overlaps, tile margins included."""
    for axis in AXES:
        first_tile = _tile_index_expr(
            f"{axis} - greatest(d{axis}, 0) - {_MARGIN_METERS}D"
        )
        last_tile = _tile_index_expr(f"{axis} - least(d{axis}, 0) + {_MARGIN_METERS}D")
        legs = legs.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
        )
    return legs


def _build_links_by_tile(
    legs: DataFrame, points: DataFrame, min_passes: int
) -> DataFrame:
    """Build the links of every tile, each labelled with its `piece` (the part of a way within that tile).

    Hot tiles have too many points for one task, so their legs stay distributed and only the aggregates are shuffled.
    """
    spark, tile_cells = legs.sparkSession, TILE_CELLS

    def build_links(tile: tuple[pa.Scalar, ...], transitions: pa.Table) -> pa.Table:
        return build_tile_links(
            tuple(index.as_py() for index in tile), transitions, tile_cells, min_passes
        )

    positions = points.where(COORDINATES_IN_RANGE).selectExpr(
        *XYZ_COLUMNS, *(f"0 AS d{axis}" for axis in AXES)
    )
    hot_tiles = find_hot_groups(
        _replicate_to_tiles(positions), _TILE_KEYS, get_max_group_rows(spark)
    )
    n_partitions = max(
        math.ceil(points.count() / POINTS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    unskewed_legs = (hot_tiles.outside(legs) if hot_tiles else legs).repartition(
        n_partitions, *_TILE_KEYS
    )
    parts = [unskewed_legs, hot_tiles.inside(legs)] if hot_tiles else [unskewed_legs]
    links = union_all(
        _aggregate_cell_transitions(part)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(build_links, LINK_SCHEMA)
        for part in parts
    )
    keyed_links = links.selectExpr(
        "*",
        "xxhash64(node_a, node_b) AS link",
        "xxhash64(lead_a, lead_b) AS piece",
        *(
            f"{ecef_to_latitude(f'x_{end}', f'y_{end}', f'z_{end}')} AS lat_{end}"
            for end in "ab"
        ),
        *(f"{ecef_to_longitude(f'x_{end}', f'y_{end}')} AS lon_{end}" for end in "ab"),
    )
    return keyed_links.select(
        *_LINK_COLUMNS,
        "is_home_a",
        "is_home_b",
        "piece",
        "is_cut",
        "way_meters",
        "proven_meters",
    )


def _aggregate_cell_transitions(road_segments: DataFrame) -> DataFrame:
    """Aggregate traffic from `cell_a` to `cell_b` in each tile and its margin, with mean start and end positions."""
    steps = (
        road_segments.selectExpr(
            "*",
            f"floor(sqrt({_dot_product_expr('', '')}) / {CELL_METERS}D) + 1 AS n_steps",
        )
        .selectExpr("*", "explode(sequence(1, n_steps)) AS step")
        .selectExpr(
            *_TILE_KEYS,
            "activity_id",
            "kmh",
            "trust",
            *(f"{axis} - d{axis} * step / n_steps AS {axis}_a" for axis in AXES),
            *(f"{axis} - d{axis} * (step - 1) / n_steps AS {axis}_b" for axis in AXES),
        )
    )
    for axis in AXES:
        first_tile, last_tile = (
            _tile_index_expr(f"{axis}_a {sign} {_MARGIN_METERS}D") for sign in "-+"
        )
        steps = steps.where(f"tile_{axis} BETWEEN {first_tile} AND {last_tile}")
    for end in "ab":
        grid = Grid([Axis(f"{axis}_{end}", CELL_METERS, 0) for axis in AXES])
        steps = grid.home(steps).withColumnRenamed("cell", f"cell_{end}")
    return aggregate(
        steps.where("cell_a != cell_b"),
        [*_TILE_KEYS, "cell_a", "cell_b"],
        "count(*) AS n_passes",
        "sum(trust) AS trust",
        "sum(kmh) AS kmh_sum",
        "min(activity_id) AS first_trip",
        "max(activity_id) AS last_trip",
        *(
            f"sum({axis}_{end} * trust) / sum(trust) AS {axis}_{end}"
            for axis in AXES
            for end in "ab"
        ),
    )


def _filter_ways_by_traffic(links: DataFrame) -> DataFrame:
    """Keep or drop each junction-to-junction `way` as a whole, so that a local dip in traffic does not split it.

    Ways split by tile boundaries are first merged using the links that cross those boundaries.
    """
    cut_links = links.where("is_cut")
    crosses_boundary = "is_home_a != is_home_b"
    crossings = (
        cut_links.where(crosses_boundary)
        .repartitionByRange("node_a")
        .select("link", "piece")
    )
    # One row per piece and tile. Two pieces share an ID if the link between them is the lead link of both.
    totals = cut_links.where("link = piece").select(
        "piece", "way_meters", "proven_meters"
    )
    pieces = stage(
        totals.join(connected_components(crossings).toDF("piece", "way"), "piece")
    )
    ways = aggregate(
        pieces,
        ["way"],
        "sum(way_meters) AS way_meters",
        "sum(proven_meters) AS proven_meters",
    )
    proven_pieces = stage(
        pieces.join(ways.where(_IS_PROVEN), "way", "left_semi")
        .select("piece", "way")
        .distinct()
    )
    proven_cut_links = cut_links.join(proven_pieces, "piece")
    # Take each endpoint's position from the tile that contains it, so adjacent links get identical coordinates.
    merge_exprs = (
        f"max_by({name}, is_home_{'b' if name.endswith('_b') else 'a'}) AS {name}"
        for name in _LINK_COLUMNS[1:]
    )
    uncut_links = links.where(f"NOT is_cut AND {_IS_PROVEN}").selectExpr(
        "*", "piece AS way"
    )
    interior_links = uncut_links.unionByName(
        proven_cut_links.where(f"NOT ({crosses_boundary})")
    ).select(*_LINK_COLUMNS, "way")
    return interior_links.unionByName(
        aggregate(
            proven_cut_links.where(crosses_boundary),
            ["link"],
            *merge_exprs,
            "min(way) AS way",
        )
    )


def _explode_link_endpoints(links: DataFrame) -> DataFrame:
    """Return one row per link endpoint, with its `node`, its position and the opposite node as `other`."""
    exploded = links.selectExpr("*", "explode(array(true, false)) AS is_a")
    endpoint_exprs = (
        f"IF(is_a, {name}_a, {name}_b) AS {name}" for name in ("node", "lat", "lon")
    )
    return exploded.selectExpr(
        *links.columns, *endpoint_exprs, "IF(is_a, node_b, node_a) AS other"
    )


def _find_dead_ends(links: DataFrame) -> DataFrame:
    """Return the `link` IDs of single-link dead ends left after dropping low-traffic ways."""
    degrees = aggregate(
        _explode_link_endpoints(links),
        ["node"],
        "count(*) AS degree",
        "min(other) AS other",
    )
    junctions = stage(degrees.where("degree != 2"))
    dead_ends = junctions.where("degree = 1").join(
        junctions.selectExpr("node AS other"), "other", "left_semi"
    )
    return dead_ends.selectExpr(
        "xxhash64(least(node, other), greatest(node, other)) AS link"
    )


def _assign_street_ids(links: DataFrame) -> DataFrame:
    """Add `street_id`, the minimum link ID in each chain of ways connected through degree-2 nodes."""
    way_pairs = aggregate(
        _explode_link_endpoints(links),
        ["node"],
        "min(way) AS way",
        "max(way) AS next_way",
        "count(*) AS degree",
    )
    way_pairs = stage(way_pairs.where("degree = 2 AND way != next_way").drop("degree"))
    # Node IDs are spatially ordered, so range partitioning lets most streets be merged within a single task.
    chains = connected_components(
        way_pairs.repartitionByRange("node").drop("node")
    ).toDF("way", "chain")
    ways = aggregate(links, ["way"], "min(link) AS lowest").join(chains, "way", "left")
    ways = stage(ways.selectExpr("way", "lowest", "coalesce(chain, way) AS chain"))
    street_ids = ways.join(
        aggregate(ways, ["chain"], "min(lowest) AS street_id"), "chain"
    )
    return stage(links.join(street_ids, "way").select(*_LINK_COLUMNS, "street_id"))
