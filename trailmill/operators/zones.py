"""Spatial join of tracks to polygonal zones such as districts or toll zones.

Candidate zones come from a multi-resolution grid index. Cell size scales with zone size, so a country and a car
park each cover only a few cells. The point-in-polygon test then uses eastward ray casting. Each zone is divided
into latitude bands about as high as its average edge, so a point is tested against only the few edges in its
band, regardless of how many vertices the zone has.
"""

from pyspark.sql import DataFrame

from trailmill.functions.geo import COORDINATES_IN_RANGE
from trailmill.functions.grid import bounding_box
from trailmill.operators.tracks import owners, tracks
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.skew import lookup_join
from trailmill.plans.workspace import stage

# Cells are 4^level degrees wide. At the finest level, that is about seven metres.
_FINEST_LEVEL = -7

_BBOX_COLUMNS = ("lat_low", "lat_high", "lon_low", "lon_high")

# Positive if the point at `lat, x` lies to the left of the edge `e`, and 0 if they are collinear.
_CROSS_PRODUCT_EXPR = (
    "((e.next_lon - e.lon) * (lat - e.lat) - (e.next_lat - e.lat) * (x - e.lon))"
)
_ON_EDGE = f"{_CROSS_PRODUCT_EXPR} = 0 AND (lat - e.lat) * (lat - e.next_lat) <= 0 AND (x - e.lon) * (x - e.next_lon) <= 0"
_RAY_CROSSES_EDGE = f"(e.lat > lat) != (e.next_lat > lat) AND ({_CROSS_PRODUCT_EXPR} > 0) = (e.next_lat > e.lat)"
_POINT_IN_POLYGON = f"size(filter(edges, e -> {_RAY_CROSSES_EDGE})) % 2 = 1 OR exists(edges, e -> {_ON_EDGE})"


def find_zone_visits(
    activities: DataFrame, points: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return one row per visit: a maximal run of an activity's consecutive in-range points inside one zone.

    Each zone has `corners`, an array of `lat, lon` vertices of a simple polygon in the lat/lon plane. Its other
    columns identify it and come first in the result. Points on the boundary count as inside, and zones may overlap.
    A zone that crosses the antimeridian uses longitudes beyond 180. Null or non-finite vertices raise an error.
    """
    is_invalid_corner = (
        "NOT coalesce(abs(corner.lat) + abs(corner.lon) < double('inf'), false)"
    )
    validated_corners = f"IF(exists(corners, corner -> {is_invalid_corner}), raise_error('A zone has an unusable corner'), corners)"
    zones = zones.selectExpr(
        "struct(* EXCEPT (corners)) AS name", f"{validated_corners} AS corners"
    )
    zones = stage(zones.selectExpr("*", "monotonically_increasing_id() AS zone"))
    valid_points = (
        tracks(points, "lat", "lon", "date_time")
        .where(COORDINATES_IN_RANGE)
        .join(owners(activities))
    )
    zone_points = stage(
        _join_points_to_zones(valid_points.with_running_sum(position="1").rows, zones)
    )

    # Gaps and islands: within a visit, a point's row numbers in the track and in the zone differ by a constant.
    numbered = OrderedGroups.per_group(
        zone_points, ["activity_id", "zone"], ["position"]
    ).with_running_sum(nth="1")
    visits = aggregate(
        numbered.with_columns(visit="position - nth").rows,
        ["activity_id", "zone", "visit", "user_id"],
        "min(id) AS first_point_id",
        "min_by(date_time, id) AS entered_at",
        "max_by(date_time, id) AS left_at",
        "count(*) AS n_points",
    )
    named_visits = lookup_join(stage(visits), zones.select("zone", "name"), ["zone"])
    return named_visits.select(
        "name.*",
        "first_point_id",
        "activity_id",
        "user_id",
        "entered_at",
        "left_at",
        "n_points",
    )


def _join_points_to_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per point and containing `zone`, dropping `lat` and `lon`."""
    endpoint_exprs = (
        f"double({vertex}.{axis})"
        for vertex in ("c", "corners[(n + 1) % size(corners)]")
        for axis in ("lat", "lon")
    )
    edges = zones.selectExpr(
        "zone",
        f"inline(transform(corners, (c, n) -> struct({', '.join(endpoint_exprs)})))",
    )
    edges = edges.toDF("zone", "lat", "lon", "next_lat", "next_lon")
    band_height_expr = "greatest(avg(abs(next_lat - lat)), 1e-9) AS band_height"
    zone_bounds = stage(
        aggregate(edges, ["zone"], *bounding_box(["lat", "lon"]), band_height_expr)
    )

    bands_expr = f"explode(sequence({_band_index_expr('lat')}, {_band_index_expr('next_lat')})) AS band"
    bands = lookup_join(edges, zone_bounds, ["zone"]).selectExpr("*", bands_expr)
    bands = stage(
        aggregate(
            bands,
            ["zone", "band"],
            "collect_list(struct(lat, lon, next_lat, next_lon)) AS edges",
        )
    )
    n_edges = bands.selectExpr("nvl(sum(size(edges)), 0)").first()[0]

    candidates = _join_on_bounding_boxes(points, zone_bounds).selectExpr(
        *points.columns, "zone", "lon + turn AS x", f"{_band_index_expr('lat')} AS band"
    )
    matches = lookup_join(
        candidates, bands, ["zone", "band"], condition=_POINT_IN_POLYGON, size=n_edges
    )
    return matches.select(*points.drop("lat", "lon").columns, "zone").distinct()


def _join_on_bounding_boxes(points: DataFrame, zone_bounds: DataFrame) -> DataFrame:
    """Join points to the bounding boxes that contain them after shifting longitude by `turn`, a multiple of 360."""
    turns_expr = "explode(sequence(floor((lon_low - 180) / 360), ceil((lon_high + 180) / 360))) AS n_turns"
    extent_expr = (
        f"greatest(lat_high - lat_low, lon_high - lon_low, pow(4, {_FINEST_LEVEL}))"
    )
    wrapped_bounds = zone_bounds.selectExpr("*", turns_expr).selectExpr(
        "*", "360 * n_turns turn", f"floor(log(4, 2 * {extent_expr})) level"
    )
    zone_cells = (
        wrapped_bounds.where("lon_low - turn <= 180 AND lon_high - turn >= -180")
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_expr('lat_low')}, {_cell_index_expr('lat_high')})) AS row",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_expr('lon_low - turn - 1e-9')}, {_cell_index_expr('lon_high - turn')})) AS column",
        )
    )
    zone_cells = stage(
        zone_cells.select(
            "level", "row", "column", "zone", "turn", "band_height", *_BBOX_COLUMNS
        )
    )
    levels = (
        ", ".join(
            f"{level}L" for (level,) in zone_cells.select("level").distinct().collect()
        )
        or "0L"
    )
    point_cells = points.selectExpr("*", f"explode(array({levels})) AS level")
    point_cells = point_cells.selectExpr(
        "*", f"{_cell_index_expr('lat')} AS row", f"{_cell_index_expr('lon')} AS column"
    )
    in_bbox = (
        "lat BETWEEN lat_low AND lat_high AND lon + turn BETWEEN lon_low AND lon_high"
    )
    return lookup_join(
        point_cells, zone_cells, ["level", "row", "column"], condition=in_bbox
    )


def _cell_index_expr(degrees: str) -> str:
    return f"floor(({degrees}) / pow(4, level))"


def _band_index_expr(lat: str) -> str:
    return f"floor(({lat} - lat_low) / band_height)"
