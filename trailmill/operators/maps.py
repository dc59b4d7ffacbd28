"""Aggregations per grid cell. Unless stated otherwise, a cell is 0.01 by 0.01 degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trailmill.functions.clock import month_start, seconds
from trailmill.functions.geo import COORDINATES_IN_RANGE, grid_cell_index
from trailmill.functions.modes import collate_ci_ai
from trailmill.operators.tracks import owners, build_timed_segments, get_track_endpoints
from trailmill.plans.frames import aggregate
from trailmill.plans.medians import aggregate_with_median

CELL_KEYS = ["cell_y", "cell_x"]
CELL_EXPRS = (
    f"{grid_cell_index('lat')} AS cell_y",
    f"{grid_cell_index('lon')} AS cell_x",
)

# Heat map resolutions in cells per degree, finest first.
ZOOM_LEVELS = (1000, 100, 10, 1)

ROAD_MODES = ("bus", "car", "taxi")

# Each HyperLogLog sketch has 2**13 registers: at most about 4 kB, with a standard error of about 1%.
SKETCH_BITS = 13


def build_density_grid(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Build a heat map with exact point, activity and user counts per cell at every zoom level.

    Distinct counts are aggregated in stages, per activity and then per user, to avoid skew on hot cells.
    """
    finest = ZOOM_LEVELS[0]
    point_cells = points.where(COORDINATES_IN_RANGE).selectExpr(
        "activity_id",
        f"{grid_cell_index('lat', finest)} AS fine_y",
        f"{grid_cell_index('lon', finest)} AS fine_x",
    )
    fine_counts = aggregate(
        point_cells, ["activity_id", "fine_y", "fine_x"], "count(*) AS n_points"
    )
    zoom_counts = (
        fine_counts.join(owners(activities), "activity_id")
        .selectExpr("*", f"explode(array{ZOOM_LEVELS}) AS cells_per_degree")
        .selectExpr(
            "*",
            f"int(floor(fine_y / ({finest} / cells_per_degree))) AS cell_y",
            f"int(floor(fine_x / ({finest} / cells_per_degree))) AS cell_x",
        )
    )
    keys = ["cells_per_degree", *CELL_KEYS]
    sum_points = "sum(n_points) AS n_points"
    per_activity = aggregate(zoom_counts, [*keys, "user_id", "activity_id"], sum_points)
    per_user = aggregate(
        per_activity, [*keys, "user_id"], sum_points, "count(*) AS n_activities"
    )
    return aggregate(
        per_user,
        keys,
        sum_points,
        "sum(n_activities) AS n_activities",
        "count(*) AS n_users",
    )


def compute_origin_destination_flows(
    activities: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute trip count, user count and median duration per origin-destination pair, including same-cell trips."""
    endpoints = (
        get_track_endpoints(points)
        .where("n_points >= 2")
        .join(owners(activities), "activity_id")
    )
    trips = endpoints.selectExpr(
        f"{grid_cell_index('first_lat')} AS origin_y",
        f"{grid_cell_index('first_lon')} AS origin_x",
        f"{grid_cell_index('last_lat')} AS dest_y",
        f"{grid_cell_index('last_lon')} AS dest_x",
        "user_id",
        f"{seconds('last_date_time')} - {seconds('first_date_time')} AS duration",
    )
    return aggregate_with_median(
        trips,
        ["origin_y", "origin_x", "dest_y", "dest_x"],
        "count(*) AS n_trips",
        "count(DISTINCT user_id) AS n_users",
        median_of="duration",
        name="median_seconds",
    )


def compute_cell_speed_profile(
    activities: DataFrame, points: DataFrame, modes: Sequence[str] = ROAD_MODES
) -> DataFrame:
    """Compute the median road speed per cell and hour of day. Segments are assigned by their end point."""
    road_activities = owners(activities.where(collate_ci_ai().isin(*modes)))
    speeds = build_timed_segments(points, of=road_activities).selectExpr(
        *CELL_EXPRS, "hour(date_time) AS hour_of_day", "user_id", "kmh"
    )
    return aggregate_with_median(
        speeds,
        [*CELL_KEYS, "hour_of_day"],
        "count(*) AS n_segments",
        "count(DISTINCT user_id) AS n_users",
        median_of="kmh",
        name="median_kmh",
    )


def find_busiest_cells(points: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the cells that contain at least `min_share` of all in-range points, with their `n_points`.

    The counts are exact. The number of cells is bounded and consecutive points tend to share a cell, so
    map-side aggregation shuffles less data than a frequent-items sketch from every task would.
    """
    cells = aggregate(
        points.where(COORDINATES_IN_RANGE).selectExpr(*CELL_EXPRS),
        CELL_KEYS,
        "count(*) AS n_points",
    )
    threshold = cells.selectExpr(f"sum(n_points) * {min_share}BD").scalar()
    return cells.where(cells["n_points"] >= threshold)


def build_visitor_sketches(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the point count and a HyperLogLog sketch of the users per cell and month."""
    point_cells = points.where(COORDINATES_IN_RANGE).selectExpr(
        "activity_id", *CELL_EXPRS, f"{month_start('date_time')} AS month"
    )
    per_activity = aggregate(
        point_cells, point_cells.columns, "count(*) AS n_points"
    ).join(owners(activities), "activity_id")
    # Hash the user id because hll_sketch_agg ignores empty strings.
    return aggregate(
        per_activity,
        [*CELL_KEYS, "month"],
        "sum(n_points) AS n_points",
        f"hll_sketch_agg(xxhash64(user_id), {SKETCH_BITS}) AS visitors",
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per cell and month. Rows with a null month are totals over all input months."""
    totals = aggregate(
        sketches,
        CELL_KEYS,
        "sum(n_points) AS n_points",
        "hll_union_agg(visitors) AS visitors",
    )
    return sketches.unionByName(totals, allowMissingColumns=True).selectExpr(
        *CELL_KEYS, "month", "n_points", "hll_sketch_estimate(visitors) AS approx_users"
    )
