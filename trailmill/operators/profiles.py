"""Summary statistics per trip, user and transportation mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import month_start, seconds
from trailmill.functions.geo import (
    COORDINATES_IN_RANGE,
    METERS_PER_FOOT,
    XYZ_COLUMNS,
    distance_km,
    ecef_to_latitude,
    ecef_to_longitude,
)
from trailmill.operators.altitude import HAS_KNOWN_ALTITUDE
from trailmill.operators.tracks import (
    STEP_KM_EXPR,
    STEP_SECONDS_EXPR,
    owners,
    build_segments,
    build_timed_segments,
    tracks,
)
from trailmill.plans.frames import aggregate
from trailmill.plans.workspace import checkpoint

# A radius of gyration below this is numerical noise and is reported as 0.
MIN_GYRATION_KM = 0.001

# A centroid this close to the Earth's centre has no meaningful latitude or longitude.
MIN_CENTRE_METERS = 1e-6

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def summarize_activities(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each activity's point count, duration, distance, elevation gain and longest time gap in one pass.

    Distance ignores out-of-range points and elevation gain ignores unknown altitudes. Time gaps use every point.
    """
    steps = tracks(points, "lat", "lon", "altitude", "date_time").with_previous(
        previous_lat=f"IF({COORDINATES_IN_RANGE}, lat, NULL)",
        previous_lon=f"IF({COORDINATES_IN_RANGE}, lon, NULL)",
        previous_altitude=f"IF({HAS_KNOWN_ALTITUDE}, bigint(altitude), NULL)",
        previous_time="date_time",
    )
    track_stats = aggregate(
        steps.rows,
        ["activity_id"],
        "count(*) AS n_points",
        f"sum({STEP_KM_EXPR}) FILTER (WHERE {COORDINATES_IN_RANGE}) AS km",
        f"sum(greatest(altitude - previous_altitude, 0)) FILTER (WHERE {HAS_KNOWN_ALTITUDE}) AS feet",
        f"max({STEP_SECONDS_EXPR}) AS max_gap_seconds",
    )
    trips = owners(
        activities,
        "transportation_mode",
        f"{seconds('end_date_time')} - {seconds('start_date_time')} AS duration_seconds",
    )
    return trips.join(track_stats, "activity_id", "left").selectExpr(
        *trips.columns,
        "coalesce(n_points, 0) AS n_points",
        "coalesce(km, 0) AS km",
        f"double(coalesce(feet, 0) * {METERS_PER_FOOT}) AS meters_gained",
        "max_gap_seconds",
    )


def build_user_profiles(
    users: DataFrame, activities: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute each user's travel totals, active days, longest streak and radius of gyration from in-range points.

    `gyration_km` is the root mean square distance from the user's points to their centroid.
    """
    travel_stats = checkpoint(_aggregate_travel_per_user(activities, points))
    return (
        users.selectExpr("id AS user_id")
        .join(
            aggregate(activities, ["user_id"], "count(*) AS n_activities"),
            "user_id",
            "left",
        )
        .join(
            travel_stats.select(
                "user_id", "n_points", "active_days", "longest_streak", "km"
            ),
            "user_id",
            "left",
        )
        .fillna(0)
        .join(
            _compute_radius_of_gyration(activities, points, travel_stats),
            "user_id",
            "left",
        )
    )


def _aggregate_travel_per_user(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Roll up totals from activities to days, streaks and users, so the window processes one row per user and day."""
    steps = (
        tracks(points, "lat", "lon", "date(date_time) AS day")
        .where(COORDINATES_IN_RANGE)
        .with_previous(previous_lat="lat", previous_lon="lon")
        .rows.selectExpr(
            "activity_id", "day", "1 AS n_points", f"{STEP_KM_EXPR} AS km", *XYZ_COLUMNS
        )
    )
    sum_aggs = [
        f"sum({column}) AS {column}" for column in ("n_points", "km", "x", "y", "z")
    ]
    per_activity = aggregate(steps, ["activity_id", "day"], *sum_aggs).join(
        owners(activities), "activity_id"
    )
    per_day = aggregate(per_activity, ["user_id", "day"], *sum_aggs).selectExpr(
        "*",
        "unix_date(day) - row_number() OVER (PARTITION BY user_id ORDER BY day) AS streak",
    )
    streaks = aggregate(per_day, ["user_id", "streak"], "count(*) AS n_days", *sum_aggs)
    return aggregate(
        streaks,
        ["user_id"],
        "sum(n_days) AS active_days",
        "max(n_days) AS longest_streak",
        *sum_aggs,
    )


def _compute_radius_of_gyration(
    activities: DataFrame, points: DataFrame, travel_stats: DataFrame
) -> DataFrame:
    """Compute each user's radius of gyration.

    Centroids are joined to points on `activity_id`, so a user with many points does not become a hot key.
    """
    centroids = travel_stats.where(
        f"hypot(hypot(x, y), z) > n_points * {MIN_CENTRE_METERS}D"
    ).selectExpr(
        "user_id",
        f"{ecef_to_latitude('x', 'y', 'z')} AS centre_lat",
        f"{ecef_to_longitude('x', 'y')} AS centre_lon",
    )
    with_centroids = points.where(COORDINATES_IN_RANGE).join(
        owners(activities).join(centroids, "user_id"), "activity_id"
    )
    distance_expr = distance_km("centre_lat", "centre_lon", "lat", "lon")
    radii = aggregate(
        with_centroids, ["user_id"], f"sqrt(avg(pow({distance_expr}, 2))) AS radius"
    )
    return radii.selectExpr(
        "user_id", f"IF(radius < {MIN_GYRATION_KM}D, 0, radius) AS gyration_km"
    )


def compute_mode_share_rollup(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Aggregate trip count, user count and distance by start month and lower-cased mode, with all subtotals.

    `level` distinguishes subtotal rows from the group of trips with a null mode. `share` is the row's fraction
    of the trips across all modes in its month, or in all months.
    """
    distances = aggregate(build_segments(points).rows, ["activity_id"], "sum(km) AS km")
    trips = owners(
        activities,
        f"{month_start('start_date_time')} AS month",
        "lower(transportation_mode) AS transportation_mode",
    ).join(distances, "activity_id", "left")
    totals = trips.cube("month", "transportation_mode").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'month_mode', 'month', 'mode', 'all') AS level"
        ),
        F.expr("count(*) AS n_activities"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("coalesce(sum(km), 0) AS km"),
    )
    return totals.selectExpr(
        "level",
        "month",
        "transportation_mode",
        "n_activities",
        "n_users",
        "km",
        "n_activities / sum(n_activities) OVER (PARTITION BY level, month) AS share",
    )


def estimate_speed_quantiles(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 speed per lower-cased mode using mergeable quantile sketches."""
    labelled = activities.where("transportation_mode IS NOT NULL").selectExpr(
        "id AS activity_id", "lower(transportation_mode) AS transportation_mode"
    )
    speeds = aggregate(
        build_timed_segments(points, of=labelled),
        ["transportation_mode"],
        "count(*) AS n_segments",
        f"percentile_approx(kmh, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS kmh",
    )
    return speeds.selectExpr(
        "transportation_mode",
        "n_segments",
        "kmh[0] AS p50_kmh",
        "kmh[1] AS p90_kmh",
        "kmh[2] AS p99_kmh",
    )
