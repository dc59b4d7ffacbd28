"""Track and segment views of activity points, shared by the other operators.

A track is an activity's points ordered by id. This matches the order in the source file, which is not always
timestamp order. A segment connects two consecutive in-range points of a track.
"""

from pyspark.sql import DataFrame

from trailmill.functions.clock import MAX_GAP_SECONDS, seconds
from trailmill.functions.geo import COORDINATES_IN_RANGE, distance_km
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups

STEP_KM_EXPR = distance_km("previous_lat", "previous_lon", "lat", "lon")
STEP_SECONDS_EXPR = f"({seconds('date_time')} - {seconds('previous_time')})"


def owners(activities: DataFrame, *columns: str) -> DataFrame:
    """Select `activity_id`, `user_id` and any extra SQL expressions from activities, for joining to points."""
    return activities.selectExpr("id AS activity_id", "user_id", *columns)


def join_points_with_activity(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Enrich each point with the user and transportation mode of its activity."""
    joined = points.join(owners(activities, "transportation_mode"), "activity_id")
    return joined.selectExpr(*points.columns, "user_id", "transportation_mode")


def tracks(points: DataFrame, *columns: str) -> OrderedGroups:
    """Return the given point columns, grouped by activity and ordered by id."""
    return OrderedGroups.per_group(
        points.selectExpr("activity_id", "id", *columns), ["activity_id"], ["id"]
    )


def build_segments(points: DataFrame, of: DataFrame | None = None) -> OrderedGroups:
    """Return one row per segment: its end point with `km`, `gap_seconds` and the previous position.

    If given, `of` must have one row per `activity_id`. Only those activities are processed, and its columns are added.
    """
    valid_points = tracks(points, "lat", "lon", "date_time").where(COORDINATES_IN_RANGE)
    if of is not None:
        valid_points = valid_points.join(of)
    return (
        valid_points.with_previous(
            previous_lat="lat", previous_lon="lon", previous_time="date_time"
        )
        .where("previous_lat IS NOT NULL")
        .with_columns(km=STEP_KM_EXPR, gap_seconds=STEP_SECONDS_EXPR)
    )


def build_timed_segments(points: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Return segments with their speed `kmh`, excluding non-positive durations and recording pauses."""
    timed_segments = build_segments(points, of).rows.where(
        f"gap_seconds BETWEEN 1 AND {MAX_GAP_SECONDS}"
    )
    return timed_segments.selectExpr("*", "km * 3600 / gap_seconds AS kmh")


def get_track_endpoints(points: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return `n_points` and the `first_` and `last_` `lat`, `lon` and `date_time` of each activity's in-range points.

    Uses an aggregation rather than a window, so only about one row per activity is shuffled.
    """
    endpoint_exprs = (
        f"{agg_func}({column}, id) AS {prefix}_{column}"
        for prefix, agg_func in (("first", "min_by"), ("last", "max_by"))
        for column in ("lat", "lon", "date_time")
    )
    return aggregate(
        points.where(COORDINATES_IN_RANGE),
        ["activity_id"],
        "count(*) AS n_points",
        *endpoint_exprs,
        *agg_exprs,
    )
