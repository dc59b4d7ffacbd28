"""Detect time gaps in recordings. All points are included, even those with out-of-range coordinates."""

from pyspark.sql import DataFrame

from trailmill.functions.clock import MAX_GAP_SECONDS
from trailmill.operators.tracks import STEP_SECONDS_EXPR, owners, tracks
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups


def with_gaps(points: DataFrame) -> OrderedGroups:
    """Add `gap_seconds` since the previous point: null at the start of a track, negative if the clock jumped back."""
    return (
        tracks(points, "date_time")
        .with_previous(previous_time="date_time")
        .with_columns(gap_seconds=STEP_SECONDS_EXPR)
    )


def compute_point_time_gaps(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the time between each point and the previous point in its track."""
    gaps = with_gaps(points).where("previous_time IS NOT NULL").join(owners(activities))
    return gaps.rows.selectExpr(
        "user_id", "activity_id", "id AS point_id", "gap_seconds"
    )


def invalid_activity_counts(
    activities: DataFrame, points: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Count each user's activities with a gap longer than `max_gap_seconds`. Users with none are omitted."""
    long_gaps = with_gaps(points).rows.where(is_pause_expr(max_gap_seconds))
    return count_invalid_activities_per_user(
        long_gaps.select("activity_id")
        .distinct()
        .join(owners(activities), "activity_id")
    )


def is_pause_expr(max_gap_seconds: int = MAX_GAP_SECONDS) -> str:
    return f"gap_seconds > {max_gap_seconds}"


def count_invalid_activities_per_user(invalid_activities: DataFrame) -> DataFrame:
    return aggregate(invalid_activities, ["user_id"], "count(*) AS invalid_activities")


def split_trips_at_gaps(
    activities: DataFrame, points: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Split each activity into trips, numbered from 1, at gaps longer than `max_gap_seconds`."""
    with_trip_no = with_gaps(points).with_running_sum(
        trip_no=f"IF(gap_seconds <= {max_gap_seconds}, 0, 1)"
    )
    trips = aggregate(
        with_trip_no.rows,
        ["activity_id", "trip_no"],
        "min(id) AS first_point_id",
        "min_by(date_time, id) AS start_date_time",
        "max_by(date_time, id) AS end_date_time",
        "count(*) AS n_points",
    )
    return trips.join(owners(activities), "activity_id").selectExpr(
        "activity_id",
        "int(trip_no) AS trip_no",
        "user_id",
        "first_point_id",
        "start_date_time",
        "end_date_time",
        "n_points",
    )
