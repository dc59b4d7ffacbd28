"""Distances travelled, per segment and per day.

Each segment is assigned entirely to the date of its later point. Daily totals are grouped by calendar date or
by run: a maximal sequence of a user's consecutive same-date segments, ordered by activity and point id.
"""

from pyspark.sql import DataFrame

from trailmill.operators.tracks import owners, build_segments
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.workspace import stage

STRETCH_KEYS = ["activity_id", "stretch", "user_id", "transportation_mode", "day"]


def compute_segment_distances(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each segment's length, duration and speed. Speed is null unless the duration is positive."""
    user_segments = build_segments(points).join(
        owners(activities, "transportation_mode")
    )
    return user_segments.rows.selectExpr(
        "user_id",
        "activity_id",
        "id AS point_id",
        "transportation_mode",
        "date(date_time) AS day",
        "km",
        "gap_seconds",
        "IF(gap_seconds > 0, km * 3600 / gap_seconds, NULL) AS kmh",
    )


def _get_labelled_segments(activities: DataFrame, points: DataFrame) -> OrderedGroups:
    labelled_activities = owners(activities, "transportation_mode").where(
        "transportation_mode IS NOT NULL"
    )
    return build_segments(points, of=labelled_activities).with_columns(
        day="date(date_time)"
    )


def daily_distance(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Sum kilometres per user, run and mode over the activities that have a mode.

    Consecutive same-date segments of each track are pre-aggregated into a `stretch`, so numbering a user's
    runs processes about one row per activity rather than one per point.
    """
    with_stretch_no = (
        _get_labelled_segments(activities, points)
        .with_previous(previous_day="day")
        .with_running_sum(stretch="IF(day = previous_day, 0, 1)")
    )
    return aggregate_daily_runs(
        stage(aggregate(with_stretch_no.rows, STRETCH_KEYS, "sum(km) AS km"))
    )


def aggregate_daily_runs(stretch_totals: DataFrame) -> DataFrame:
    """Build the `daily_distance` result from staged `km` totals grouped by `STRETCH_KEYS`."""
    runs = (
        OrderedGroups.per_group(stretch_totals, ["user_id"], ["activity_id", "stretch"])
        .with_previous(previous_day="day")
        .with_running_sum(run="IF(day = previous_day, 0, 1)")
        .with_next(next_run="IF(day = previous_day, NULL, run)")
    )
    return aggregate(
        runs.rows,
        ["user_id", "run", "day", "transportation_mode"],
        "sum(km) AS km",
        "max(next_run) IS NULL AS last_run",
    )


def _get_longest_per_mode(totals: DataFrame) -> DataFrame:
    # Round to six decimals so that floating-point summation order does not affect the ranking.
    longest = aggregate(
        totals,
        ["transportation_mode"],
        "min_by(struct(user_id AS top_user, day, km AS distance), struct(-round(km, 6), user_id, day)) AS best",
    )
    return longest.select("transportation_mode", "best.*")


def longest_finished_run(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the user with the longest run per mode. Each user's last run is excluded as unfinished."""
    return find_longest_finished_run(daily_distance(activities, points))


def find_longest_finished_run(runs: DataFrame) -> DataFrame:
    return _get_longest_per_mode(runs.where("NOT last_run")).drop("day")


def find_longest_calendar_day(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the user and calendar date with the greatest total distance for each mode."""
    daily_totals = aggregate(
        _get_labelled_segments(activities, points).rows,
        ["user_id", "day", "transportation_mode"],
        "sum(km) AS km",
    )
    return _get_longest_per_mode(daily_totals)
