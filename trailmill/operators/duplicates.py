"""Activity deduplication and overlap detection."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.modes import collate_ci_ai
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.workspace import stage

_TRIP_KEYS = ["user_id", "start_date_time", "end_date_time", "has_mode", "mode"]


def _with_trip_key(activities: DataFrame) -> DataFrame:
    """Complete the deduplication key: user, start, end and mode, ignoring the mode's case and accents."""
    return activities.withColumns(
        {
            "has_mode": F.expr("transportation_mode IS NOT NULL"),
            "mode": collate_ci_ai(F.expr("coalesce(transportation_mode, '')")),
        }
    )


def find_duplicate_activities(activities: DataFrame) -> DataFrame:
    """Return one row per duplicated trip, using the spelling of its mode that sorts first."""
    trips = aggregate(
        _with_trip_key(activities),
        _TRIP_KEYS,
        "min(transportation_mode) AS transportation_mode",
        "count(*) AS n_copies",
    )
    return trips.where("n_copies > 1").select(
        "user_id", "transportation_mode", "start_date_time", "end_date_time", "n_copies"
    )


class DeduplicationResult(NamedTuple):
    """The deduplicated tables, and each `removed` activity with its `survivor_id` and `n_points`."""

    activities: DataFrame
    points: DataFrame
    removed: DataFrame


def deduplicate_activities(
    activities: DataFrame, points: DataFrame
) -> DeduplicationResult:
    """Keep the activity with the lowest id for each trip, and drop its duplicates and their points."""
    keyed_activities = _with_trip_key(activities)
    duplicate_groups = aggregate(
        keyed_activities, _TRIP_KEYS, "min(id) AS survivor_id", "count(*) AS n_copies"
    ).where("n_copies > 1")
    duplicates = stage(
        keyed_activities.join(duplicate_groups, _TRIP_KEYS)
        .where("id != survivor_id")
        .selectExpr("id AS activity_id", "survivor_id")
    )
    return DeduplicationResult(
        activities=activities.join(
            duplicates.selectExpr("activity_id AS id"), "id", "left_anti"
        ),
        points=points.join(duplicates, "activity_id", "left_anti").select(
            *points.columns
        ),
        removed=duplicates.join(
            _count_points_per_activity(points), "activity_id", "left"
        ).fillna(0, ["n_points"]),
    )


def build_deduplication_report(result: DeduplicationResult) -> DataFrame:
    """Report each retained activity's point count and how many duplicate activities and points were removed."""
    removed_counts = aggregate(
        result.removed,
        ["survivor_id"],
        "count(*) AS removed_activities",
        "sum(n_points) AS removed_points",
    )
    return (
        result.activities.selectExpr("id AS activity_id", "user_id")
        .join(_count_points_per_activity(result.points), "activity_id", "left")
        .join(
            removed_counts.withColumnRenamed("survivor_id", "activity_id"),
            "activity_id",
            "left",
        )
        .fillna(0, ["n_points", "removed_activities", "removed_points"])
    )


def _count_points_per_activity(points: DataFrame) -> DataFrame:
    return aggregate(points, ["activity_id"], "count(*) AS n_points")


def find_overlapping_activities(activities: DataFrame) -> DataFrame:
    """Return activities that overlap others of the same user in time, with their overlap counts.

    A shared endpoint is not an overlap. Running counts avoid a self-join: the overlap count is the number of
    activities that start before this one ends, minus those that have ended by its start, minus one for itself.
    """
    events = activities.where("end_date_time > start_date_time").selectExpr(
        "id AS activity_id",
        "user_id",
        "stack(2, start_date_time, 1, end_date_time, 0) AS (time, is_start)",
    )
    running_counts = OrderedGroups.per_group(
        events, ["user_id"], ["time", "is_start", "activity_id"]
    ).with_running_sum(n_started="is_start", n_ended="1 - is_start")
    overlaps = aggregate(
        running_counts.rows,
        ["activity_id", "user_id"],
        "sum(IF(is_start = 1, -n_ended, n_started)) - 1 AS n_overlaps",
    )
    return overlaps.where("n_overlaps > 0")
