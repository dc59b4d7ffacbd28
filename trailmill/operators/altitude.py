"""Altitude gain and imputation of missing altitudes.

A delta is the change from one known altitude to the next. Deltas can be computed within each activity, or
over all points ordered by activity and point id. In that global order an activity's first delta is
relative to the end of the previous activity, even if it belongs to another user.
"""

from pyspark.sql import DataFrame

from trailmill.functions.geo import METERS_PER_FOOT
from trailmill.operators.tracks import owners, tracks
from trailmill.operators.usage import get_top_users
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.workspace import checkpoint
from trailmill.schemas import UNKNOWN_ALTITUDE

HAS_KNOWN_ALTITUDE = f"altitude != {UNKNOWN_ALTITUDE}"

_END_ALTITUDES = (
    "min_by(altitude, id) AS first_altitude",
    "max_by(altitude, id) AS last_altitude",
)


def _deltas_within_activities(points: DataFrame) -> OrderedGroups:
    """Return points of known altitude with their delta, `step_feet`, which is null for the first in each activity."""
    known_points = (
        tracks(points, "altitude")
        .where(HAS_KNOWN_ALTITUDE)
        .with_previous(previous_altitude="altitude")
    )
    return known_points.with_columns(step_feet="bigint(altitude) - previous_altitude")


def _deltas_between_activities(endpoints: DataFrame) -> DataFrame:
    """Add `step_feet`, the delta from the previous activity's last altitude to each activity's first."""
    ordered = OrderedGroups.whole_table(endpoints, ["activity_id"]).with_previous(
        previous_altitude="last_altitude"
    )
    return ordered.with_columns(
        step_feet="bigint(first_altitude) - previous_altitude"
    ).rows


def compute_altitude_deltas(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return every altitude delta in global point order, flagging those that cross an activity boundary."""
    users = owners(activities)
    endpoints = aggregate(
        points.where(HAS_KNOWN_ALTITUDE),
        ["activity_id"],
        "min(id) AS id",
        *_END_ALTITUDES,
    )
    columns = ("user_id", "activity_id", "id AS point_id", "step_feet")
    within = (
        _deltas_within_activities(points)
        .join(users)
        .rows.selectExpr(*columns, "false AS crosses_activity")
    )
    between = _deltas_between_activities(
        endpoints.join(users, "activity_id")
    ).selectExpr(*columns, "true AS crosses_activity")
    return within.unionByName(between).where("step_feet IS NOT NULL")


def altitude_gain(
    activities: DataFrame,
    points: DataFrame,
    top_n: int = 15,
    across_activities: bool = True,
) -> DataFrame:
    """Return the top users by the sum of their positive altitude deltas, in metres.

    With `across_activities`, the delta from the previous activity also counts, for the later activity's user.
    """
    gains = aggregate(
        _deltas_within_activities(points).rows,
        ["activity_id"],
        "sum(greatest(step_feet, 0)) AS feet",
        *_END_ALTITUDES,
    )
    return rank_users_by_altitude_gain(
        gains.join(owners(activities), "activity_id"), top_n, across_activities
    )


def rank_users_by_altitude_gain(
    gains: DataFrame, top_n: int, across_activities: bool
) -> DataFrame:
    """Compute `altitude_gain` from each activity's user, gain in `feet`, and first and last known altitude."""
    if across_activities:
        gains = _deltas_between_activities(checkpoint(gains)).selectExpr(
            "user_id", "feet + greatest(step_feet, 0) AS feet"
        )
    user_gains = aggregate(gains, ["user_id"], "sum(feet) AS feet").where("feet > 0")
    return get_top_users(user_gains, "feet", top_n).selectExpr(
        "user_rank", "user_id", f"double(feet * {METERS_PER_FOOT}) AS meters_gained"
    )


def fill_unknown_altitudes(points: DataFrame) -> DataFrame:
    """Impute each unknown altitude from the nearest known altitudes in its track.

    `method` is 'between' for a linear interpolation by position in the track, 'nearest' if only one
    side has a known altitude, and 'none' if neither has.
    """
    known_point_expr = f"IF({HAS_KNOWN_ALTITUDE}, struct(position, altitude), NULL)"
    unknown_points = (
        tracks(points, "altitude")
        .with_running_sum(position="1")
        .with_previous(before=known_point_expr)
        .with_next(after=known_point_expr)
        .where(f"altitude = {UNKNOWN_ALTITUDE}")
        .with_columns(
            weighted="before.altitude * (after.position - position) + after.altitude * (position - before.position)",
            span="after.position - before.position",
        )
    )
    # Use integer arithmetic so that exact halves always round away from zero.
    interpolated = "(2 * weighted + IF(weighted < 0, -span, span)) DIV (2 * span)"
    return unknown_points.rows.selectExpr(
        "id AS point_id",
        "activity_id",
        f"int(coalesce({interpolated}, before.altitude, after.altitude)) AS altitude_feet",
        """CASE WHEN span IS NOT NULL THEN 'between'
                WHEN coalesce(before, after) IS NOT NULL THEN 'nearest'
                ELSE 'none' END AS method""",
    )
