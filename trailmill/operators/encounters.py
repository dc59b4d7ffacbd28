"""Derive meetings, encounter episodes and shared trips from close pairs of points."""

from pyspark.sql import DataFrame

from trailmill.functions.clock import MAX_GAP_SECONDS, seconds, seconds_to_timestamp
from trailmill.functions.closeness import USER_PAIR, Closeness
from trailmill.functions.geo import COORDINATES_IN_RANGE
from trailmill.operators.proximity import ProximitySearch
from trailmill.operators.tracks import owners
from trailmill.plans.frames import aggregate, suffix_columns
from trailmill.plans.workspace import checkpoint

# The event time of a close pair is the time of its later fix.
PAIR_SECOND_EXPR = "greatest(second_a, second_b)"


def find_meetings(
    activities: DataFrame, points: DataFrame, closeness: Closeness = Closeness()
) -> DataFrame:
    """Return the distinct `user_a, user_b, second` at which two users were close."""
    pairs = ProximitySearch.of_points(activities, points, closeness=closeness).pairs()
    return pairs.selectExpr(*USER_PAIR, f"{PAIR_SECOND_EXPR} AS second").distinct()


def find_encounter_episodes(
    activities: DataFrame,
    points: DataFrame,
    closeness: Closeness = Closeness(),
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Sessionize close pairs into episodes per user pair, with start time, end time and minimum distance.

    A gap longer than `max_gap_seconds` ends an episode. Pairs are pre-aggregated into time buckets too short
    to contain such a gap, so each window processes one row per bucket regardless of the number of pairs.
    """
    pairs = ProximitySearch.of_points(activities, points, closeness=closeness).pairs()
    time_buckets = aggregate(
        pairs.selectExpr(
            "*", f"floor({PAIR_SECOND_EXPR} / {max_gap_seconds + 1}) AS slot"
        ),
        [*USER_PAIR, "slot"],
        f"min({PAIR_SECOND_EXPR}) AS first_second",
        f"max({PAIR_SECOND_EXPR}) AS last_second",
        "sum(n_pairs) AS n_pairs",
        "min(meters) AS meters",
    )
    pair_window = "OVER (PARTITION BY user_a, user_b ORDER BY slot)"
    sessionized = time_buckets.selectExpr(
        "*",
        f"IF(first_second - lag(last_second) {pair_window} <= {max_gap_seconds}, 0, 1) AS opens",
    ).selectExpr("*", f"sum(opens) {pair_window} AS episode")
    return aggregate(
        sessionized,
        [*USER_PAIR, "episode"],
        f"{seconds_to_timestamp('min(first_second)')} AS started_at",
        f"{seconds_to_timestamp('max(last_second)')} AS ended_at",
        "sum(n_pairs) AS n_pairs",
        "min(meters) AS min_meters",
    ).drop("episode")


def find_travel_companions(
    activities: DataFrame,
    points: DataFrame,
    closeness: Closeness = Closeness(),
    min_share: float = 0.5,
) -> DataFrame:
    """Find pairs of trips where at least `min_share` of each trip's points are close to the other trip."""
    valid_points = points.where(COORDINATES_IN_RANGE).selectExpr(
        "activity_id", "id", "lat", "lon", f"{seconds('date_time')} AS second"
    )
    fixes = checkpoint(
        aggregate(
            valid_points,
            ["activity_id", "lat", "lon", "second"],
            "min(id) AS fix",
            "count(*) AS weight",
        )
    )
    point_counts = aggregate(fixes, ["activity_id"], "sum(weight) AS n_points").where(
        "n_points >= 2"
    )
    trips = checkpoint(
        point_counts.join(owners(activities), "activity_id").selectExpr(
            "activity_id AS activity", "user_id AS user", "n_points"
        )
    )
    pairs = ProximitySearch.among(
        fixes,
        closeness,
        trips.selectExpr("activity AS activity_id", "activity", "user"),
    ).pairs()

    matched_fixes = pairs.selectExpr(
        "least(activity_a, activity_b) AS activity_a",
        "greatest(activity_a, activity_b) AS activity_b",
        "stack(2, activity_a, fix_a, weight_a, activity_b, fix_b, weight_b) AS (activity, fix, weight)",
    ).distinct()
    match_counts = aggregate(
        matched_fixes,
        ["activity_a", "activity_b"],
        "sum(weight) FILTER (WHERE activity = activity_a) AS n_close_a",
        "sum(weight) FILTER (WHERE activity = activity_b) AS n_close_b",
    )
    shares = (
        match_counts.join(suffix_columns(trips, "a"), "activity_a")
        .join(suffix_columns(trips, "b"), "activity_b")
        .selectExpr(
            "activity_a",
            "activity_b",
            *USER_PAIR,
            "n_close_a / n_points_a AS share_a",
            "n_close_b / n_points_b AS share_b",
        )
    )
    return shares.where(f"least(share_a, share_b) >= {min_share}D")
