"""The thirteen standard queries on the stored tables, their corrected variants, and a combined report."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from trailmill.functions.closeness import Closeness
from trailmill.jobs.reporting import Query, compute_once, write_query_results
from trailmill.operators import altitude, distance, duplicates, gaps, proximity, usage
from trailmill.operators.stretches import Stretches
from trailmill.plans.workspace import make_output_path
from trailmill.sources.tables import StoredTables, read_table, read_tracks


def table_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows in the users, activities and trackpoints tables."""
    return usage.count_table_rows(*StoredTables.read(spark, location))


def points_per_user_stats(spark: SparkSession, location: str) -> DataFrame:
    """Compute the minimum, maximum and mean number of points per user."""
    return usage.compute_points_per_user_stats(*read_tracks(spark, location))


def top_users_by_activities(
    spark: SparkSession, location: str, count: int = 15
) -> DataFrame:
    """Return the top users by activity count."""
    return usage.top_users_by_activities(
        read_table(spark, location, "activities"), count
    )


def users_by_mode(spark: SparkSession, location: str, mode: str = "bus") -> DataFrame:
    """Return the users who have used the given transport mode."""
    return usage.users_by_mode(read_table(spark, location, "activities"), mode)


def top_users_by_modes(
    spark: SparkSession, location: str, count: int = 10
) -> DataFrame:
    """Return the top users by number of distinct transport modes."""
    return usage.get_top_users_by_modes(
        read_table(spark, location, "activities"), count
    )


def duplicate_activities(spark: SparkSession, location: str) -> DataFrame:
    """Find activities that are recorded more than once."""
    return duplicates.find_duplicate_activities(
        read_table(spark, location, "activities")
    )


def overnight_activities(spark: SparkSession, location: str) -> DataFrame:
    """Return activities whose end day of month is greater than their start day of month."""
    return usage.filter_ending_on_later_day_of_month(
        read_table(spark, location, "activities")
    )


def overnight_user_count(spark: SparkSession, location: str) -> DataFrame:
    """Count users with an activity whose end day of month is greater than its start day of month."""
    return usage.count_distinct_users(overnight_activities(spark, location))


def overnight_activities_corrected(spark: SparkSession, location: str) -> DataFrame:
    """Return activities that start and end on different dates, including across month boundaries."""
    return usage.filter_ending_on_other_date(read_table(spark, location, "activities"))


def overnight_user_count_corrected(spark: SparkSession, location: str) -> DataFrame:
    """Count users with an activity that starts and ends on different dates."""
    return usage.count_distinct_users(overnight_activities_corrected(spark, location))


def close_user_count(
    spark: SparkSession, location: str, meters: float = 50.0, seconds: int = 30
) -> DataFrame:
    """Count users who have been within `meters` and `seconds` of another user."""
    return proximity.count_close_users(
        *read_tracks(spark, location), Closeness(meters, seconds)
    )


def altitude_gain(spark: SparkSession, location: str, count: int = 15) -> DataFrame:
    """Return the top users by altitude gain, including deltas across activity boundaries."""
    return altitude.altitude_gain(
        *read_tracks(spark, location), count, across_activities=True
    )


def altitude_gain_corrected(
    spark: SparkSession, location: str, count: int = 15
) -> DataFrame:
    """Return the top users by altitude gain, excluding deltas across activity boundaries."""
    return altitude.altitude_gain(
        *read_tracks(spark, location), count, across_activities=False
    )


def longest_daily_distance(spark: SparkSession, location: str) -> DataFrame:
    """For each transport mode, return the user who travelled furthest in a completed same-date run."""
    return distance.longest_finished_run(*read_tracks(spark, location))


def longest_daily_distance_corrected(spark: SparkSession, location: str) -> DataFrame:
    """For each transport mode, return the user who travelled furthest on one calendar date."""
    return distance.find_longest_calendar_day(*read_tracks(spark, location))


def invalid_activity_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count each user's activities with a recording gap longer than five minutes."""
    return gaps.invalid_activity_counts(*read_tracks(spark, location))


def most_used_mode(spark: SparkSession, location: str) -> DataFrame:
    """Return each labelled user's most frequent transport mode."""
    return usage.get_most_used_mode(
        read_table(spark, location, "users"), read_table(spark, location, "activities")
    )


STANDING_QUESTIONS = (
    table_counts,
    points_per_user_stats,
    top_users_by_activities,
    users_by_mode,
    top_users_by_modes,
    duplicate_activities,
    overnight_user_count,
    overnight_activities,
    close_user_count,
    altitude_gain,
    longest_daily_distance,
    invalid_activity_counts,
    most_used_mode,
)

# These queries need ordered points, so the report computes them all from a single pass.
_STRETCH_QUERIES = {
    altitude_gain: Stretches.altitude_gain,
    longest_daily_distance: Stretches.longest_finished_run,
    invalid_activity_counts: Stretches.invalid_activity_counts,
}


def answer_report(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write each standard query's result under the query name, and return row and user counts per result."""
    get_stretches = compute_once(lambda: Stretches.of(*read_tracks(spark, location)))
    queries = [
        (
            _make_stretch_query(query, get_stretches)
            if query in _STRETCH_QUERIES
            else query
        )
        for query in STANDING_QUESTIONS
    ]
    return write_query_results(
        spark, location, output or make_output_path(spark, "answers"), queries
    )


def _make_stretch_query(query: Query, get_stretches: Callable[[], Stretches]) -> Query:
    return wraps(query)(
        lambda spark, location: _STRETCH_QUERIES[query](get_stretches())
    )
