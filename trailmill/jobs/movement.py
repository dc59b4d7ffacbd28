"""Jobs that analyse individual tracks, trips and users."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.operators import (
    altitude,
    cleaning,
    diaries,
    distance,
    duplicates,
    gaps,
    profiles,
    simplification,
    stays,
)
from trailmill.plans.workspace import make_output_path
from trailmill.sources.tables import StoredTables, read_table, read_tracks, write_result


def altitude_steps(spark: SparkSession, location: str) -> DataFrame:
    """Compute deltas between consecutive known altitudes, flagging those that cross an activity boundary."""
    return altitude.compute_altitude_deltas(*read_tracks(spark, location))


def fill_unknown_altitudes(spark: SparkSession, location: str) -> DataFrame:
    """Impute missing altitudes."""
    return altitude.fill_unknown_altitudes(read_table(spark, location, "trackpoints"))


def point_time_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Compute the time gap between each point and the previous one."""
    return gaps.compute_point_time_gaps(*read_tracks(spark, location))


def split_trips_at_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Split activities into continuous trips at gaps longer than five minutes."""
    return gaps.split_trips_at_gaps(*read_tracks(spark, location))


def segment_distances(spark: SparkSession, location: str) -> DataFrame:
    """Compute the distance, duration and speed of each segment between consecutive points."""
    return distance.compute_segment_distances(*read_tracks(spark, location))


def daily_distance(spark: SparkSession, location: str) -> DataFrame:
    """Compute distance in kilometres per user, consecutive same-date run and transport mode."""
    return distance.daily_distance(*read_tracks(spark, location))


def resample_tracks(
    spark: SparkSession, location: str, tick_seconds: int = 60
) -> DataFrame:
    """Resample all tracks to a common time grid with an interval of `tick_seconds`."""
    return cleaning.resample_tracks(*read_tracks(spark, location), tick_seconds)


def simplify_tracks(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    tolerance_meters: float = 10.0,
) -> DataFrame:
    """Simplify each track to within `tolerance_meters` and write the retained points."""
    simplified_tracks = simplification.simplify_tracks(
        *read_tracks(spark, location), tolerance_meters
    )
    return write_result(
        simplified_tracks,
        output or make_output_path(spark, "tracks"),
        "simplified_tracks",
    )


def stay_points(
    spark: SparkSession, location: str, meters: float = 50.0, min_seconds: int = 300
) -> DataFrame:
    """Detect stay points and return their locations and durations."""
    return stays.detect_stay_points(*read_tracks(spark, location), meters, min_seconds)


def overlapping_activities(spark: SparkSession, location: str) -> DataFrame:
    """Find activities that overlap in time with another activity of the same user."""
    return duplicates.find_overlapping_activities(
        read_table(spark, location, "activities")
    )


def label_points_by_interval(spark: SparkSession, location: str) -> DataFrame:
    """Assign each point the transport mode of the labelled interval that contains it."""
    return diaries.label_points_by_interval(
        *read_tracks(spark, location), read_table(spark, location, "mode_labels")
    )


def trip_legs(spark: SparkSession, location: str) -> DataFrame:
    """Split activities into legs where the mode label changes, and compute the length of each leg."""
    return diaries.split_trip_legs(
        *read_tracks(spark, location), read_table(spark, location, "mode_labels")
    )


def diary_match_report(spark: SparkSession, location: str) -> DataFrame:
    """Report per user how many mode labels exactly match an activity, with reasons for the mismatches."""
    activities, labels = (
        read_table(spark, location, name) for name in ("activities", "mode_labels")
    )
    return diaries.diary_match_report(activities, labels)


def mode_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Count transitions between consecutive mode labels."""
    return diaries.count_mode_transitions(read_table(spark, location, "mode_labels"))


def activity_summary(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the point count, duration, distance, altitude gain and longest gap of every activity."""
    summary = profiles.summarize_activities(*read_tracks(spark, location))
    return write_result(
        summary, output or make_output_path(spark, "summary"), "activity_summary"
    )


def user_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each user's travel volume, regularity and geographic range."""
    return profiles.build_user_profiles(*StoredTables.read(spark, location))


def mode_share_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate trip counts, user counts and kilometres by month and transport mode, with subtotals."""
    return profiles.compute_mode_share_rollup(*read_tracks(spark, location))


def approx_speed_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper percentiles of speed per transport mode."""
    return profiles.estimate_speed_quantiles(*read_tracks(spark, location))
