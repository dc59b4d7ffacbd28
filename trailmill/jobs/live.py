"""Streaming jobs, run live or backfilled from historical tables. Each writes its tables and checkpoint to `output`."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.plans.workspace import make_output_path
from trailmill.sources.tables import read_table
from trailmill.streaming.backfill import backfill, get_landing_folder
from trailmill.streaming.contacts import DailyContacts
from trailmill.streaming.intake import CleanFixes, IngestTracks
from trailmill.streaming.job import StreamJob
from trailmill.streaming.monitors import CellOccupancy, FeedHealth, LatestPosition
from trailmill.streaming.trips import DailyDistance, InvalidActivities, TripSessions

STREAMING_JOBS = {
    "ingest_tracks": IngestTracks,
    "clean_fixes": CleanFixes,
    "latest_position": LatestPosition,
    "trip_sessions": TripSessions,
    "invalid_activities": InvalidActivities,
    "close_users": DailyContacts,
    "cell_occupancy": CellOccupancy,
    "daily_distance": DailyDistance,
    "feed_health": FeedHealth,
}


def follow(
    spark: SparkSession,
    location: str,
    stream: str,
    output: str,
    landing: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Start or resume one of the `STREAMING_JOBS` on the Parquet files in a landing directory.

    `location` holds the static tables. `landing` defaults to the directory used by a backfill into `output`.
    With a trigger `interval` the job runs until stopped; otherwise it processes the available data and exits.
    """
    if stream not in STREAMING_JOBS:
        raise ValueError(
            f"Unknown stream {stream!r}; the streams are {', '.join(STREAMING_JOBS)}"
        )
    job = STREAMING_JOBS[stream].with_tables(spark, output, location)
    job.start(
        job.landing(landing or get_landing_folder(job)), interval
    ).awaitTermination()
    return job.result()


def stream_ingest_tracks(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Ingest track files as they arrive, and list the loaded files."""
    return _backfill(IngestTracks, spark, location, output)


def stream_clean_fixes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Validate, deduplicate and store GPS fixes from the feed, flagging those from unknown users."""
    return _backfill(CleanFixes, spark, location, output)


def stream_latest_position(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest position of each logger."""
    return _backfill(LatestPosition, spark, location, output)


def stream_trip_sessions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Sessionize the GPS feed into trips."""
    return _backfill(TripSessions, spark, location, output)


def stream_invalid_activities(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Flag activities with recording gaps as their points are appended."""
    return _backfill(InvalidActivities, spark, location, output)


def stream_close_users(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of daily close contacts between users."""
    return _backfill(DailyContacts, spark, location, output)


def stream_cell_occupancy(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Compute grid cell occupancy over sliding ten-minute windows."""
    return _backfill(CellOccupancy, spark, location, output)


def stream_daily_distance(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Maintain each user's daily distance in kilometres."""
    return _backfill(DailyDistance, spark, location, output)


def stream_feed_health(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Count the feed's invalid, late and future-dated rows per hour."""
    return _backfill(FeedHealth, spark, location, output)


def _backfill(
    kind: type[StreamJob], spark: SparkSession, location: str, output: str | None
) -> DataFrame:
    job = kind.with_tables(spark, output or make_output_path(spark, "stream"), location)
    return backfill(job, read_table(spark, location, kind.input_table))
