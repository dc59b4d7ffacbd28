"""Ingestion jobs. `location` points to a raw dataset, either as a directory tree or as archived tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailmill.ingest import building, comparing, load, merge, parsing
from trailmill.ingest.building import IS_ACCEPTED
from trailmill.ingest.commits import IncrementalLoad
from trailmill.ingest.parsing import FILE_KEY, MAX_POINTS
from trailmill.ingest.versions import Tables, copy_tables, write_version
from trailmill.operators import audit
from trailmill.plans.workspace import make_output_path, stage
from trailmill.sources.folder_tree import (
    read_raw_dataset,
    read_diaries,
    read_labeled_ids,
    read_user_dirs,
)
from trailmill.sources.tables import (
    create_table,
    read_table,
    read_tracks,
    require_empty,
    write_result,
)


def ingest_dataset(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Load a raw dataset into empty tables, and return control totals per user."""
    tables = load.load(
        read_raw_dataset(spark, location),
        output or make_output_path(spark, "tables"),
        max_points,
    )
    return load.totals_per_user(tables)


def ingest_in_commits(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    n_commits: int = 4,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Start or resume a load split into `n_commits` commits, and list the loaded files."""
    loader = IncrementalLoad(
        spark, output or make_output_path(spark, "tables"), max_points
    )
    loader.load(read_raw_dataset(spark, location), n_commits)
    return loader.stored_files()


def ingest_new_files(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    n_commits: int = 1,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Append new files to the tables in `output`, however those were populated, and list all loaded files.

    Files are identified by name, so a trip resent under a new file name creates a duplicate activity; use
    `merge_delivery` to upsert it. If `output` is omitted, the tables at `location` are first copied to a new directory.
    """
    if not output:
        output = make_output_path(spark, "tables")
        copy_tables(spark, location, output)
    loader = IncrementalLoad(spark, output, max_points)
    loader.add_delivery(read_raw_dataset(spark, location), n_commits)
    return loader.receipts()


def compare_delivery(
    spark: SparkSession,
    location: str,
    stored: str | None = None,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Report whether each accepted file's trip is new, identical or changed relative to the `stored` tables."""
    files = building.judge_files(read_raw_dataset(spark, location).tracks, max_points)
    return comparing.compare_files(files, *read_tracks(spark, stored or location))


def merge_delivery(
    spark: SparkSession,
    location: str,
    stored: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert a raw dataset into a new version of the `stored` tables (default: `location`), and return a report."""
    output = output or make_output_path(spark, "tables")
    merge.merge(read_raw_dataset(spark, location), stored or location, output)
    return merge.merge_report(spark, output)


def relabel_activities(
    spark: SparkSession,
    location: str,
    stored: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the `stored` activities with modes from a raw dataset's label files, and return the mode changes."""
    stored, output = stored or location, output or make_output_path(spark, "tables")
    labels = stage(scan_labels(spark, location))

    def relabel(tables: Tables) -> Tables:
        return {"activities": merge.relabel(tables["activities"], labels)}

    write_version(
        spark, stored, output, "relabelling", ["activities"], relabel, labels=labels
    )
    return merge.mode_changes(
        *(read_table(spark, path, "activities") for path in (stored, output))
    )


def load_users(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the users table from a raw dataset, without reading the contents of any user directory."""
    users = stage(
        building.build_users(
            read_user_dirs(spark, location), read_labeled_ids(spark, location)
        )
    )
    audit.require_none(audit.errors_within(users, "users"))
    return create_table(users, output or make_output_path(spark, "tables"), "users")


def load_activities(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the activities table from a raw dataset, and log each activity's source file."""
    output = output or make_output_path(spark, "tables")
    require_empty(spark, output, "activities")
    files = load.assign_and_log_ids(_read_files_with_modes(spark, location), output)
    return building.with_activity_lineage(
        create_table(building.build_activities(files), output, "activities"), files
    )


def load_trackpoints(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the trackpoints table from a raw dataset, and return each point with its source file and line."""
    output = output or make_output_path(spark, "tables")
    require_empty(spark, output, "trackpoints")
    tracks = read_raw_dataset(spark, location).tracks
    files = load.assign_and_log_ids(building.judge_files(tracks), output)
    validate = partial(building.require_same_points, files=files)
    return building.with_point_lineage(
        create_table(
            building.build_points(files, tracks), output, "trackpoints", validate
        ),
        files,
    )


def track_file_report(
    spark: SparkSession, location: str, max_points: int = MAX_POINTS
) -> DataFrame:
    """Report whether a load would accept each raw file, with the reason for any rejection."""
    lines = parsing.parse_track_lines(
        read_raw_dataset(spark, location).track_lines, max_points
    )
    return parsing.build_file_report(lines, max_points).drop("checksum")


def rejected_lines(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed track and label lines with their source file, line number and rejection reason."""
    raw_dataset = read_raw_dataset(spark, location)
    track_rejects = parsing.get_rejected_track_lines(
        parsing.parse_track_lines(raw_dataset.track_lines)
    )
    label_rejects = parsing.get_rejected_label_lines(
        parsing.parse_label_lines(raw_dataset.label_lines, raw_dataset.labeled_ids)
    )
    return write_result(
        track_rejects.unionByName(label_rejects),
        output or make_output_path(spark, "validation"),
        load.QUARANTINE_PATH,
    )


def scan_labels(spark: SparkSession, location: str) -> DataFrame:
    """Return the valid mode labels of the users listed in `labeled_ids`."""
    return parsing.mode_labels(
        parsing.parse_label_lines(*read_diaries(spark, location))
    )


def scan_labeled_ids(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct user IDs in `labeled_ids`."""
    return parsing.get_labeled_users(read_labeled_ids(spark, location))


def scan_track_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the data lines of every track file, with line numbers."""
    return parsing.extract_data_lines(read_raw_dataset(spark, location).track_lines)


def drop_oversize_tracks(
    spark: SparkSession, location: str, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return the track files within the `max_points` limit, with their data line counts."""
    return parsing.get_files_within_limit(
        read_raw_dataset(spark, location).track_lines, max_points
    )


def track_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Return the start and end timestamps of every accepted track file."""
    return (
        track_file_report(spark, location)
        .where(IS_ACCEPTED)
        .select(*FILE_KEY, "start_date_time", "end_date_time")
    )


def match_labels(spark: SparkSession, location: str) -> DataFrame:
    """Return every accepted track file with the mode label that exactly matches its time range, if any."""
    return (
        _read_files_with_modes(spark, location)
        .where(IS_ACCEPTED)
        .drop("status", "n_data_lines", "checksum")
    )


def _read_files_with_modes(spark: SparkSession, location: str) -> DataFrame:
    return building.ParsedDelivery.of(read_raw_dataset(spark, location)).files()
