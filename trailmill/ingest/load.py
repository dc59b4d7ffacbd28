"""Load a full delivery into empty tables in a single commit."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.ingest import building
from trailmill.ingest.building import ParsedDelivery
from trailmill.ingest.parsing import FILE_KEY, MAX_POINTS
from trailmill.operators import audit
from trailmill.operators.tracks import owners
from trailmill.plans.frames import aggregate, run_concurrently
from trailmill.plans.workspace import stage
from trailmill.schemas import MAX_USER_ID_LENGTH, STORED_TABLES
from trailmill.sources.delivery import RawDataset
from trailmill.sources.ids import HighWaterMarks, highest_ids, update_high_water_marks
from trailmill.sources.publication import Draft, publish, require_empty_or_pending
from trailmill.sources.tables import (
    StoredTables,
    require_empty,
    table_exists,
    table_path,
    write_result,
)

# Written alongside the stored tables: the status of every file, and all malformed lines.
FILE_LOG_PATH = "load_log/files"
QUARANTINE_PATH = "quarantine/rejected_lines"


def load(
    delivery: RawDataset,
    location: str,
    max_points: int = MAX_POINTS,
    max_user_id_length: int = MAX_USER_ID_LENGTH,
) -> StoredTables:
    """Load each accepted file as an activity with its points, and each directory as a user.

    Raises without adding rows if the tables are not empty, a constraint is violated or the delivery changes. If a
    load with the same contents and limits was interrupted after its commit, that load is completed instead.
    """
    spark = delivery.spark
    require_empty_or_pending(spark, location, *STORED_TABLES)
    parsed = ParsedDelivery.of(delivery, max_points)
    file_report = parsed.files()

    def prepare_draft(draft: Draft) -> None:
        require_empty(spark, location, *STORED_TABLES)
        high_water_marks = highest_ids(spark, location)
        files = stage(building.with_ids(file_report, high_water_marks))
        tables = StoredTables(
            parsed.users, building.build_activities(files), parsed.points(files)
        )
        logs = {
            FILE_LOG_PATH: with_load_metadata(files, delivery.uri, max_points),
            QUARANTINE_PATH: parsed.rejected_lines(files),
        }
        validate_and_stage_tables(
            draft, tables, logs, files, high_water_marks, max_user_id_length
        )

    limits = {"max_points": max_points, "max_user_id_length": max_user_id_length}
    sources = {"users": parsed.users, "files": file_report}
    publish(
        spark,
        location,
        {"kind": "load", "delivery": delivery.uri, **limits},
        sources,
        prepare_draft,
    )
    return StoredTables.read(spark, location)


def validate_and_stage_tables(
    draft: Draft,
    tables: StoredTables,
    logs: Mapping[str, DataFrame],
    files: DataFrame,
    high_water_marks: HighWaterMarks,
    max_id_length: int,
) -> None:
    """Validate users and activities, stage all tables and logs, then validate the staged points.

    New ids in `files` must have been assigned above `high_water_marks`.
    """
    audit.require_none(audit.errors_above_points(tables, max_id_length))
    staged_dfs = run_concurrently(
        draft.spark,
        (partial(draft.add, *table) for table in {**tables.by_name(), **logs}.items()),
    )
    staged_tables = StoredTables(*staged_dfs[: len(tables)])
    steps = [
        lambda: building.get_max_ids(files),
        lambda: building.require_same_points(
            staged_tables.trackpoints.where(f"id > {high_water_marks['trackpoints']}"),
            files,
        ),
        lambda: audit.require_none(audit.errors_in_points(staged_tables)),
    ]
    max_assigned_ids, *_ = run_concurrently(draft.spark, steps)
    draft.highest_ids = {
        name: max(max_id, max_assigned_ids.get(name, 0))
        for name, max_id in high_water_marks.items()
    }


def with_load_metadata(files: DataFrame, uri: str | None, max_points: int) -> DataFrame:
    """Add the source `delivery` URI and the `max_points` validation limit as columns for the load log."""
    return files.withColumns(
        {
            "delivery": F.lit(uri).cast("string"),
            "max_points": F.lit(max_points).cast("bigint"),
        }
    )


def assign_and_log_ids(file_report: DataFrame, location: str) -> DataFrame:
    """Return the file report with ids, for jobs that load a single table.

    The first job assigns and logs the ids. Later jobs read them from the log and fail if the files have changed.
    """
    spark = file_report.sparkSession
    if not table_exists(spark, location, FILE_LOG_PATH):
        files = building.with_ids(file_report, highest_ids(spark, location))
        return write_result(
            files,
            location,
            FILE_LOG_PATH,
            check=partial(set_ids_aside, location=location),
        )
    logged_files = spark.read.parquet(table_path(location, FILE_LOG_PATH))
    building.require_same_files(logged_files, file_report)
    return stage(
        file_report.join(
            logged_files.select(*FILE_KEY, "activity_id", "first_point_id"), FILE_KEY
        )
    )


def set_ids_aside(files: DataFrame, location: str) -> None:
    """Reserve the files' ids before they appear in a log, so that no other writer assigns them."""
    update_high_water_marks(files.sparkSession, location, building.get_max_ids(files))


def point_totals(points: DataFrame) -> DataFrame:
    """Compute control totals per activity for reconciling stored points with their source files."""
    return aggregate(
        points, ["activity_id"], "count(*) AS n_points", "sum(altitude) AS altitude_sum"
    )


def totals_per_user(tables: StoredTables) -> DataFrame:
    """Compute control totals for every user in the stored tables."""
    activities = owners(tables.activities, "transportation_mode")
    totals = aggregate(
        activities.join(point_totals(tables.trackpoints), "activity_id", "left"),
        ["user_id"],
        "count(*) AS n_activities",
        "count(transportation_mode) AS n_labelled",
        "sum(n_points) AS n_points",
        "sum(altitude_sum) AS altitude_sum",
    )
    return (
        tables.users.withColumnRenamed("id", "user_id")
        .join(totals, "user_id", "left")
        .fillna(0)
    )
