"""Upsert a subsequent delivery into the stored tables, writing the result as a new version."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.ingest.building import (
    IS_ACCEPTED,
    TRIP_KEY,
    ParsedDelivery,
    build_activities,
    with_ids,
)
from trailmill.ingest.commits import CommitLog
from trailmill.ingest.load import (
    FILE_LOG_PATH,
    QUARANTINE_PATH,
    validate_and_stage_tables,
    point_totals,
    with_load_metadata,
)
from trailmill.ingest.parsing import FILE_KEY, MAX_POINTS
from trailmill.operators.diaries import first_label_per_interval
from trailmill.plans.frames import aggregate
from trailmill.plans.workspace import stage
from trailmill.schemas import MAX_USER_ID_LENGTH, STORED_TABLES
from trailmill.sources.delivery import RawDataset
from trailmill.sources.filesystem import Folder
from trailmill.sources.ids import HighWaterMarks, highest_ids
from trailmill.sources.publication import (
    Draft,
    files_of,
    publish,
    require_empty_or_pending,
)
from trailmill.sources.tables import StoredTables, require_empty, table_path

MERGE_LOG_PATH = "load_log/merged"
_MERGE_LOG_SCHEMA = "activity_id BIGINT, file_name STRING, action STRING"


def merge(
    delivery: RawDataset,
    source_location: str,
    location: str,
    max_points: int = MAX_POINTS,
    max_user_id_length: int = MAX_USER_ID_LENGTH,
) -> StoredTables:
    """Merge the delivery with the tables at `source_location` and write the result to a new `location`.

    Files are deduplicated on the merge key (user, start, end), keeping the lowest file name. Matched
    activities keep their id and mode and have their points replaced; unmatched trips are inserted. Users
    are upserted, refreshing `has_labels`. Repeating a merge adds no rows. Raises if `location` has rows,
    unless resuming an interrupted merge of the same contents into the same tables.
    """
    spark = delivery.spark
    require_empty_or_pending(spark, location, *STORED_TABLES)
    history = CommitLog(spark, source_location).hand_over()
    existing = StoredTables.read(spark, source_location)
    parsed = ParsedDelivery.of(delivery, max_points)
    files = stage(parsed.files())

    def prepare_draft(draft: Draft) -> None:
        require_empty(spark, location, *STORED_TABLES)
        high_water_marks = highest_ids(spark, source_location)
        targets = stage(
            _get_merge_targets(files, existing.activities, high_water_marks)
        )
        unchanged_points = existing.trackpoints.join(
            targets.where("action = 'replaced'"), "activity_id", "left_anti"
        )
        merged = StoredTables(
            existing.users.join(parsed.users, "id", "left_anti").unionByName(
                parsed.users
            ),
            existing.activities.unionByName(
                build_activities(targets.where("action = 'inserted'"))
            ),
            unchanged_points.unionByName(parsed.points(targets)),
        )
        files_with_ids = files.join(
            targets.select(*FILE_KEY, "activity_id", "first_point_id"), FILE_KEY, "left"
        )
        logs = {
            **history,
            FILE_LOG_PATH: with_load_metadata(files_with_ids, delivery.uri, max_points),
            QUARANTINE_PATH: parsed.rejected_lines(files),
            MERGE_LOG_PATH: targets.select("activity_id", "file_name", "action"),
        }
        validate_and_stage_tables(
            draft, merged, logs, targets, high_water_marks, max_user_id_length
        )

    parameters = {
        "kind": "merge",
        "delivery": delivery.uri,
        "stored": Folder(spark, source_location).uri(),
    }
    parameters |= {"max_points": max_points, "max_user_id_length": max_user_id_length}
    sources = {
        "users": parsed.users,
        "files": files,
        "stored_files": files_of(spark, source_location, STORED_TABLES),
    }
    publish(spark, location, parameters, sources, prepare_draft)
    return StoredTables.read(spark, location)


def _get_merge_targets(
    files: DataFrame, activities: DataFrame, high_water_marks: HighWaterMarks
) -> DataFrame:
    """Return one row per activity to insert or replace, with its `action` and newly allocated ids."""
    first_file_expr = "min(struct(file_name, status, n_data_lines, checksum, transportation_mode)) AS file"
    deduplicated_files = aggregate(files.where(IS_ACCEPTED), TRIP_KEY, first_file_expr)
    joined = deduplicated_files.select(*TRIP_KEY, "file.*").join(
        activities.selectExpr(*TRIP_KEY, "id AS stored_id"), TRIP_KEY, "left"
    )
    return with_ids(
        joined, high_water_marks, order=["stored_id", *FILE_KEY]
    ).selectExpr(
        "* EXCEPT (activity_id, stored_id)",
        "coalesce(stored_id, activity_id) AS activity_id",
        "IF(stored_id IS NULL, 'inserted', 'replaced') AS action",
    )


def merge_report(spark: SparkSession, location: str) -> DataFrame:
    """Return the merge action and point control totals for each activity at `location`."""
    tables = StoredTables.read(spark, location)
    actions = spark.read.schema(_MERGE_LOG_SCHEMA).parquet(
        table_path(location, MERGE_LOG_PATH)
    )
    return (
        tables.activities.withColumnRenamed("id", "activity_id")
        .join(actions, "activity_id", "left")
        .join(point_totals(tables.trackpoints), "activity_id", "left")
        .fillna({"action": "kept", "n_points": 0, "altitude_sum": 0})
        .selectExpr(
            *TRIP_KEY,
            "IF(action = 'inserted', NULL, activity_id) AS stored_id",
            "transportation_mode",
            "action",
            "n_points",
            "altitude_sum",
        )
    )


def relabel(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Update each activity's mode from the first label with the same user, start and end. Modes are never cleared."""
    modes = first_label_per_interval(labels).withColumnRenamed(
        "transportation_mode", "label_mode"
    )
    return activities.join(modes, TRIP_KEY, "left").selectExpr(
        "id",
        *TRIP_KEY,
        "coalesce(label_mode, transportation_mode) AS transportation_mode",
    )


def mode_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each activity's old and new mode, with an `action` of 'filled', 'changed' or 'kept'."""
    return after.join(
        before.selectExpr("id", "transportation_mode AS old_mode"), "id"
    ).selectExpr(
        "id AS activity_id",
        "user_id",
        "old_mode",
        "transportation_mode",
        """CASE WHEN old_mode <=> transportation_mode THEN 'kept'
                WHEN old_mode IS NULL THEN 'filled'
                ELSE 'changed' END AS action""",
    )
