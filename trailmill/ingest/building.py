"""Build users, activities and points from a delivery.

Track files are read twice and never copied. The first pass produces one row per file, which determines the ids
and output partitioning. The second reads only the accepted files, each in the task that writes its points.
A per-file checksum verifies that the written points match those validated in the first pass.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from trailmill.ingest import parsing
from trailmill.ingest.parsing import (
    FILE_KEY,
    MAX_POINTS,
    POINT_VALUE_COLUMNS,
    TRACK_HEADER_LINES,
)
from trailmill.operators.diaries import first_label_per_interval
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.skew import get_shuffle_partitions
from trailmill.plans.workspace import stage
from trailmill.sources.delivery import RawDataset, TextFiles
from trailmill.sources.ids import NUMBERED_TABLES, HighWaterMarks

TRIP_KEY = ["user_id", "start_date_time", "end_date_time"]
IS_ACCEPTED = "status = 'accepted'"

_ZERO_ID_OFFSETS = dict.fromkeys(NUMBERED_TABLES, 0)


class DeliveryChangedError(RuntimeError):
    """Raised when source files have changed since the load started."""


class ParsedDelivery(NamedTuple):
    """A delivery whose label files are parsed once and reused by every step of a load."""

    users: DataFrame
    tracks: TextFiles
    labels: DataFrame
    max_points: int

    @classmethod
    def of(cls, delivery: RawDataset, max_points: int = MAX_POINTS) -> Self:
        labels = stage(
            parsing.parse_label_lines(delivery.label_lines, delivery.labeled_ids)
        )
        return cls(
            build_users(delivery.user_dirs, delivery.labeled_ids),
            delivery.tracks,
            labels,
            max_points,
        )

    def files(self) -> DataFrame:
        """Return the report for all files, with transportation modes added to the accepted ones."""
        return with_modes(
            judge_files(self.tracks, self.max_points), parsing.mode_labels(self.labels)
        )

    def points(self, files: DataFrame) -> DataFrame:
        return build_points(files, self.tracks, self.max_points)

    def rejected_lines(self, files: DataFrame) -> DataFrame:
        rejected_track_lines = get_rejected_lines(files, self.tracks, self.max_points)
        return rejected_track_lines.unionByName(
            parsing.get_rejected_label_lines(self.labels)
        )


def judge_files(tracks: TextFiles, max_points: int = MAX_POINTS) -> DataFrame:
    """Validate the track files (first pass) and stage the result of `build_file_report`."""
    return stage(
        parsing.build_file_report(
            parsing.parse_track_lines(tracks.lines(), max_points), max_points
        )
    )


def get_rejected_lines(
    files: DataFrame, tracks: TextFiles, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return the rejected track lines, reading only the files marked as malformed."""
    malformed_files = tracks.only(files.where("status = 'malformed'"))
    return parsing.get_malformed_lines(
        parsing.parse_track_lines(malformed_files.lines(), max_points)
    )


def build_users(user_dirs: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Build one user per directory, including empty ones. `has_labels` flags users listed in `labeled_ids`."""
    labeled_users = parsing.get_labeled_users(labeled_ids).selectExpr(
        "user_id AS id", "true AS has_labels"
    )
    return (
        user_dirs.selectExpr("user_dir AS id")
        .join(labeled_users, "id", "left")
        .fillna(False)
    )


def with_modes(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the mode of the user's first label that exactly matches the file's start and end. Overlap is not enough."""
    return files.join(first_label_per_interval(labels), TRIP_KEY, "left").selectExpr(
        *files.columns, "transportation_mode"
    )


def with_ids(
    files: DataFrame,
    after: HighWaterMarks = _ZERO_ID_OFFSETS,
    order: list[str] = FILE_KEY,
) -> DataFrame:
    """Assign each accepted file an `activity_id` and a range of point ids starting at `first_point_id`.

    Ids are contiguous and ordered by user and file name, so they are deterministic. Only the file
    report is sorted; point ids are derived from line numbers.
    """
    running_totals = OrderedGroups.whole_table(files, order).with_running_sum(
        n_activities=f"int({IS_ACCEPTED})",
        n_points=f"IF({IS_ACCEPTED}, n_data_lines, 0)",
    )
    return running_totals.rows.selectExpr(
        *files.columns,
        f"IF({IS_ACCEPTED}, {after['activities']} + n_activities, NULL) AS activity_id",
        f"IF({IS_ACCEPTED}, {after['trackpoints']} + n_points - n_data_lines + 1, NULL) AS first_point_id",
    )


def get_id_ranges(files: DataFrame) -> dict[str, tuple[int, int]]:
    """Return the (min, max) ids assigned by `with_ids` per table, or an empty dict if no file was accepted."""
    bound_exprs = (
        "min(activity_id)",
        "max(activity_id)",
        "min(first_point_id)",
        "max(first_point_id + n_data_lines - 1)",
    )
    bounds = files.where(IS_ACCEPTED).selectExpr(*bound_exprs).first()
    return (
        {}
        if bounds[0] is None
        else {"activities": bounds[:2], "trackpoints": bounds[2:]}
    )


def get_max_ids(files: DataFrame) -> HighWaterMarks:
    return {name: max_id for name, (_, max_id) in get_id_ranges(files).items()}


def build_activities(files: DataFrame) -> DataFrame:
    """Build one activity per accepted file."""
    return files.where(IS_ACCEPTED).selectExpr(
        "activity_id AS id",
        "user_id",
        "transportation_mode",
        "start_date_time",
        "end_date_time",
    )


def build_points(
    files: DataFrame, tracks: TextFiles, max_points: int = MAX_POINTS
) -> DataFrame:
    """Build one point per data line of the accepted files, evenly range-partitioned by id to enable data skipping."""
    accepted_files = files.where(IS_ACCEPTED)
    n_tasks = get_shuffle_partitions(files.sparkSession)
    min_id, max_id = accepted_files.selectExpr(
        *(f"coalesce({agg_func}(first_point_id), 0)" for agg_func in ("min", "max"))
    ).first()
    task_expr = f"int((first_point_id - {min_id}) DIV {(max_id - min_id) // n_tasks + 1}) AS task"
    lines = tracks.only(
        accepted_files, "activity_id", "first_point_id", task_expr
    ).lines_by_task(n_tasks, "task")
    points = parsing.parse_track_lines(
        lines.where(f"line_no > {TRACK_HEADER_LINES}"), max_points
    )
    return points.selectExpr(
        f"first_point_id + line_no - {TRACK_HEADER_LINES + 1} AS id",
        "activity_id",
        *POINT_VALUE_COLUMNS,
    ).sortWithinPartitions("id")


def require_same_points(points: DataFrame, files: DataFrame) -> None:
    """Raise DeliveryChangedError unless each file's written points match its first-pass row count and checksum."""
    agg_exprs = (
        "min(id) AS first_point_id",
        "count(*) AS n_data_lines",
        parsing.checksum("id"),
    )
    written_totals = aggregate(
        points.selectExpr("*", parsing.POINT_HASH), ["activity_id"], *agg_exprs
    )
    _raise_if_changed(
        files.where(IS_ACCEPTED).join(
            written_totals, written_totals.columns, "left_anti"
        )
    )


def require_same_files(logged_files: DataFrame, files: DataFrame) -> None:
    """Raise DeliveryChangedError unless the two file reports match on all common columns."""
    common_cols = [name for name in files.columns if name in logged_files.columns]
    report_counts = aggregate(
        logged_files.select(common_cols).union(files.select(common_cols)),
        common_cols,
        "count(*) AS n_reports",
    )
    _raise_if_changed(report_counts.where("n_reports = 1"))


def _raise_if_changed(files: DataFrame) -> None:
    if changed_file := files.first():
        raise DeliveryChangedError(
            f"{changed_file.user_id}/{changed_file.file_name} is not what it was when its load began"
        )


def with_activity_lineage(activities: DataFrame, files: DataFrame) -> DataFrame:
    """Add each stored activity's source `file_name` from the `files` log."""
    return activities.join(
        files.selectExpr("activity_id AS id", "file_name"), "id"
    ).selectExpr(
        "id", *FILE_KEY, "transportation_mode", "start_date_time", "end_date_time"
    )


def with_point_lineage(points: DataFrame, files: DataFrame) -> DataFrame:
    """Add each stored point's source user, file name and line number."""
    return points.join(
        files.select("activity_id", *FILE_KEY, "first_point_id"), "activity_id"
    ).selectExpr(
        "id",
        "activity_id",
        *FILE_KEY,
        f"id - first_point_id + {TRACK_HEADER_LINES + 1} AS line_no",
        *POINT_VALUE_COLUMNS,
    )
