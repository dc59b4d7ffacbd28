"""Streaming jobs that validate and ingest incoming data."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.ingest.commits import IncrementalLoad
from trailmill.ingest.parsing import MAX_POINTS, parse_label_lines
from trailmill.plans.frames import aggregate, run_concurrently
from trailmill.plans.workspace import stage
from trailmill.schemas import UNKNOWN_ALTITUDE, get_table_schema
from trailmill.sources.delivery import FILE_KEY, TextFiles
from trailmill.streaming.feed import INVALID_REASON, IS_VALID, collect_distinct_dates
from trailmill.streaming.job import StreamJob

_FIX_COLUMNS = ["device_id", "user_id", "date_time", "lat", "lon", "altitude"]


class CleanFixes(StreamJob):
    """Deduplicate and store valid fixes, keeping the first received, and quarantine invalid rows with a reason.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict streaming state. Each batch is
    deduplicated against the stored table instead, reading only the days present in the batch.
    """

    input_table = "fix_feed"
    static_tables = ("users",)

    def __init__(self, spark: SparkSession, location: str, users: DataFrame):
        super().__init__(spark, location)
        feed_schema = get_table_schema(self.input_table)
        self.known_users = users.selectExpr("id AS user_id", "true AS known_user")
        self.fixes = self.daily_table(
            "clean_fixes", f"{feed_schema}, known_user BOOLEAN, day DATE"
        )
        self.quarantine = self.batch_table(
            "quarantine/unusable_fixes", f"{feed_schema}, reason STRING"
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        valid_df = (
            df.where(IS_VALID)
            .fillna(UNKNOWN_ALTITUDE, ["altitude"])
            .selectExpr("*", "date(date_time) AS day")
        )
        days = collect_distinct_dates(valid_df.select("day"))
        new_fixes = (
            aggregate(
                valid_df, [*_FIX_COLUMNS, "day"], "min(received_at) AS received_at"
            )
            .join(self.fixes.read_days(days), [*_FIX_COLUMNS, "day"], "left_anti")
            .join(self.known_users, "user_id", "left")
            .fillna(False, ["known_user"])
        )
        invalid_df = df.selectExpr("*", f"{INVALID_REASON} AS reason").where(
            "reason IS NOT NULL"
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.fixes.add_days(batch_id, new_fixes, days),
                lambda: self.quarantine.add(batch_id, invalid_df),
            ],
        )

    def result(self) -> DataFrame:
        return self.fixes.rows().select(*_FIX_COLUMNS, "received_at", "known_user")


class IngestTracks(StreamJob):
    """Ingest track files with one commit per micro-batch. All lines of a file must arrive in the same batch.

    Redelivering a file, in the same batch or a later one, is a no-op. If a batch contains two versions of a
    file, conflicting lines are treated as blank, so the file is quarantined rather than merged.
    The job can run after any other load and skips files that are already ingested. Other writers may append
    to the tables between its batches.
    """

    input_table = "track_lines"
    static_tables = ("label_lines", "labeled_ids")
    shares_tables = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        label_lines: DataFrame,
        labeled_ids: DataFrame,
        max_points: int = MAX_POINTS,
    ):
        super().__init__(spark, location)
        self.labels = stage(parse_label_lines(label_lines, labeled_ids))
        self.load = IncrementalLoad(spark, location, max_points)

    def write(self, df: DataFrame, batch_id: int) -> None:
        deduplicated_df = aggregate(
            df,
            [*FILE_KEY, "line_no"],
            "IF(min(line) = max(line), min(line), '') AS line",
        )
        self.load.add_files(TextFiles(stage(deduplicated_df, self.spark)), self.labels)

    def result(self) -> DataFrame:
        return self.load.stored_files()
