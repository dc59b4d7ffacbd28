"""Streaming jobs that process trips while they are being recorded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.functions.clock import MAX_GAP_SECONDS, seconds, seconds_to_timestamp
from trailmill.functions.geo import distance_km
from trailmill.operators.gaps import with_gaps
from trailmill.operators.tracks import owners
from trailmill.plans.frames import aggregate, suffix_columns
from trailmill.plans.workspace import stage
from trailmill.streaming.feed import (
    MAX_DELAY_SECONDS,
    IS_ON_TIME,
    IS_VALID,
    WATERMARK,
    collect_distinct_dates,
    event_time,
    build_day_filter,
)
from trailmill.streaming.job import StreamJob

_LOGGER_KEY = ["device_id", "user_id"]


class TripSessions(StreamJob):
    """Sessionize each logger's deduplicated on-time fixes into trips, splitting on gaps over five minutes.

    Spark's session windows emit a session only after it has closed. To include in-progress trips, each
    batch stores both the trips it closed and those still open, and the next batch extends the open ones.
    """

    input_table = "fix_feed"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.trips = self.batch_table(
            "trips",
            "device_id BIGINT, user_id STRING, start_date_time TIMESTAMP_NTZ, end_date_time TIMESTAMP_NTZ, "
            "n_fixes BIGINT, is_open BOOLEAN",
            partition_by="is_open",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        fixes_df = stream_df.where(IS_ON_TIME).selectExpr(
            *_LOGGER_KEY,
            "date_time",
            "lat",
            "lon",
            f"{event_time('date_time')} AS event_time",
        )
        return fixes_df.withWatermark("event_time", WATERMARK).dropDuplicates()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by time slot so the window below processes one row per slot instead of one per fix.
        # This is safe because a logger's fixes within a slot always belong to the same trip.
        slots_df = aggregate(
            batch_df.selectExpr(
                "*", f"floor({seconds('date_time')} / {MAX_GAP_SECONDS}) AS slot"
            ),
            [*_LOGGER_KEY, "slot"],
            "min(date_time) AS start_date_time",
            "max(date_time) AS end_date_time",
            "count(*) AS n_fixes",
        )
        intervals_df = stage(slots_df.drop("slot"), self.spark)
        if batch_id > 0:
            intervals_df = intervals_df.unionByName(
                self.trips.read([batch_id - 1])
                .where("is_open")
                .drop("is_open", "batch")
            )

        window_spec = "PARTITION BY device_id, user_id ORDER BY start_date_time"
        max_previous_end_expr = f"max(end_date_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        sessionized_df = intervals_df.selectExpr(
            "*",
            f"IF({seconds('start_date_time')} - {seconds(max_previous_end_expr)} <= {MAX_GAP_SECONDS}, 0, 1) AS opens",
        ).selectExpr("*", f"sum(opens) OVER ({window_spec}) AS trip")
        trips_df = aggregate(
            sessionized_df,
            [*_LOGGER_KEY, "trip"],
            "min(start_date_time) AS start_date_time",
            "max(end_date_time) AS end_date_time",
            "sum(n_fixes) AS n_fixes",
        )
        open_cutoff_df = intervals_df.selectExpr(
            f"max(end_date_time) - INTERVAL {MAX_DELAY_SECONDS + MAX_GAP_SECONDS} SECONDS"
        )
        self.trips.add(
            batch_id,
            trips_df.withColumn(
                "is_open", F.col("end_date_time") >= open_cutoff_df.scalar()
            ),
        )

    def result(self) -> DataFrame:
        latest_batch_id = max(self.trips.batches(), default=-1)
        current_df = self.trips.read().where(
            f"batch = {latest_batch_id} OR (batch < {latest_batch_id} AND NOT is_open)"
        )
        return current_df.drop("is_open", "batch")


class DailyDistance(StreamJob):
    """Maintain each user's daily segment count and kilometres, accounting for arbitrarily late fixes.

    A segment connects a logger's consecutive fixes that are at most five minutes apart. Fixes in the same
    second are deduplicated to the minimum (lat, lon). Each batch recomputes only the affected logger-hours,
    with and without its fixes, and adds the delta. Kilometres are stored as decimals to keep this exact.
    """

    input_table = "fix_feed"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.fixes = self.daily_table(
            "fixes",
            "device_id BIGINT, user_id STRING, second BIGINT, lat DOUBLE, lon DOUBLE, day DATE",
        )
        self.totals = self.upsert_table(
            "daily_distance",
            "user_id STRING, day DATE, n_segments BIGINT, km DECIMAL(28,12)",
            ["user_id", "day"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(IS_VALID).selectExpr(
            "*", f"{seconds('date_time')} AS second", "date(date_time) AS day"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fixes.add_days(
            batch_id, batch_df, collect_distinct_dates(batch_df.select("day"))
        )
        join_keys = list(self.totals.keys)
        new_fixes_df = self.fixes.read([batch_id])
        candidate_dates = collect_distinct_dates(
            new_fixes_df.selectExpr("explode(array(day - 1, day, day + 1))")
        )
        candidate_fixes_df = _explode_by_hour(self.fixes.read_days(candidate_dates))
        affected_fixes_df = candidate_fixes_df.join(
            _explode_by_hour(new_fixes_df).select(*_LOGGER_KEY, "hour").distinct(),
            [*_LOGGER_KEY, "hour"],
            "left_semi",
        )
        previous_totals_df = suffix_columns(
            self.totals.before(batch_id).where(build_day_filter(candidate_dates)),
            "before",
            join_keys,
        )
        totals_df = (
            _compute_distance_delta(affected_fixes_df, batch_id)
            .join(previous_totals_df, join_keys, "left")
            .selectExpr(
                *join_keys,
                "n_segments + coalesce(n_segments_before, 0) AS n_segments",
                "CAST(km + coalesce(km_before, 0) AS DECIMAL(28,12)) AS km",
            )
        )
        self.totals.upsert(batch_id, totals_df)

    def result(self) -> DataFrame:
        return self.totals.rows().selectExpr(
            "user_id", "day", "n_segments", "double(km) AS km"
        )


def _explode_by_hour(fixes_df: DataFrame) -> DataFrame:
    """Explode each fix into one row per `hour` in which a segment from or to it could end."""
    return fixes_df.selectExpr(
        "*",
        f"explode(sequence(floor(second / 3600), floor((second + {MAX_GAP_SECONDS}) / 3600))) AS hour",
    )


def _compute_distance_delta(fixes_df: DataFrame, batch_id: int) -> DataFrame:
    """Compute the batch's change in segment count and kilometres per user and day.

    The delta is the total with the batch's fixes (sign 1) minus the total without them (sign -1).
    """
    partition_cols = [*_LOGGER_KEY, "hour", "sign"]
    signed_df = fixes_df.selectExpr(
        "*", f"explode(IF(batch < {batch_id}, array(1, -1), array(1))) AS sign"
    )
    deduplicated_df = aggregate(
        signed_df, [*partition_cols, "second"], "min(struct(lat, lon)) AS here"
    )
    over_clause = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY second)"
    segments_df = deduplicated_df.selectExpr(
        "*",
        f"lag(here) {over_clause} AS there",
        f"second - lag(second) {over_clause} AS gap_seconds",
        f"date({seconds_to_timestamp('second')}) AS day",
    )
    km_expr = distance_km("there.lat", "there.lon", "here.lat", "here.lon")
    return aggregate(
        segments_df.where(
            f"gap_seconds <= {MAX_GAP_SECONDS} AND floor(second / 3600) = hour"
        ),
        ["user_id", "day"],
        "sum(sign) AS n_segments",
        f"sum(CAST(sign * {km_expr} AS DECIMAL(18,12))) AS km",
    )


class InvalidActivities(StreamJob):
    """Flag activities with a gap over five minutes as their trackpoints are appended in id order.

    Activities have no completion signal, so their progress is stored in a table rather than in streaming
    state. Each batch filters that table to the affected activities before any shuffle.
    """

    input_table = "trackpoints"
    static_tables = ("activities",)

    def __init__(self, spark: SparkSession, location: str, activities: DataFrame):
        super().__init__(spark, location)
        gap_columns_ddl = "n_gaps BIGINT, max_gap_seconds BIGINT, first_point_id BIGINT"
        self.owners = owners(activities)
        self.progress = self.upsert_table(
            "progress",
            f"activity_id BIGINT, last_second BIGINT, {gap_columns_ddl}",
            ["activity_id"],
        )
        self.flagged = self.upsert_table(
            "invalid_activities",
            f"activity_id BIGINT, user_id STRING, {gap_columns_ddl}",
            ["activity_id"],
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_gap = f"gap_seconds > {MAX_GAP_SECONDS}"
        summaries_df = aggregate(
            with_gaps(batch_df).rows,
            ["activity_id"],
            "min(id) AS opening_id",
            f"{seconds('min_by(date_time, id)')} AS opening_second",
            f"{seconds('max_by(date_time, id)')} AS last_second",
            f"count_if({is_gap}) AS n_gaps",
            f"max(gap_seconds) FILTER (WHERE {is_gap}) AS max_gap_seconds",
            f"min(id) FILTER (WHERE {is_gap}) AS first_point_id",
        )
        summaries_df = stage(summaries_df, self.spark)
        min_activity_id, max_activity_id = summaries_df.selectExpr(
            "coalesce(min(activity_id), 0)", "coalesce(max(activity_id), 0)"
        ).first()
        previous_progress_df = self.progress.before(batch_id, summaries_df).where(
            f"activity_id BETWEEN {min_activity_id} AND {max_activity_id}"
        )
        progress_df = (
            summaries_df.join(
                suffix_columns(previous_progress_df, "before", ["activity_id"]),
                "activity_id",
                "left",
            )
            .selectExpr("*", "opening_second - last_second_before AS gap_seconds")
            .selectExpr("*", f"IF({is_gap}, gap_seconds, NULL) AS opening_gap")
            .selectExpr(
                "activity_id",
                "last_second",
                f"coalesce(n_gaps_before, 0) + IF({is_gap}, 1, 0) + n_gaps AS n_gaps",
                "greatest(max_gap_seconds_before, opening_gap, max_gap_seconds) AS max_gap_seconds",
                f"least(first_point_id_before, IF({is_gap}, opening_id, NULL), first_point_id) AS first_point_id",
            )
        )
        self.progress.upsert(batch_id, progress_df)
        self.flagged.upsert(
            batch_id,
            self.progress.changes.read([batch_id])
            .where("n_gaps > 0")
            .join(self.owners, "activity_id"),
        )

    def result(self) -> DataFrame:
        return self.flagged.rows()
