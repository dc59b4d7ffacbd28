"""Live metrics maintained entirely by Spark's built-in stateful operators."""

from pyspark.sql import DataFrame

from trailmill.functions.clock import seconds, seconds_to_timestamp
from trailmill.operators.maps import CELL_KEYS, CELL_EXPRS
from trailmill.plans.frames import aggregate
from trailmill.streaming.feed import (
    IS_FUTURE,
    IS_LATE,
    IS_ON_TIME,
    IS_VALID,
    WATERMARK,
    event_time,
)
from trailmill.streaming.job import AggregateJob

_WINDOW_START = seconds_to_timestamp(seconds("window.start"))


class LatestPosition(AggregateJob):
    """Track the last known position of each device.

    Late fixes are included but never replace a newer one. Future-dated fixes are excluded, since a wrong
    clock would otherwise freeze the device's position. Ties are broken by highest latitude, longitude and user id.
    """

    input_table = "fix_feed"
    name = "latest_positions"
    schema = "device_id BIGINT, user_id STRING, date_time TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE"
    keys = ("device_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.where(f"{IS_VALID} AND NOT {IS_FUTURE}")
        latest_df = aggregate(
            valid_df, self.keys, "max(struct(date_time, lat, lon, user_id)) AS fix"
        )
        return latest_df.select("device_id", "fix.*")


class CellOccupancy(AggregateJob):
    """Count distinct on-time fixes and users per map cell, in ten-minute windows that slide every five minutes.

    Each fix is exploded into two rows: one for the fix and one marking the user's presence. Deduplicating
    and counting these rows gives exact distinct counts without keeping a set per cell.
    """

    input_table = "fix_feed"
    name = "cell_occupancy"
    schema = "window_start TIMESTAMP_NTZ, cell_y INT, cell_x INT, n_points BIGINT, n_users BIGINT"
    keys = ("window_start", *CELL_KEYS)

    def transform(self, stream: DataFrame) -> DataFrame:
        deduplicated_df = (
            stream.where(IS_ON_TIME)
            .selectExpr(
                f"{event_time('date_time')} AS event_time",
                *CELL_EXPRS,
                "user_id",
                "explode(array(struct(device_id, date_time, lat, lon), NULL)) AS fix",
            )
            .withWatermark("event_time", WATERMARK)
            .selectExpr(
                "window(event_time, '10 minutes', '5 minutes')",
                *CELL_KEYS,
                "user_id",
                "fix",
            )
            .dropDuplicates()
        )
        counts = aggregate(
            deduplicated_df,
            ["window", *CELL_KEYS],
            "count(fix) AS n_points",
            "count_if(fix IS NULL) AS n_users",
        )
        return counts.selectExpr(f"{_WINDOW_START} AS window_start", "*")


class FeedHealth(AggregateJob):
    """Count rows, distinct devices, and invalid, future-dated, on-time and late rows per arrival hour."""

    input_table = "fix_feed"
    name = "feed_health"
    schema = (
        "hour_start TIMESTAMP_NTZ, n_rows BIGINT, n_devices BIGINT, "
        "n_unusable BIGINT, n_ahead BIGINT, n_on_time BIGINT, n_late BIGINT"
    )
    keys = ("hour_start",)

    def transform(self, stream: DataFrame) -> DataFrame:
        status_expr = f"""CASE WHEN NOT {IS_VALID} THEN 'unusable'
                           WHEN {IS_FUTURE} THEN 'ahead'
                           WHEN {IS_LATE} THEN 'late'
                           ELSE 'on_time' END"""
        classified_df = (
            stream.selectExpr(
                f"{event_time('received_at')} AS event_time",
                "device_id",
                f"{status_expr} AS verdict",
            )
            .withWatermark("event_time", WATERMARK)
            .selectExpr("window(event_time, '1 hour')", "device_id", "verdict")
        )
        # Add one row with a null `verdict` per device and hour to count distinct devices.
        devices_df = classified_df.drop("verdict").dropDuplicates()
        counts = aggregate(
            classified_df.unionByName(devices_df, allowMissingColumns=True),
            ["window"],
            "count(verdict) AS n_rows",
            "count_if(verdict IS NULL) AS n_devices",
            *(
                f"count_if(verdict = '{status}') AS n_{status}"
                for status in ("unusable", "ahead", "on_time", "late")
            ),
        )
        return counts.selectExpr(f"{_WINDOW_START} AS hour_start", "*")
