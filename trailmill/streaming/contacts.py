"""Detect close contacts between users in the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.functions.clock import seconds, seconds_to_timestamp
from trailmill.functions.closeness import Closeness
from trailmill.operators.encounters import PAIR_SECOND_EXPR
from trailmill.operators.proximity import ProximitySearch
from trailmill.plans.frames import aggregate, suffix_columns
from trailmill.streaming.feed import (
    MAX_DELAY_SECONDS,
    IS_ON_TIME,
    collect_distinct_dates,
    build_day_filter,
)
from trailmill.streaming.job import StreamJob

_CONTACT_KEY = ["user_a", "user_b", "day"]


class DailyContacts(StreamJob):
    """Track the first and last contact time and the minimum distance per user pair and day, using on-time fixes.

    A stream-stream join would permanently assign a hot cell to one task. Instead, fixes that can still match
    are carried over between batches, and new fixes are matched with the same proximity search as the batch jobs.
    """

    input_table = "fix_feed"

    def __init__(
        self, spark: SparkSession, location: str, closeness: Closeness = Closeness()
    ):
        super().__init__(spark, location)
        self.closeness = closeness
        self.recent = self.batch_table(
            "recent_fixes",
            "user STRING, second BIGINT, lat DOUBLE, lon DOUBLE, is_new BOOLEAN",
        )
        self.contacts = self.upsert_table(
            "daily_contacts",
            "user_a STRING, user_b STRING, day DATE, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, min_meters DOUBLE",
            _CONTACT_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.where(IS_ON_TIME).selectExpr(
            "user_id AS user",
            f"{seconds('date_time')} AS second",
            "lat",
            "lon",
            "true AS is_new",
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.recent.add(
            batch_id,
            df.unionByName(self._still_waiting(batch_id - 1)) if batch_id > 0 else df,
        )
        fixes = self.recent.read([batch_id]).drop("batch")
        pairs = (
            ProximitySearch.among(fixes, self.closeness)
            .pairs_from("is_new")
            .selectExpr(
                "least(user_a, user_b) AS user_a",
                "greatest(user_a, user_b) AS user_b",
                f"date({seconds_to_timestamp(PAIR_SECOND_EXPR)}) AS day",
                f"{seconds_to_timestamp(PAIR_SECOND_EXPR)} AS at",
                "meters",
            )
        )
        updates = aggregate(
            pairs,
            _CONTACT_KEY,
            "min(at) AS first_at",
            "max(at) AS last_at",
            "min(meters) AS min_meters",
        )
        days = collect_distinct_dates(
            fixes.selectExpr(f"date({seconds_to_timestamp('second')})")
        )
        existing = self.contacts.before(batch_id).where(build_day_filter(days))
        contacts = updates.join(
            suffix_columns(existing, "before", _CONTACT_KEY), _CONTACT_KEY, "left"
        ).selectExpr(
            *_CONTACT_KEY,
            "least(first_at, first_at_before) AS first_at",
            "greatest(last_at, last_at_before) AS last_at",
            "least(min_meters, min_meters_before) AS min_meters",
        )
        self.contacts.upsert(batch_id, contacts)

    def result(self) -> DataFrame:
        return self.contacts.rows()

    def _still_waiting(self, batch_id: int) -> DataFrame:
        fixes = self.recent.read([batch_id])
        retention_cutoff = fixes.selectExpr(
            f"max(second) - {MAX_DELAY_SECONDS + self.closeness.seconds}"
        ).scalar()
        return fixes.where(F.col("second") >= retention_cutoff).selectExpr(
            "user", "second", "lat", "lon", "false AS is_new"
        )
