"""Parquet tables written in numbered batches, for restartable loads and streams.

Each batch is written to a temporary path and then renamed to `batch=<n>`, so commits are atomic and
idempotent per batch ID. As with Spark's own streaming checkpoints, this requires a file system with
atomic renames and a single writer at a time.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trailmill.plans.frames import aggregate, create_empty_df
from trailmill.schemas import column_names
from trailmill.sources.filesystem import Check, Folder, write_atomically

# Number of batches that an upsert table merges into one at each compaction level.
MERGE_FACTOR = 8


@dataclass(frozen=True)
class BatchTable:
    """An append-only table."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = Folder(self.spark, self.path).names()
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def next_batch(self) -> int:
        """Find the next batch ID by binary search, avoiding a folder listing. IDs must be consecutive from 0."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda batch_id: not self.has(batch_id),
        )

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def has(self, batch_id: int) -> bool:
        return Folder(self.spark, self._path_of(batch_id)).exists()

    def add(self, batch_id: int, rows: DataFrame, check: Check | None = None) -> None:
        """Commit a batch, or do nothing if it already exists."""
        if not self.has(batch_id):
            write_atomically(
                rows.selectExpr(*self.columns),
                self._path_of(batch_id),
                self.partition_by,
                check,
            )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch` column."""
        if batch_ids is None:
            return self._scan([self.path] if self.exists() else [])
        return self._scan([self._path_of(batch_id) for batch_id in batch_ids])

    def rows(self) -> DataFrame:
        """Read the whole table, without the `batch` column."""
        return self.read().selectExpr(*self.columns)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, batch BIGINT"
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _path_of(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class DailyTable(BatchTable):
    """An append-only table that indexes its batches by `day`, so reads avoid listing unrelated batches."""

    partition_by: str = "day"

    def add_days(self, batch_id: int, rows: DataFrame, days: Sequence[str]) -> None:
        """Commit a batch whose rows all fall on `days`. The index is written first, so it never misses a batch."""
        for day in days:
            Folder(self.spark, f"{self.path}/_days/{day}/{batch_id}").create()
        self.add(batch_id, rows.hint("rebalance", "day"))

    def read_days(self, days: Sequence[str]) -> DataFrame:
        """Read the partitions for the given days, including the `batch` column."""
        entries = (
            (batch_id, day)
            for day in days
            for batch_id in Folder(self.spark, f"{self.path}/_days/{day}").names()
        )
        paths = (f"{self._path_of(batch_id)}/day={day}" for batch_id, day in entries)
        return self._scan([path for path in paths if Folder(self.spark, path).exists()])


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, written in consecutive batches starting at 0.

    Each batch stores the changed rows, and readers take the latest row per key. Every 8th batch also compacts
    the previous 7, every 64th the previous 63, and so on. Both the number of folders read and the number of
    times a row is rewritten therefore grow only logarithmically with the number of batches.
    """

    changes: BatchTable
    keys: Sequence[str]

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Insert `rows`, replacing existing rows with the same key."""
        if batches_to_compact := _find_covering_batches(
            batch_id + 1 - _span(batch_id), batch_id
        ):
            updates_df = rows.selectExpr(*self.changes.columns, f"{batch_id}L AS batch")
            rows = self._latest(
                self.changes.read(batches_to_compact).unionByName(updates_df)
            )
        self.changes.add(batch_id, rows)

    def before(self, batch_id: int, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the snapshot before `batch_id`, optionally limited to `keys_df`. Key filters are pushed down."""
        history_df = self.history(batch_id)
        return self._latest(
            history_df
            if keys_df is None
            else history_df.join(keys_df, list(self.keys), "left_semi")
        )

    def rows(self) -> DataFrame:
        """Return the current snapshot."""
        return self.before(self.changes.next_batch())

    def history(self, before: int) -> DataFrame:
        """Return the changes before a batch: the latest row per key, and possibly some older versions."""
        return self.changes.read(_find_covering_batches(0, before))

    def _latest(self, history_df: DataFrame) -> DataFrame:
        columns = self.changes.columns
        latest_exprs = (
            f"max_by({name}, batch) AS {name}"
            for name in columns
            if name not in self.keys
        )
        return aggregate(history_df, self.keys, "max(batch)", *latest_exprs).selectExpr(
            *columns
        )


def _span(batch_id: int) -> int:
    """Return the number of batches compacted into an upsert batch, including itself."""
    span = 1
    while (batch_id + 1) % (span * MERGE_FACTOR) == 0:
        span *= MERGE_FACTOR
    return span


def _find_covering_batches(start: int, stop: int) -> list[int]:
    """Return the minimal list of batch IDs covering the changes in `[start, stop)`."""
    batch_ids = []
    while stop > start:
        batch_ids.append(stop - 1)
        stop -= _span(stop - 1)
    return batch_ids
