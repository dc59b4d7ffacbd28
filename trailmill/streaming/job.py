"""Base classes for streaming jobs, which keep a checkpoint and restart-safe tables under one location."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailmill.schemas import get_table_schema
from trailmill.sources.batches import BatchTable, DailyTable, UpsertTable
from trailmill.sources.filesystem import Folder
from trailmill.sources.tables import TableNotEmptyError, read_table, table_path

CHECKPOINT = "checkpoint"

_EMPTY_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
_SETTING_LOCK = threading.Lock()


@contextmanager
def _disable_empty_batches(spark: SparkSession) -> Iterator[None]:
    """Disable no-data micro-batches for queries started within this context.

    In update mode they produce no output, and expired state is evicted by the next non-empty batch.
    A query copies the session config when it starts, so the setting can be restored right afterwards.
    """
    with _SETTING_LOCK:
        original_value = spark.conf.get(_EMPTY_BATCHES_SETTING)
        spark.conf.set(_EMPTY_BATCHES_SETTING, "false")
        try:
            yield
        finally:
            spark.conf.set(_EMPTY_BATCHES_SETTING, original_value)


class StreamJob(ABC):
    """Base class for jobs that update tables from an `input_table` stream, applying each micro-batch exactly once."""

    input_table: str
    static_tables: Sequence[str] = ()
    # Whether the job detects already stored rows without batch ids, and so can share tables with other writers.
    shares_tables = False

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @classmethod
    def with_tables(
        cls, spark: SparkSession, location: str, tables_location: str
    ) -> Self:
        """Create the job, reading its static tables from `tables_location`."""
        return cls(
            spark,
            location,
            *(read_table(spark, tables_location, name) for name in cls.static_tables),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any watermarks and stateful operators."""
        return stream

    @abstractmethod
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, this is called again with the same rows and batch id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def landing(self, path: str) -> DataFrame:
        """Read Parquet files arriving anywhere under `path` as a stream with this job's input schema."""
        return self.spark.readStream.schema(get_table_schema(self.input_table)).parquet(
            path, recursiveFileLookup=True
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger `interval`, such as '1 minute', it stops once caught up."""
        existing = (
            [] if self.shares_tables else Folder(self.spark, self.location).names()
        )
        if CHECKPOINT not in existing and any(
            name.endswith(".parquet") for name in existing
        ):
            # Batch ids would restart from 0, so new batches would be mistaken for ones already written.
            raise TableNotEmptyError(
                f"{self.location} holds tables but no checkpoint to resume from"
            )
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/{CHECKPOINT}")
            .foreachBatch(self.write)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _disable_empty_batches(self.spark):
            return writer.start()

    def batch_table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> BatchTable:
        return BatchTable(
            self.spark, table_path(self.location, name), schema, partition_by
        )

    def daily_table(self, name: str, schema: str) -> DailyTable:
        return DailyTable(self.spark, table_path(self.location, name), schema)

    def upsert_table(self, name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.batch_table(name, schema), keys)


class AggregateJob(StreamJob):
    """Base class for jobs that run a streaming aggregation in `transform` and upsert the updated groups."""

    name: str
    schema: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = self.upsert_table(self.name, self.schema, self.keys)

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.table.changes.has(batch_id):
            # The output was committed before the failure, but the state may not be. Rerun the batch to commit it.
            df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_id, df)

    def result(self) -> DataFrame:
        return self.table.rows()
