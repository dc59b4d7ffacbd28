"""The raw input dataset: user folders, track files, travel diaries and a list of labeled users."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from trailmill.plans.skew import get_shuffle_partitions
from trailmill.sources.filesystem import Folder
from trailmill.sources.tables import read_table

FILE_KEY = ["user_dir", "file_name"]


@dataclass(frozen=True)
class TextFiles:
    """Text files that can be filtered, annotated and repartitioned before they are read.

    `rows` has `user_dir` and `file_name` columns. Each row is either a line or a byte range beginning at `start`,
    which `read` expands into lines while preserving any extra columns.
    """

    rows: DataFrame
    read: Callable[[DataFrame], DataFrame] | None = None

    def lines(self) -> DataFrame:
        if not self.read:
            return self.rows
        return self.read(
            self.rows.repartition(
                get_shuffle_partitions(self.rows.sparkSession), *FILE_KEY, "start"
            )
        )

    def lines_by_task(self, n_partitions: int, partition_id_col: str) -> DataFrame:
        """Return the lines, partitioned by `partition_id_col`. Byte ranges are shuffled before they are read."""
        partitioned_df = self.rows.repartitionById(n_partitions, partition_id_col)
        return self.read(partitioned_df) if self.read else partitioned_df

    def where(self, condition: str) -> Self:
        """Filter files by a SQL condition on `user_dir` and `file_name`."""
        return replace(self, rows=self.rows.where(condition))

    def names(self) -> DataFrame:
        """Return the distinct `(user_id, file_name)` pairs."""
        return self.rows.selectExpr("user_dir AS user_id", "file_name").distinct()

    def only(self, files: DataFrame, *exprs: str) -> Self:
        """Inner join with `files`, adding its SQL `exprs`. `files` must be unique on `(user_id, file_name)`."""
        selected_df = files.selectExpr("user_id AS user_dir", "file_name", *exprs)
        return replace(self, rows=self.rows.join(selected_df, FILE_KEY))


class Diaries(NamedTuple):
    """The raw lines of all travel diaries, and the list of labeled users whose diaries are used."""

    label_lines: DataFrame
    labeled_ids: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, location: str) -> Self:
        return cls(*(read_table(spark, location, name) for name in cls._fields))


@dataclass(frozen=True)
class RawDataset:
    """The folders and lines of the raw dataset at `uri`. DataFrames use the matching schemas in `trailmill.schemas`."""

    uri: str
    user_dirs: DataFrame
    label_lines: DataFrame
    labeled_ids: DataFrame
    tracks: TextFiles

    @classmethod
    def from_tables(cls, spark: SparkSession, location: str) -> Self:
        """Load a raw dataset that was archived as tables of lines."""
        tracks = TextFiles(read_table(spark, location, "track_lines"))
        user_dirs_df = read_table(spark, location, "user_dirs")
        return cls(
            Folder(spark, location).uri(),
            user_dirs_df,
            *Diaries.from_tables(spark, location),
            tracks
        )

    @property
    def spark(self) -> SparkSession:
        return self.user_dirs.sparkSession

    @property
    def track_lines(self) -> DataFrame:
        return self.tracks.lines()
