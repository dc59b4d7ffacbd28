"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from trailmill.sources.filesystem import Folder

SCRATCH_FOLDER_SETTING = "spark.checkpoint.dir"
RESULTS_FOLDER = "results"


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's scratch folder below `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or urlparse(configured_dir).path in current_dir
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="trailmill-"))
    return sc.getCheckpointDir()


def make_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for job output. It is outside the scratch folders, which may be cleaned up."""
    return f"{posixpath.dirname(get_scratch_folder(spark))}/{RESULTS_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Materialize as Parquet. Unlike a checkpoint, it supports pruning, has a known size and works across sessions."""
    return _write_and_read(rows, _make_staging_path(rows), target_session)


@contextmanager
def temporary_stage(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` in a new, uniquely named folder and delete it when the context exits."""
    path = _make_staging_path(rows)
    staged_df = _write_and_read(rows, path)
    try:
        yield staged_df
    finally:
        Folder(rows.sparkSession, path).remove()


def _make_staging_path(rows: DataFrame) -> str:
    return f"{get_scratch_folder(rows.sparkSession)}/stage-{uuid.uuid4().hex}"


def _write_and_read(
    rows: DataFrame, path: str, target_session: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return (target_session or rows.sparkSession).read.schema(rows.schema).parquet(path)
