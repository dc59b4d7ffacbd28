"""Readers for a raw dataset stored as a folder tree.

    <dataset>/labeled_ids.txt
    <dataset>/Data/<user>/labels.txt
    <dataset>/Data/<user>/**/<track file>

Spark's built-in file sources cannot be used: they skip empty folders and names that start with `_`
or `.`, and they hold the entire file listing on the driver. Here, the listing is itself a DataFrame, and tasks
read through Arrow's file systems (local, HDFS, S3 and GCS).
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from trailmill.plans.skew import get_shuffle_partitions
from trailmill.plans.workspace import stage
from trailmill.schemas import get_table_schema
from trailmill.sources.delivery import FILE_KEY, RawDataset, Diaries, TextFiles
from trailmill.sources.filesystem import Folder
from trailmill.sources.listing import list_tree, open_file_system
from trailmill.sources.tables import read_table

DATA_FOLDER = "Data"
LABELED_IDS_FILE = "labeled_ids.txt"
LABELS_FILE = "labels.txt"

# Files larger than this are split across multiple tasks.
SPLIT_BYTES = 32 * 2**20

CHARACTERS_PER_BATCH = 2**20


def read_raw_dataset(spark: SparkSession, location: str) -> RawDataset:
    """Read the raw dataset at `location`, from either a folder tree or archived tables."""
    if Folder(spark, f"{location}/{DATA_FOLDER}").exists():
        return read_folder_tree(spark, location)
    return RawDataset.from_tables(spark, location)


def read_user_dirs(spark: SparkSession, location: str) -> DataFrame:
    """Read only the user folder names of a raw dataset."""
    data_dir = Folder(spark, f"{location}/{DATA_FOLDER}")
    if not data_dir.exists():
        return read_table(spark, location, "user_dirs")
    return (
        list_tree(spark, data_dir.uri(), recursive=False)
        .where("is_folder")
        .selectExpr("path AS user_dir")
    )


def read_labeled_ids(spark: SparkSession, location: str) -> DataFrame:
    """Read only the labeled user list of a raw dataset, one row per line."""
    if not Folder(spark, f"{location}/{DATA_FOLDER}").exists():
        return read_table(spark, location, "labeled_ids")
    return spark.read.schema(get_table_schema("labeled_ids")).text(
        f"{location}/{LABELED_IDS_FILE}", lineSep="\n"
    )


def read_diaries(
    spark: SparkSession, location: str, split_bytes: int = SPLIT_BYTES
) -> Diaries:
    """Read only the travel diaries. In a folder tree they are opened by path, to avoid listing each user's folder."""
    data_dir = Folder(spark, f"{location}/{DATA_FOLDER}")
    if not data_dir.exists():
        return Diaries.from_tables(spark, location)
    user_dirs_df = read_user_dirs(spark, location)
    paths_df = user_dirs_df.selectExpr(
        "*", f"'{LABELS_FILE}' AS file_name"
    ).repartition(get_shuffle_partitions(spark), "user_dir")
    files = paths_df.mapInArrow(
        partial(_add_file_sizes, root=data_dir.uri()),
        "user_dir STRING, file_name STRING, size BIGINT",
    )
    return _build_diaries(
        _build_text_files(stage(files), data_dir.uri(), split_bytes), location
    )


def read_folder_tree(
    spark: SparkSession, location: str, split_bytes: int = SPLIT_BYTES
) -> RawDataset:
    """Read a raw dataset from a folder tree. An empty file yields one empty line with `line_no` 0."""
    data_dir = Folder(spark, f"{location}/{DATA_FOLDER}")
    if not data_dir.exists():
        raise FileNotFoundError(f"{location} has no {DATA_FOLDER} folder")
    listing_df = list_tree(spark, data_dir.uri())
    file_sizes_df = listing_df.where(
        "NOT is_folder AND contains(path, '/')"
    ).selectExpr(
        "substring_index(path, '/', 1) AS user_dir",
        "substring(path, instr(path, '/') + 1) AS file_name",
        "size",
    )
    files = _build_text_files(file_sizes_df, data_dir.uri(), split_bytes)
    user_dirs_df = listing_df.where("is_folder AND NOT contains(path, '/')").selectExpr(
        "path AS user_dir"
    )
    tracks = files.where(f"file_name != '{LABELS_FILE}'")
    return RawDataset(
        Folder(spark, location).uri(),
        user_dirs_df,
        *_build_diaries(files, location),
        tracks,
    )


def _build_diaries(files: TextFiles, location: str) -> Diaries:
    label_lines_df = (
        files.where(f"file_name = '{LABELS_FILE}'").lines().drop("file_name")
    )
    return Diaries(label_lines_df, read_labeled_ids(files.rows.sparkSession, location))


def _build_text_files(
    file_sizes_df: DataFrame, root: str, split_bytes: int
) -> TextFiles:
    return TextFiles(
        _plan_splits(file_sizes_df, root, split_bytes), partial(_read_lines, root=root)
    )


def _add_file_sizes(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Add a `size` column, dropping files that do not exist."""
    filesystem, base_path = open_file_system(root)
    for batch in batches:
        files = filesystem.get_file_info(
            [
                f"{base_path}/{row['user_dir']}/{row['file_name']}"
                for row in batch.to_pylist()
            ]
        )
        yield batch.append_column(
            "size", pa.array([file.size for file in files], pa.int64())
        ).drop_null()


def _plan_splits(files: DataFrame, root: str, split_bytes: int) -> DataFrame:
    """Split files into byte ranges, each with the number of lines that begin before it."""
    small_file_splits_df = files.where(f"size <= {split_bytes}").selectExpr(
        *FILE_KEY, "0L AS start", "size AS stop", "0L AS lines_before"
    )
    large_files_df = files.where(f"size > {split_bytes}")
    if large_files_df.isEmpty():
        return small_file_splits_df
    ranges_df = large_files_df.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes})) AS start"
    ).selectExpr(*FILE_KEY, "start", f"least(start + {split_bytes}, size) AS stop")
    line_counts_df = ranges_df.repartition(
        get_shuffle_partitions(files.sparkSession), *FILE_KEY, "start"
    ).mapInArrow(
        partial(_count_lines, root=root),
        "user_dir STRING, file_name STRING, start BIGINT, stop BIGINT, n_lines BIGINT",
    )
    line_offset_expr = "sum(n_lines) OVER (PARTITION BY user_dir, file_name ORDER BY start) - n_lines AS lines_before"
    return small_file_splits_df.unionByName(
        stage(line_counts_df.selectExpr(*ranges_df.columns, line_offset_expr))
    )


def _count_lines(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_file_system(root)
    for batch in batches:
        line_counts = [
            _read_split_text(filesystem, base_path, split).count("\n")
            for split in batch.to_pylist()
        ]
        yield batch.append_column("n_lines", pa.array(line_counts, pa.int64()))


def _read_lines(splits: DataFrame, root: str) -> DataFrame:
    """Read splits as numbered lines. Python only fetches the text; Spark splits and numbers the lines."""
    extra_cols = [
        name
        for name in splits.columns
        if name not in (*FILE_KEY, "start", "stop", "lines_before")
    ]
    text_df = splits.mapInArrow(
        partial(_read_splits, root=root),
        splits.selectExpr("*", "string(NULL) AS text").schema,
    )
    line_no_expr = "coalesce(lines_before + position + 1, 0) AS line_no"
    return (
        text_df.where("text != '' OR lines_before = 0")
        .selectExpr("*", r"split(text, '\n') AS parts")
        .selectExpr(
            "*",
            "posexplode_outer(slice(parts, 1, size(parts) - 1)) AS (position, line)",
        )
        .selectExpr(*FILE_KEY, line_no_expr, "coalesce(line, '') AS line", *extra_cols)
    )


def _read_splits(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_file_system(root)
    for batch in batches:
        texts, n_chars = [], 0
        for n_read, split in enumerate(batch.to_pylist(), start=1):
            texts.append(_read_split_text(filesystem, base_path, split))
            n_chars += len(texts[-1])
            if n_chars >= CHARACTERS_PER_BATCH or n_read == batch.num_rows:
                yield batch[n_read - len(texts) : n_read].append_column(
                    "text", pa.array(texts, pa.string())
                )
                texts, n_chars = [], 0


def _read_split_text(filesystem: fs.FileSystem, base_path: str, split: dict) -> str:
    """Read the complete lines that begin in a byte range, each newline-terminated. Invalid UTF-8 becomes U+FFFD."""
    offset = max(split["start"] - 1, 0)
    with filesystem.open_input_file(
        f"{base_path}/{split['user_dir']}/{split['file_name']}"
    ) as file:
        file.seek(offset)
        data = bytearray(file.read(split["stop"] - offset))
        if split["start"] > 0:
            data = data.partition(b"\n")[2]
        while data and not data.endswith(b"\n"):
            remainder, newline, _ = (file.read(2**16) or b"\n").partition(b"\n")
            data += remainder + newline
    return data.decode(errors="replace")
