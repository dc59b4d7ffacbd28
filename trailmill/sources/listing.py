"""Distributed, paginated listing of a directory tree as a DataFrame.

Each task fetches one page at a time and yields it before requesting the next, so a directory can have any number
of entries. A task descends into the subdirectories it finds until it exceeds its entry limit. It then defers
them to the next pass, which redistributes them across tasks.
"""

import os
import posixpath
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from trailmill.plans.frames import union_all
from trailmill.plans.skew import get_shuffle_partitions
from trailmill.plans.workspace import stage

# Maximum page size of the S3 and Cloud Storage list APIs.
PAGE_ENTRIES = 1000
_PAGES_PER_WALK = 2


class Entry(NamedTuple):
    name: str
    size: int
    is_folder: bool


# Yields pages of entries for a directory, given its path relative to the pager's root.
Pager = Callable[[str], Iterator[list[Entry]]]


def list_tree(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """List the entries under the URI `root` as a staged DataFrame of `path, size, is_folder`."""
    dirs_df = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    pass_dfs = []
    while True:
        list_partition = partial(
            _list_folders,
            root=root,
            allowance=_PAGES_PER_WALK * PAGE_ENTRIES if pass_dfs else 0,
        )
        pass_dfs.append(
            stage(
                dirs_df.mapInArrow(
                    list_partition, "path STRING, size BIGINT, is_folder BOOLEAN"
                )
            )
        )
        pending_df = pass_dfs[-1].where("size IS NULL").select("path")
        if not recursive or pending_df.isEmpty():
            return union_all(pass_dfs).where("size IS NOT NULL")
        dirs_df = pending_df.repartition(get_shuffle_partitions(spark), "path")


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and a path within it."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    authority, path = _split_uri(uri)
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{base_path.rstrip('/')}/{path}"


def mounted_pager(root: str) -> Pager:
    filesystem, base_path = open_file_system(root)
    return lambda folder: _paginate(
        filesystem.get_file_info(entry.path)
        for entry in os.scandir(f"{base_path}/{folder}")
    )


def s3_pager(root: str) -> Pager:
    import boto3

    (bucket, base_path), paginator = _split_uri(root), boto3.client("s3").get_paginator(
        "list_objects_v2"
    )

    def list_pages(folder: str) -> Iterator[list[Entry]]:
        def parse_page(page: dict) -> list[Entry]:
            files = ((item["Key"], item["Size"]) for item in page.get("Contents", []))
            return _object_keys_to_entries(
                prefix,
                files,
                (item["Prefix"] for item in page.get("CommonPrefixes", [])),
            )

        prefix = posixpath.join(base_path, folder, "")
        config = {"PageSize": PAGE_ENTRIES}
        return map(
            parse_page,
            paginator.paginate(
                Bucket=bucket, Prefix=prefix, Delimiter="/", PaginationConfig=config
            ),
        )

    return list_pages


def cloud_storage_pager(root: str) -> Pager:
    from google.cloud.storage import Client

    (bucket, base_path), client = _split_uri(root), Client()

    def list_pages(folder: str) -> Iterator[list[Entry]]:
        prefix = posixpath.join(base_path, folder, "")
        blobs = client.list_blobs(
            bucket, prefix=prefix, delimiter="/", page_size=PAGE_ENTRIES
        )
        return map(
            lambda page: _object_keys_to_entries(
                prefix, ((b.name, b.size) for b in page), page.prefixes
            ),
            blobs.pages,
        )

    return list_pages


def arrow_pager(root: str) -> Pager:
    """Return a pager that lists each directory in one Arrow call. This suits HDFS, which caps directory size."""
    filesystem, base_path = open_file_system(root)
    return lambda folder: _paginate(
        filesystem.get_file_info(fs.FileSelector(f"{base_path}/{folder}".rstrip("/")))
    )


# Pager factories by URI scheme. Other schemes, and object stores whose client is not installed, fall back to Arrow.
PAGERS = {
    "file": mounted_pager,
    "s3": s3_pager,
    "s3a": s3_pager,
    "gs": cloud_storage_pager,
}


def _get_pager(root: str) -> Pager:
    with suppress(ImportError):
        return PAGERS.get(root.partition(":")[0], arrow_pager)(root)
    return arrow_pager(root)


def _list_folders(
    batches: Iterable[pa.RecordBatch], root: str, allowance: int
) -> Iterator[pa.RecordBatch]:
    """List directories recursively. Beyond `allowance` entries, defer subdirectories as rows with a null size."""
    pager, pending_dirs = _get_pager(root), []
    input_dirs = (folder for batch in batches for folder in batch["path"].to_pylist())
    for folder in chain(
        input_dirs, iter(lambda: pending_dirs and pending_dirs.pop(), [])
    ):
        for page in map(partial(_to_record_batch, folder), filter(None, pager(folder))):
            yield page
            pending_dirs += page["path"].filter(page["is_folder"]).to_pylist()
            allowance -= len(page)
            if allowance < 0 and pending_dirs:
                yield pa.RecordBatch.from_pylist(
                    [{"path": path} for path in pending_dirs], page.schema
                )
                pending_dirs.clear()


def _to_record_batch(folder: str, page: list[Entry]) -> pa.RecordBatch:
    names, sizes, is_folder = zip(*page)
    paths = [posixpath.join(folder, name) for name in names]
    return pa.record_batch({"path": paths, "size": sizes, "is_folder": is_folder})


def _paginate(file_infos: Iterable[fs.FileInfo]) -> Iterator[list[Entry]]:
    files_and_dirs = (
        info
        for info in file_infos
        if info.type in (fs.FileType.File, fs.FileType.Directory)
    )
    entries = (
        Entry(info.base_name, info.size or 0, not info.is_file)
        for info in files_and_dirs
    )
    return iter(lambda: list(islice(entries, PAGE_ENTRIES)), [])


def _object_keys_to_entries(
    prefix: str, files: Iterable[tuple[str, int]], folders: Iterable[str]
) -> list[Entry]:
    """Convert object store keys to entries, skipping the directory marker for `prefix` itself."""
    entries = [Entry(key.removeprefix(prefix), size, False) for key, size in files]
    entries += [Entry(key.removeprefix(prefix).rstrip("/"), 0, True) for key in folders]
    return [entry for entry in entries if entry.name]


def _split_uri(uri: str) -> tuple[str, str]:
    authority, _, path = uri.partition(":")[2].removeprefix("//").partition("/")
    return authority, path
