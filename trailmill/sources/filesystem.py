"""Folder operations on any Hadoop-compatible file system available to Spark."""

import posixpath
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession

Check = Callable[[DataFrame], None]


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, with scheme and authority but without percent-encoding."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder. Fails if the file already exists."""
        with closing(
            self._system.create(self._path_class(self._path, name), False)
        ) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._path_class(self._path, name))) as file:
            return bytes(file.readAllBytes()).decode()

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders that the caller has just created."""
        self._system.delete(self._path, True)

    def publish_as(self, path: str) -> None:
        """Atomically rename a fully written folder to its final `path`, which must not exist yet."""
        target = self._path_class(path)
        if self._system.exists(target):
            raise FileExistsError(path)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path, target):
            raise OSError(f"Could not rename {self.uri()} to {path}")


def read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    jvm_class = partial(getattr, spark._jvm)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = jvm_class("org.apache.hadoop.fs.Path")(jvm_class("java.net.URI")(uri))
    input_file = jvm_class("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
        path, hadoop_conf
    )
    options = (
        jvm_class("org.apache.parquet.HadoopReadOptions").builder(hadoop_conf).build()
    )
    with closing(
        jvm_class("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file, options
        )
    ) as reader:
        return reader.getRecordCount()


def make_temp_path(path: str) -> str:
    """Return a unique sibling of `path`, prefixed with an underscore so readers of the parent folder ignore it."""
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")


def write_atomically(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    check: Check | None = None,
) -> None:
    """Write a new Parquet folder atomically. Nothing is committed if the write or the `check` validation fails."""
    if Folder(rows.sparkSession, path).exists():
        raise FileExistsError(path)
    temp_path = make_temp_path(path)
    rows.write.parquet(temp_path, partitionBy=partition_by)
    if check:
        check(rows.sparkSession.read.schema(rows.schema).parquet(temp_path))
    Folder(rows.sparkSession, temp_path).publish_as(path)
