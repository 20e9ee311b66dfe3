"""File operations used by the jobs, on whichever Hadoop-compatible file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

_UNKNOWN_SIZE = 2**63 - 1


class SharedPath:
    """A file or directory on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    @cached_property
    def _path(self):
        return _get_hadoop_path_class(self.spark._jvm)(self._text)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = SharedPath(self.spark, f"{self._text}/{name}")
        child._files = self._files
        return child

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @cached_property
    def parent(self) -> SharedPath:
        dirname, separator, _ = self._text.rpartition("/")
        parent = SharedPath(self.spark, dirname or f"{separator}.")
        parent._files = self._files
        return parent

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as required by the catalog."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the path as a percent-encoded URI, as required by non-Hadoop libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of everything under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the names of the entries under this directory that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def count(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: SharedPath) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot rename {self} to {target}")

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Create a uniquely named subdirectory, and delete only that subdirectory when the context exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)

    def session_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory, and mark only that subdirectory for deletion when Spark exits."""
        session_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        session_dir.make_folder()
        self._files.deleteOnExit(session_dir._path)
        return session_dir

    def _glob(self, pattern: str) -> Sequence:
        return self._files.globStatus((self / pattern)._path) or []


def get_input_files(rows: DataFrame) -> Sequence[str]:
    """Return ``rows.inputFiles()`` as a JVM array whose elements are fetched only on access."""
    return rows._jdf.inputFiles()


def get_input_files_df(rows: DataFrame) -> DataFrame:
    """Return the URIs from ``get_input_files``, including empty files, in a ``value`` column. No file is opened."""
    spark = rows.sparkSession
    jvm = rows.sparkSession._jvm
    uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        get_input_files(rows)
    )
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the files that ``rows`` reads. Sources of unknown size count as zero."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """How much of its input files one task reads at most, which is ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


@cache
def _get_hadoop_path_class(jvm):
    return getattr(jvm, "org.apache.hadoop.fs.Path")
