"""I/O tuning helpers and file system operations that Spark's readers and writers don't provide."""

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from adtally.session import preferring

# IDs compress poorly with Spark's default codec. Small row groups let many tasks read one file.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(2**23)}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_BYTES_KEY = "spark.sql.files.openCostInBytes"
_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"


def write_compact(
    df: DataFrame, path: str, mode: str | None = None, **options: str
) -> None:
    """Write Parquet with INT64 timestamps. Spark's default INT96 is larger and compresses worse."""
    with preferring(df.sparkSession, _TIMESTAMP_TYPE_KEY, "TIMESTAMP_MICROS"):
        df.write.save(path, "parquet", mode, **COMPACT_PARQUET_OPTIONS, **options)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit file listing to one task per core instead of one per directory.

    Launching a task costs more than listing a date partition.
    """
    return preferring(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def maximize_write_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower the minimum shuffle partition size to parallelize even small writes.

    Creating a date partition's directory and file can cost more than writing its data.
    """
    return preferring(spark, _MIN_PARTITION_SIZE_KEY, "2k")


@contextmanager
def reading_in_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit input splits to a size that each task can sort in memory.

    Feed rows are about ten times as large in memory as in Parquet.
    """
    with preferring(spark, _MAX_PARTITION_BYTES_KEY, "16m"), preferring(
        spark, _OPEN_COST_BYTES_KEY, "64k"
    ):
        yield


class Folder:
    """A directory on the Hadoop-compatible file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, subpath: str | None = None) -> bool:
        """Return whether this path exists, or ``subpath`` under it if given."""
        return self._files.exists(
            self._path_type(self._root, subpath) if subpath else self._root
        )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        ]

    def any_entry_of(self, subdir: str) -> str | None:
        """Return the relative path of an arbitrary entry in ``subdir``, or None if it is empty."""
        entries = self._files.listStatus(self._path_type(self._root, subdir))
        return f"{subdir}/{entries[0].getPath().getName()}" if entries else None

    def is_on_local_files(self) -> bool:
        """Return whether the path is on the local file system (``file`` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches the glob pattern."""
        return bool(self._files.globStatus(self._path_type(self._root, pattern)))

    def read_note(self, file_name: str) -> Any:
        """Read a small JSON file. Return None if it is missing or only partially written."""
        file_path = self._path_type(self._root, file_name)
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_note(self, file_name: str, content: Any) -> None:
        """Write a small JSON file."""
        stream = self._files.create(self._path_type(self._root, file_name), True)
        try:
            stream.write(bytearray(json.dumps(content), "ascii"))
        finally:
            stream.close()


class ManagedFolder(Folder):
    """A directory created by the current run. The library never deletes any other directory."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._root)
