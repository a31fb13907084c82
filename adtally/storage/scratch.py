"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from functools import cache
from threading import Lock
from typing import Self
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from adtally.storage.folders import ManagedFolder, write_compact

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHARED_STORAGE_MESSAGE = (
    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode defaults to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    is_local = sc.master.startswith("local")
    if checkpoint_dir:
        if not is_local:
            _require_shared_storage(spark, checkpoint_dir)
        return checkpoint_dir.rstrip("/")
    if is_local and not sc.master.startswith("local-cluster"):
        return tempfile.gettempdir()
    raise RuntimeError(_SHARED_STORAGE_MESSAGE)


@cache
def _require_shared_storage(spark: SparkSession, root: str) -> None:
    """Raise if ``root`` is local to the driver. Shared mounts that executors can read are fine."""
    probe = ManagedFolder(spark, f"{root}/adtally-probe-{uuid4().hex}")
    if not probe.is_on_local_files():
        return
    probe.write_note("probe", True)
    try:
        spark.read.option("ignoreMissingFiles", False).text(probe.path).collect()
    except (Py4JJavaError, PySparkException) as error:
        raise RuntimeError(_SHARED_STORAGE_MESSAGE) from error
    finally:
        probe.remove()


class Scratch:
    """A temporary directory for intermediate results.

    It is deleted when its ``with`` block exits, or otherwise when the Spark application exits.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._folder: ManagedFolder | None = None
        self._lock = Lock()

    @property
    def path(self) -> str:
        """The path of the directory, which is created lazily on first access."""
        with self._lock:
            if self._folder is None:
                name = f"adtally-{self._label}-{uuid4().hex}"
                self._folder = ManagedFolder(
                    self._spark, f"{get_checkpoint_root(self._spark)}/{name}"
                )
                self._folder.create()
                self._folder.remove_at_exit()
        return self._folder.path

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back.

        This avoids recomputation, truncates lineage and provides size statistics. The result uses
        this instance's session, so it doesn't inherit config from a stream that produced ``df``.
        """
        path = f"{self.path}/{uuid4().hex}"
        write_compact(df, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._folder is not None:
            self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in scratch storage that lasts until the Spark application exits."""
    return Scratch(df.sparkSession, "result").materialize(df)
