"""Recommended Spark session configuration. Results are the same in any other session."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Streaming tables keep the days of every ID in state, which is too large for the JVM heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sorting is expensive enough to justify spreading even a small shuffle across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single report plan generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ROCKSDB_STATE_CONFIG,
    "spark.ui.enabled": "false",
}

_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_override_lock = Lock()


def get_or_create_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with the recommended config plus ``overrides``."""
    conf = (
        SparkConf()
        .setAppName("adtally")
        .setAll((RECOMMENDED_CONFIG | (overrides or {})).items())
    )
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(conf=conf).getOrCreate()
    )


@contextmanager
def preferring(spark: SparkSession, conf_key: str, value) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly.

    Overrides are reference-counted, so the key is unset when the last block using it exits.
    """
    override_key = spark, conf_key
    with _conf_override_lock:
        if (
            is_managed := override_key in _conf_override_counts
            or spark.conf.get(conf_key, None) is None
        ):
            _conf_override_counts[override_key] += 1
            spark.conf.set(conf_key, value)
    try:
        yield
    finally:
        with _conf_override_lock:
            _conf_override_counts[override_key] -= is_managed
            if not _conf_override_counts[override_key]:
                del _conf_override_counts[override_key]
                if is_managed:
                    spark.conf.unset(conf_key)
