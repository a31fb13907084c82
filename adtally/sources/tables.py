"""Access to input tables by name, with point-in-time views."""

from collections.abc import Callable
from datetime import date, datetime
from functools import cache
from math import floor
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adtally.functions.clock import ensure_timezone_aware
from adtally.sources.feeds import (
    ACCOUNT_MAP,
    ACCOUNT_MAP_SCHEMA,
    DATE,
    FEEDS,
    FEEDS_BY_NAME,
    INSTANT,
    INTEGER,
    TEXT,
    struct_of,
)

SCHEMAS = {
    **{feed.name: feed.raw_schema for feed in FEEDS},
    ACCOUNT_MAP: ACCOUNT_MAP_SCHEMA,
    "account_map_snapshots": struct_of(
        snapshot_date=DATE, account_id=TEXT, channel=TEXT, platform=TEXT
    ),
    "erasure_requests": struct_of(
        request_id=INTEGER, user_id=TEXT, requested_at_utc=INSTANT
    ),
    "landing_lines": struct_of(file_path=TEXT, line_no=INTEGER, line_text=TEXT),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class Sources:
    """Raw feeds and manually maintained tables, each opened lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create sources from a directory of ``<name>.parquet`` tables."""
        return cls(lambda name: read_table(spark, data_dir, name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, overrides: dict[str, DataFrame]) -> Self:
        """Return a copy with the given tables overridden."""
        return type(self)(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def loaded_through(self, cutoff_date: date) -> Self:
        """Filter feeds to rows loaded on or before ``cutoff_date``."""
        return self._map_feeds(lambda df: df.where(col("load_date") <= cutoff_date))

    def loaded_after(self, cutoff_date: date) -> Self:
        """Filter feeds to rows loaded after ``cutoff_date``."""
        return self._map_feeds(lambda df: df.where(col("load_date") > cutoff_date))

    def landed_by(self, cutoff_time: datetime) -> Self:
        """Filter feeds to rows loaded at or before ``cutoff_time``."""
        cutoff_epoch = floor(ensure_timezone_aware(cutoff_time).timestamp())
        return self._map_feeds(lambda df: df.where(col("load_epoch") <= cutoff_epoch))

    def without_lineage(self) -> Self:
        """Set ``data_source`` to an empty string, for queries that don't output it.

        Spark cannot prune the column because it is the final tiebreaker between record versions,
        but it only orders otherwise identical rows. It accounts for about half of a raw row's size.
        """
        return self._map_feeds(lambda df: df.withColumn("data_source", lit("")))

    def _map_feeds(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        return type(self)(
            lambda name: transform(self[name]) if name in FEEDS_BY_NAME else self[name]
        )
