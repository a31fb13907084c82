"""Directory layout and strict readers for the landing zone.

Strict scans use Spark's built-in readers with the feed's declared schema, and fail fast on any
mismatched line or header. For files that may contain bad data, see :mod:`adtally.sources.records`.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    explode,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from adtally.functions.columns import constant
from adtally.operators.stacking import create_empty_df
from adtally.sources.feeds import ACCOUNT_MAP_SCHEMA, CSV, LOAD_COLUMNS, NDJSON, Feed
from adtally.storage.folders import Folder, limit_listing_parallelism

_STRICT_OPTIONS = {
    CSV: {
        "format": "csv",
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        # Unquoted empty fields are always null. A unique sentinel keeps "" as an empty string.
        "nullValue": uuid4().hex,
    },
    NDJSON: {"format": "json", "mode": "FAILFAST", "timeZone": "UTC"},
}


def _options(file_format: str, multi_line: bool) -> dict:
    return _STRICT_OPTIONS[file_format] | {
        "multiLine": multi_line and file_format == CSV
    }


def scan_feed(
    spark: SparkSession, landing_root: str, feed: Feed, *, multi_line: bool = False
) -> DataFrame:
    """Read all loads of a feed as a raw table. Filtering on ``load_date`` prunes partitions.

    The scan starts at the version directory, so that ``type=`` and other parent directories don't
    become partition columns that shadow record columns. Set ``multi_line`` for CSV feeds with
    embedded newlines. Each file is then read by a single task, so loads should have many files.
    """
    base_path = f"{landing_root}/{feed.version_folder}"
    if not Folder(spark, base_path).holds("load_date=*"):
        return create_empty_df(spark, feed.raw_schema)
    schema = StructType(
        [field for field in feed.raw_schema if field.name != "data_source"]
    )
    with limit_listing_parallelism(spark):
        df = spark.read.load(
            base_path, schema=schema, **_options(feed.file_format, multi_line)
        )
    return df.select(*schema.names, scanned_path().alias("data_source"))


def scan_undeclared(
    spark: SparkSession,
    landing_root: str,
    feed: Feed,
    version: int,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read a feed version that has no declared schema yet, taking column names from its files.

    Values stay strings, since type inference would turn an ID such as ``7.0`` into a number.
    """
    options = _options(feed.file_format, multi_line) | {"primitivesAsString": True}
    with limit_listing_parallelism(spark):
        df = spark.read.load(f"{landing_root}/{feed.folder}/v={version}", **options)
    data_columns = [f"`{name}`" for name in df.columns if name not in LOAD_COLUMNS]
    return df.select(*data_columns, *load_columns(scanned_path()))


def scan_account_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained account map CSV as strings, preserving leading zeros."""
    return spark.read.load(
        path, schema=ACCOUNT_MAP_SCHEMA, **_options(CSV, multi_line=True)
    )


def scanned_path(uri_column: str = "_metadata.file_path") -> Column:
    """Return the path of a row's source file, relative to the landing zone root."""
    relative_path = concat(lit("source="), substring_index(uri_column, "/source=", -1))
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def extract_partition_value(path: Column, key: str) -> Column:
    """Extract the value of a ``key=value`` path segment, or an empty string if it is absent."""
    return regexp_extract(path, f"/{key}=([^/]*)/", 1)


def extract_feed_name(path: Column, feeds: Sequence[Feed]) -> Column:
    """Return a file's feed name regardless of version, or null if no feed matches."""
    return coalesce(
        *[when(path.startswith(f"{feed.folder}/"), feed.name) for feed in feeds]
    )


def is_in_version_folder(path: Column, feeds: Sequence[Feed]) -> Column:
    """Return whether the file belongs to the declared version of one of the feeds."""
    condition = lit(False)
    for feed in feeds:
        condition |= path.startswith(f"{feed.version_folder}/")
    return condition


def load_columns(path: Column) -> list[Column]:
    """Derive ``load_date``, ``load_epoch`` and ``data_source`` from a file path."""
    return [
        extract_partition_value(path, "load_date").try_cast("date").alias("load_date"),
        extract_partition_value(path, "load_epoch")
        .try_cast("bigint")
        .alias("load_epoch"),
        path.alias("data_source"),
    ]


def list_day_folders(
    spark: SparkSession, landing_root: str, feeds: Sequence[Feed]
) -> list[str]:
    """List each feed version's ``load_date`` partitions, oldest first, without their contents."""

    def list_children(directory: str, prefix: str) -> list[str]:
        names = Folder(spark, directory).names()
        return [f"{directory}/{name}" for name in names if name.startswith(prefix)]

    version_dirs = [
        path
        for feed in feeds
        for path in list_children(f"{landing_root}/{feed.folder}", "v=")
    ]
    date_dirs = [
        path
        for version_dir in version_dirs
        for path in list_children(version_dir, "load_date=")
    ]
    return sorted(date_dirs, key=load_date_of)


def load_date_of(partition_path: str) -> str:
    """Extract the ISO date from a ``load_date`` partition path."""
    return partition_path.rpartition("=")[2]


def list_files(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Recursively list each ``file_path``, including empty files, without opening any file."""
    with limit_listing_parallelism(spark):
        uris = (
            spark.read.option("recursiveFileLookup", True)
            .text(list(directories))
            .inputFiles()
        )
    uris_df = spark.range(0, 1, numPartitions=1).select(
        explode(constant(uris, "array<string>")).alias("uri")
    )
    return uris_df.select(scanned_path("uri").alias("file_path"))
