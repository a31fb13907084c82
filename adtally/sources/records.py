"""Validate landed lines against the declared feed schemas and quarantine invalid records.

Fields map to columns by name. Missing columns are null and extra fields are ignored. A JSON object
or array in a scalar column is treated as text, so it fails date, timestamp and numeric validation.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    isnull,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from adtally.functions.columns import constant
from adtally.functions.spelling import has_type_mismatch
from adtally.sources.feeds import CSV, Feed
from adtally.sources.landing import (
    extract_feed_name,
    is_in_version_folder,
    load_columns,
)
from adtally.sources.lines import split_lines, get_field_value
from adtally.storage.scratch import Scratch

log = logging.getLogger(__name__)

ACCEPTED, MALFORMED, MISTYPED = VERDICTS = ("accepted", "malformed", "mistyped")


def read_feed_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's accepted records.

    Rejected lines are exposed in the temp view ``quarantine_<feed>``, and their count is logged.
    """
    validated_df = validate_lines(
        lines_df, [feed], Scratch(lines_df.sparkSession, "landed")
    )
    rejected_df = get_rejected_lines(validated_df)
    view_name = f"quarantine_{feed.name}"
    rejected_df.createOrReplaceTempView(view_name)
    if count := rejected_df.count():
        log.warning(
            "%d landed lines of %s were rejected; see the view %s",
            count,
            feed.name,
            view_name,
        )
    return get_accepted_records(validated_df, feed)


def split_feed_lines(
    lines_df: DataFrame, feeds: Sequence[Feed], scratch: Scratch
) -> DataFrame:
    """Parse the lines of the feeds' declared versions, using the file format of each ``feed``."""
    path = col("file_path")
    feed_lines_df = lines_df.where(is_in_version_folder(path, feeds)).withColumn(
        "feed", extract_feed_name(path, feeds)
    )
    is_csv = is_in_version_folder(
        path, [feed for feed in feeds if feed.file_format == CSV]
    )
    return split_lines(feed_lines_df, is_csv, scratch, declared_structs(feeds))


def declared_structs(feeds: Sequence[Feed]) -> Column:
    """Return the struct column paths declared by each record's ``feed``."""
    structs_by_feed = constant(
        {feed.name: feed.structs for feed in feeds}, "map<string,array<string>>"
    )
    return structs_by_feed[col("feed")]


def validate_lines(
    lines_df: DataFrame, feeds: Sequence[Feed], scratch: Scratch
) -> DataFrame:
    """Validate each feed record and add a ``verdict``, which is null for headers and empty lines.

    A parseable record is mistyped if a value doesn't match its column's date, timestamp or plain
    numeric format. All feeds are validated in one pass and materialized in ``scratch``.
    """
    declared_types = constant(
        {
            feed.name: {
                name: dtype.simpleString() for name, dtype in feed.leaves.items()
            }
            for feed in feeds
        },
        "map<string,map<string,string>>",
    )[col("feed")]
    data_types = {dtype for feed in feeds for dtype in feed.leaves.values()}
    type_mismatches = zip_with(
        "names",
        "values",
        lambda name, value: has_type_mismatch(value, declared_types[name], data_types),
    )
    verdict = (
        when(~col("is_record"), None)
        .when(isnull("values"), MALFORMED)
        .when(array_contains(type_mismatches, True), MISTYPED)
        .otherwise(ACCEPTED)
    )
    validated_df = split_feed_lines(lines_df, feeds, scratch).withColumn(
        "verdict", verdict
    )
    rejected_text_expr = f"if(verdict != '{ACCEPTED}', line_text, NULL) AS line_text"
    return scratch.materialize(
        validated_df.selectExpr(
            "file_path", "feed", "verdict", "names", "values", rejected_text_expr
        )
    )


def get_accepted_records(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's accepted records, cast to its raw table schema."""
    accepted_df = validated_df.where(
        (col("feed") == feed.name) & (col("verdict") == ACCEPTED)
    )
    return accepted_df.select(
        *_cast_columns(feed.columns, ""), *load_columns(col("file_path"))
    )


def _cast_columns(schema: StructType, prefix: str) -> list[Column]:
    columns = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            value = struct(*_cast_columns(field.dataType, f"{prefix}{field.name}."))
        else:
            value = get_field_value(prefix + field.name).cast(field.dataType)
        columns.append(value.alias(field.name))
    return columns


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with feed, load metadata, raw text and rejection reason."""
    return validated_df.where(col("verdict") != ACCEPTED).select(
        "feed",
        *load_columns(col("file_path")),
        "line_text",
        col("verdict").alias("reason"),
    )


def summarize_files(validated_df: DataFrame) -> DataFrame:
    """Count lines by verdict for each file, including files with no records."""
    counts = [
        count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    load_date, load_epoch, data_source = load_columns(col("file_path"))
    file_counts_df = validated_df.groupBy("file_path", "feed").agg(*counts)
    return file_counts_df.select(data_source, "feed", load_date, load_epoch, *VERDICTS)
