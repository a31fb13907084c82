"""Schema inference for files in the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, get, posexplode, when

from adtally.functions.spelling import FORMAT_PATTERNS, matches_format
from adtally.sources.feeds import CSV, NDJSON
from adtally.sources.lines import split_lines
from adtally.storage.scratch import Scratch


def discover_columns(lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each file's columns with their non-null count and narrowest matching type.

    Uses every well-formed record instead of sampling, since schema drift often affects only a few.
    """
    path, text = col("file_path"), col("text")
    is_csv = path.endswith(f".{CSV}")
    parsed_df = split_lines(
        lines_df.where(is_csv | path.endswith(f".{NDJSON}")), is_csv, scratch
    )
    # CSV headers and malformed CSV lines contribute column names but no values.
    cells_df = parsed_df.select(
        "*", posexplode("names").alias("position", "column_name")
    ).withColumn("text", when(col("is_record"), get("values", "position")))
    column_stats_df = cells_df.groupBy("file_path", "column_name").agg(
        count(text).alias("filled"),
        *[
            bool_and(text.isNull() | matches_format(text, dtype)).alias(dtype)
            for dtype in FORMAT_PATTERNS
        ],
    )
    inferred_type = when(col("filled") == 0, "unknown")
    for dtype in FORMAT_PATTERNS:
        inferred_type = inferred_type.when(col(dtype), dtype)
    return column_stats_df.select(
        "file_path",
        "column_name",
        inferred_type.otherwise("string").alias("inferred_type"),
        "filled",
    )
