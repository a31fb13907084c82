"""Read landed files as text lines and parse them into field names and values.

A lines DataFrame has ``file_path``, ``line_text`` and ``is_first``, which flags each file's line 1.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from adtally.functions.text_records import parse_csv_fields, flatten_json
from adtally.operators.joins import fits_broadcast, lookup_join
from adtally.operators.stacking import union_by_name
from adtally.sources.landing import scanned_path
from adtally.sources.tables import read_table
from adtally.storage.scratch import Scratch


def read_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``landing_lines``, the numbered lines of landed files, as a lines DataFrame."""
    numbered_df = read_table(spark, data_dir, "landing_lines")
    return numbered_df.selectExpr("file_path", "line_text", "line_no = 1 AS is_first")


def read_lines(
    spark: SparkSession, directories: list[str], scratch: Scratch
) -> DataFrame:
    """Recursively read the given landing zone directories into a lines DataFrame."""
    text_df = spark.read.option("recursiveFileLookup", True).text(directories)
    return mark_first_lines(with_source_file(text_df), scratch)


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Add the source file and a first-split flag to each line of a batch or streaming text scan."""
    return text_df.select(
        scanned_path().alias("file_path"),
        col("value").alias("line_text"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
    )


def mark_first_lines(scanned_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Convert the output of :func:`with_source_file` into a lines DataFrame.

    Spark provides no line numbers, and file splits can differ between scans. The first line is
    therefore matched by text: one occurrence is flagged, and any duplicates are ordinary lines.
    """
    first_text_df = scratch.materialize(
        scanned_df.where("in_first_split")
        .withColumn("position", monotonically_increasing_id())
        .groupBy("file_path")
        .agg(min_by("line_text", "position").alias("first_text"))
    )
    lines_df = lookup_join(
        scanned_df, first_text_df, "file_path", "inner", spread_by=["line_text"]
    )
    first_df = first_text_df.withColumnRenamed("first_text", "line_text")
    duplicates_df = (
        lines_df.where("line_text = first_text")
        .select(*first_df.columns)
        .exceptAll(first_df)
    )
    remaining_df = union_by_name(
        [
            lines_df.where("line_text != first_text").select(*first_df.columns),
            duplicates_df,
        ]
    )
    return union_by_name(
        [
            first_df.withColumn("is_first", lit(True)),
            remaining_df.withColumn("is_first", lit(False)),
        ]
    )


def split_lines(
    lines_df: DataFrame,
    is_csv: Column,
    scratch: Scratch,
    struct_paths: Column | None = None,
) -> DataFrame:
    """Parse each line, adding ``is_record`` and the parallel arrays ``names`` and ``values``.

    Empty lines and CSV headers are not records. A CSV record takes its field names from its file's
    header, and its empty fields become null. ``values`` is null for malformed records: JSON lines
    that are not objects, or CSV lines whose field count differs from the header's.
    ``struct_paths`` limits which nested JSON objects are flattened.
    """
    text = col("line_text")
    lines_df = lines_df.withColumn("is_csv", is_csv)
    headers_df = lines_df.where("is_first AND is_csv").select(
        "file_path", parse_csv_fields(text).alias("header")
    )
    if not fits_broadcast(headers_df):
        headers_df = scratch.materialize(headers_df)
    parsed_struct = struct(
        when(col("is_csv"), parse_csv_fields(text)).alias("fields"),
        when(~col("is_csv"), flatten_json(text, struct_paths)).alias("members"),
    )
    # The generator stops Spark from duplicating the parsing in downstream filters and projections.
    parsed_df = lookup_join(
        lines_df, headers_df, "file_path", "left", spread_by=["line_text"]
    ).select("*", inline(array(parsed_struct)))
    return parsed_df.selectExpr(
        *[name for name in lines_df.columns if name not in ("is_first", "is_csv")],
        "line_text != '' AND NOT (is_csv AND is_first) AS is_record",
        "if(is_csv, header, members.key) AS names",
        """CASE WHEN NOT is_csv THEN members.value
                WHEN size(fields) = size(header) THEN transform(fields, f -> if(f = '', NULL, f))
           END AS values""",
    )


def get_field_value(field_name: str) -> Column:
    """Return a field's string value from a parsed record, or null if it is missing."""
    return get("values", array_position("names", field_name).cast("int") - 1)
