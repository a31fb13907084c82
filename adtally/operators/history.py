"""SCD Type 2 histories: one row per interval in which a key's attributes are unchanged.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null is open-ended.
The versioning windows process at most one row per key and day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count_if,
    get,
    lag,
    lead,
    max_by,
    row_number,
    sort_array,
    struct,
)

from adtally.operators.dedup import keep_first


def build_scd2_from_observations(
    observations: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build numbered versions from dated observations. Missing days do not close a version."""
    window = Window.partitionBy(key).orderBy("valid_from")
    state = struct(*attributes)
    return (
        _deduplicate_by_day(observations, key, date_col, attributes)
        .withColumn("is_new", ~state.eqNullSafe(lag(state).over(window)))
        .where("is_new")
        .select(
            key,
            row_number().over(window).alias("version"),
            *attributes,
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )


def build_scd2_from_snapshots(
    snapshots: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build versions from full snapshots, closing each when a snapshot changes or omits its key."""
    dates = (
        snapshots.select(date_col)
        .distinct()
        .agg(sort_array(collect_list(date_col)))
        .scalar()
    )
    next_date = get(dates, array_position(dates, col("valid_from")).cast("int"))
    intervals = _deduplicate_by_day(snapshots, key, date_col, attributes).withColumn(
        "valid_to", next_date
    )
    return _merge_adjacent_intervals(intervals, key, attributes)


def _deduplicate_by_day(
    df: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest attributes per key and day, dropping null keys and dates."""
    valid_df = df.dropna(subset=[key, date_col]).select(
        key, *attributes, col(date_col).alias("valid_from")
    )
    return keep_first(
        valid_df, [key, "valid_from"], [f"{name} DESC" for name in attributes]
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge contiguous intervals that have equal attributes."""
    window = Window.partitionBy(key).orderBy("valid_from")
    start = struct(*attributes, col("valid_from").alias("edge"))
    previous_end = lag(struct(*attributes, col("valid_to").alias("edge"))).over(window)
    return (
        intervals.withColumn("is_new", ~start.eqNullSafe(previous_end))
        .withColumn("version", count_if("is_new").over(window))
        .groupBy(key, "version", *attributes)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .drop("version")
    )
