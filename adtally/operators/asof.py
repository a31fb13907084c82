"""As-of and nearest-time joins between rows with the same key.

Both sides are unioned into one timeline and values are filled with a window function, which avoids
a range join. Times are integers in any unit, such as ``unix_micros`` or ``unix_date``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    last,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from adtally.operators.stacking import with_shuffle_reuse, union_by_name

TOLERANCES_PER_SLICE = 4


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    left_time: Column,
    right_time: Column,
    name: str,
    slice_width: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    The match is a struct column called ``name``. It is null if nothing matches, including when the
    key or time is null. ``right`` must be unique per key and time, and ``left`` should be
    aggregated to roughly that grain.

    Set ``slice_width`` if a key can have many distinct times. Its timeline is then partitioned
    into slices of that length, which are sorted independently.
    """
    values = struct(*[column for column in right.columns if column != key])
    right_projected = right.select(key, right_time.alias("_time"), values.alias(name))
    candidates = right_projected.dropna(subset=[key, "_time"])
    probes = left.withColumns({"_time": left_time, "_is_probe": lit(True)})
    timeline = union_by_name([probes, candidates])
    partition_cols = [key]
    if slice_width:
        timeline = with_shuffle_reuse(
            timeline.withColumn("_slice", floor(col("_time") / slice_width))
        )
        timeline = union_by_name(
            [timeline, _get_slice_start_records(timeline, key, name)]
        )
        partition_cols.append("_slice")

    # Nulls sort first, so a slice's start record precedes all times, and a right row precedes
    # the probes (left rows) with the same time.
    fill_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_time", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = timeline.withColumn(
        name, last(name, ignorenulls=True).over(fill_window)
    )
    return forward_filled.where("_is_probe").select(*left.columns, name)


def _get_slice_start_records(timeline: DataFrame, key: str, name: str) -> DataFrame:
    """For each slice with left rows, return the latest right row from any earlier slice."""
    right_time = when(col("_is_probe").isNull(), col("_time"))
    slices = timeline.groupBy(key, "_slice").agg(
        max_by(name, right_time).alias("closing"),
        bool_or("_is_probe").alias("has_probes"),
    )
    window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slices.withColumn(name, last("closing", ignorenulls=True).over(window))
        .where(col("has_probes") & col(name).isNotNull())
        .select(key, "_slice", name)
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    left_time: Column,
    right_time: Column,
    values: Sequence[str],
    tolerance: int,
    name: str,
) -> DataFrame:
    """Join each left row to the nearest right row in time with the same key, within ``tolerance``.

    The match is a struct of ``values`` called ``name``, or null. Ties go to the earlier row, then
    to the smallest ``values``. Both sides are reduced to one row per key and time and partitioned
    into slices, so neither a hot key nor a burst at one timestamp creates a large partition.
    """
    slice_width = max(1, TOLERANCES_PER_SLICE * tolerance)
    time = col("_time")
    probes = left.withColumn("_time", left_time)
    candidates = right.select(
        key, right_time.alias("_time"), struct(*values).alias("values")
    )
    # Replicate right rows near a slice boundary into the adjacent slice.
    slice_ids = sequence(
        floor((time - tolerance) / slice_width), floor((time + tolerance) / slice_width)
    )
    timeline = (
        union_by_name(
            [
                probes.select(
                    key,
                    "_time",
                    floor(time / slice_width).alias("_slice"),
                    lit(True).alias("probed"),
                ),
                candidates.withColumn("_slice", explode(slice_ids)),
            ]
        )
        .dropna(subset=[key, "_time"])
        .groupBy(key, "_slice", "_time")
        .agg(F.min("values").alias("values"), bool_or("probed").alias("probed"))
        .withColumn("mark", when(col("values").isNotNull(), struct("_time", "values")))
    )

    def get_last_candidate(order: Column) -> Column:
        window = Window.partitionBy(key, "_slice").orderBy(order)
        return last("mark", ignorenulls=True).over(window)

    gap_before = time - col("before._time")
    gap_after = col("after._time") - time
    nearest = when(
        gap_before <= least(gap_after, lit(tolerance)), col("before.values")
    ).when(gap_after <= tolerance, col("after.values"))
    matches = (
        timeline.withColumns(
            {
                "before": get_last_candidate(time.asc()),
                "after": get_last_candidate(time.desc()),
            }
        )
        .where("probed")
        .select(key, "_time", lit(0).alias("_salt"), nearest.alias(name))
    )
    # Rows with a null time never match. Salt them so that a hot key does not overload one task.
    probes = probes.withColumn(
        "_salt", when(time.isNull(), F.hash(*left.columns)).otherwise(0)
    )
    return probes.join(matches, [key, "_time", "_salt"], "left").select(
        *left.columns, name
    )
