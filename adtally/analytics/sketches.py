"""Approximate aggregations that use fixed-size sketches to avoid reshuffling every event."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    to_date,
    xxhash64,
)

from adtally.functions.campaign_ids import clean_campaign_id
from adtally.functions.clock import explode_periods, seconds_between

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14
LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of each quantile is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 10_000
# Number of intermediate groups for merging frequent-item sketches before the final merge.
MERGE_GROUPS = 256


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of users per day and event-level campaign ID."""
    valid_events = events.dropna(subset=["user_id", "event_at_utc"])
    return valid_events.groupBy(
        to_date("event_at_local").alias("event_date"), "campaign_id"
    ).agg(hll_sketch_agg(xxhash64("user_id"), HLL_PRECISION_BITS).alias("users"))


def _estimated_users() -> Column:
    return hll_sketch_estimate(hll_union_agg("users")).alias("approx_users")


def estimate_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users per campaign over an inclusive date range from the daily sketches."""
    sketches_in_range = sketches.where(col("event_date").between(start_date, end_date))
    return sketches_in_range.groupBy("campaign_id").agg(_estimated_users())


def estimate_users_per_period(
    sketches: DataFrame, time_grains: tuple[str, ...] = ("week", "month", "all")
) -> DataFrame:
    """Estimate distinct users per campaign and period from the daily sketches."""
    period_sketches = sketches.select(
        "campaign_id", explode_periods("event_date", time_grains), "users"
    )
    return period_sketches.groupBy("campaign_id", "time_grain", "period_start").agg(
        _estimated_users()
    )


def estimate_delivery_lag(events: DataFrame) -> DataFrame:
    """Estimate event delivery lag percentiles in seconds, per day and device."""
    lag = seconds_between("event_at_utc", "received_at_utc")
    daily_lags = (
        events.dropna(subset=["event_at_utc", "received_at_utc"])
        .groupBy(to_date("event_at_local").alias("event_date"), "platform")
        .agg(
            count("*").alias("event_count"),
            percentile_approx(lag, list(LAG_QUANTILES.values()), LAG_ACCURACY).alias(
                "lags"
            ),
        )
    )
    quantiles = {name: get("lags", index) for index, name in enumerate(LAG_QUANTILES)}
    return daily_lags.withColumns(quantiles).drop("lags")


def find_frequent_ids(
    raw_events: DataFrame, share_threshold: float = 0.005
) -> DataFrame:
    """Find all user and campaign IDs whose share of the raw events exceeds ``share_threshold``.

    IDs below half the threshold are never returned. Each task builds a frequent-items sketch with
    a fixed error bound well within that margin, so events are scanned once and only the sketches
    are shuffled.
    """
    top_k = ceil(2 / share_threshold) + 1
    max_items_tracked = 20 * top_k
    ids = raw_events.select(
        "user_id", clean_campaign_id("campaign_id").alias("campaign_id")
    )
    sketches = (
        ids.unpivot([], ids.columns, "id_column", "id_value")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("id_column", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(id_value, {max_items_tracked})").alias(
                "summary"
            ),
            count("*").alias("total_rows"),
        )
        .groupBy("id_column")
        .agg(
            expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias(
                "summary"
            ),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    frequent_items = inline(expr(f"approx_top_k_estimate(summary, {top_k})"))
    estimates = sketches.select(
        "id_column", frequent_items.alias("id_value", "approx_rows"), "total_rows"
    )
    count_cutoff = 0.75 * share_threshold * col("total_rows")
    return estimates.where(isnotnull("id_value") & (col("approx_rows") >= count_cutoff))
