"""Anomaly detection for daily load volumes and report metrics, using trailing baselines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    lag,
    lead,
    posexplode,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from adtally.functions.clock import calendar_window
from adtally.functions.money import total
from adtally.operators.stacking import union_with_label
from adtally.sources.feeds import FEEDS
from adtally.sources.tables import Sources

MONITORED_METRICS = ("spend_usd", "installs", "net_revenue")


def monitor_load_volumes(
    sources: Sources, baseline_days: int = 7, factor: int = 2
) -> DataFrame:
    """Count the rows loaded per feed and calendar day, including days with no loads.

    A day is a 'drop' or a 'surge' when its row count is more than ``factor`` times below or above
    the mean of the preceding ``baseline_days``.
    """
    loads = union_with_label(
        "feed", {feed.name: sources[feed.name].select("load_date") for feed in FEEDS}
    )
    feed_window = Window.partitionBy("feed").orderBy("load_date")
    fill_end_date = coalesce(
        date_sub(lead("load_date").over(feed_window), 1), "load_date"
    )
    daily_counts = (
        loads.groupBy("feed", "load_date")
        .count()
        .withColumn("stretch", sequence("load_date", fill_end_date))
        .select("feed", "count", posexplode("stretch").alias("days_since", "load_date"))
        .selectExpr("feed", "load_date", "if(days_since = 0, count, 0) AS row_count")
    )
    row_count = col("row_count")
    lookback = feed_window.rowsBetween(-baseline_days, -1)
    baseline_total = when(
        count("*").over(lookback) == baseline_days, F.sum(row_count).over(lookback)
    )
    status = (
        when(row_count * factor * baseline_days < baseline_total, "drop")
        .when(row_count * baseline_days > factor * baseline_total, "surge")
        .otherwise("ok")
    )
    return daily_counts.withColumns(
        {
            "row_delta": row_count - lag(row_count).over(feed_window),
            "baseline": baseline_total / baseline_days,
            "status": status,
        }
    )


def metric_anomalies(
    report: DataFrame,
    baseline_days: int = 28,
    min_samples: int = 14,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return the daily channel metrics whose absolute z-score exceeds ``z_threshold``.

    The baseline covers the preceding ``baseline_days`` and requires at least ``min_samples`` values
    with non-zero variance.
    """
    daily_metrics = (
        report.where("date IS NOT NULL")
        .groupBy("date", "channel")
        .agg(*[total(name).alias(name) for name in MONITORED_METRICS])
        .unpivot(["date", "channel"], list(MONITORED_METRICS), "metric", "metric_value")
    )
    lookback = calendar_window(["channel", "metric"], "date", -baseline_days, -1)
    exact_value = col("metric_value")
    double_value = col("metric_value").cast("double")
    has_variance = F.min(exact_value).over(lookback) < F.max(exact_value).over(lookback)
    return (
        daily_metrics.withColumns(
            {
                "baseline_mean": avg(double_value).over(lookback),
                "baseline_stddev": stddev_samp(double_value).over(lookback),
                "usable": has_variance
                & (count(exact_value).over(lookback) >= min_samples),
            }
        )
        .withColumn(
            "z_score",
            try_divide(double_value - col("baseline_mean"), "baseline_stddev"),
        )
        .where(col("usable") & (F.abs("z_score") > z_threshold))
        .drop("usable")
    )
