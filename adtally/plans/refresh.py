"""Publish the report for a date range, or from the data that had arrived by a deadline."""

import logging
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    to_date,
    when,
)

from adtally.functions.clock import ensure_timezone_aware
from adtally.models.graph import MART, MODELS, REPORT, ModelLookup, Models
from adtally.models.report import build_report_inputs, marketing_performance_daily
from adtally.operators.stacking import union_with_label
from adtally.plans.build import RunResult
from adtally.plans.warehouse import Warehouse
from adtally.sources.feeds import SPEND_FEEDS
from adtally.sources.tables import Sources

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 3


def refresh_report(
    warehouse: Warehouse,
    models: ModelLookup,
    start: date,
    end: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Overwrite only the report partitions from ``start`` minus the lookback through ``end``.

    ``models`` may be lazy or persisted. The date filter applies only to the cleaned rows:
    deduplication, first-touch attribution and campaign labels always use the full history.
    """
    if start is None or end is None:
        raise ValueError("a refresh needs both a start and an end")
    if start > end or lookback_days < 0:
        raise ValueError(
            f"not a range: {start} to {end} with a lookback of {lookback_days} days"
        )
    range_start = start - timedelta(lookback_days)

    def filter_dates(df: DataFrame, time_column: str) -> DataFrame:
        return df.where(to_date(time_column).between(range_start, end))

    spend, funnel, revenue, campaigns = build_report_inputs(
        models["spend_daily"],
        filter_dates(models["events_clean"], "event_at_local"),
        filter_dates(models["billing_clean"], "created_at_local"),
        models["first_touch"],
    )
    report = marketing_performance_daily(
        filter_dates(spend, "spend_date"),
        filter_dates(funnel, "event_date"),
        revenue,
        campaigns,
    )
    days = [
        range_start + timedelta(offset)
        for offset in range((end - range_start).days + 1)
    ]
    warehouse.model(REPORT).recompute(report, days)


def partial_run(
    warehouse: Warehouse, sources: Sources, deadline: datetime
) -> RunResult:
    """Publish ``mart/partial_report`` using only the loads that had arrived by the deadline.

    Each row's ``missing_feeds`` lists the spend feeds with no data for its date. The returned
    problems list the feeds with no data for the last reporting day completed by the deadline.
    """
    zone = warehouse.settings.zone
    landed = sources.landed_by(deadline).without_lineage()
    feed_dates = union_with_label(
        "ad_feed",
        {
            ad_feed: landed[feed.name].select(feed.reporting_day(zone).alias("date"))
            for ad_feed, feed in SPEND_FEEDS.items()
        },
    ).distinct()
    feeds_by_date = feed_dates.groupBy("date").agg(
        collect_set("ad_feed").alias("delivered")
    )
    missing_feeds = array_except(
        lit(sorted(SPEND_FEEDS)), coalesce("delivered", array())
    )
    report = Models(landed, warehouse.settings)[REPORT]
    partial_report = report.join(feeds_by_date, "date", "left").select(
        *report.columns,
        when(isnotnull("date"), array_join(missing_feeds, ",")).alias("missing_feeds"),
    )
    table = warehouse.table(MART, "partial_report", MODELS[REPORT].layout)
    table.recompute(partial_report)

    expected_date = ensure_timezone_aware(deadline).astimezone(
        ZoneInfo(zone)
    ).date() - timedelta(1)
    on_time = {
        row.ad_feed for row in feed_dates.where(col("date") == expected_date).collect()
    }
    problems = [
        f"{name} spend for {expected_date} is late"
        for name in sorted(SPEND_FEEDS.keys() - on_time)
    ]
    for problem in problems:
        log.warning(problem)
    return RunResult(table.read(), problems)
