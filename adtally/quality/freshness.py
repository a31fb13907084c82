"""Current and historical freshness checks, based on each feed's latest row."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_seconds,
    to_date,
    when,
)

from adtally.functions.clock import (
    calendar_window,
    ensure_timezone_aware,
    local_to_instant,
    local_time,
    seconds_between,
)
from adtally.functions.columns import constant
from adtally.operators.assertions import require_empty
from adtally.operators.stacking import union_by_name, union_with_label
from adtally.sources.feeds import DATE, FEEDS, Feed
from adtally.sources.tables import Sources

DAILY_CHECK_TIME = time(0, 30)
PERIODS_UNTIL_WARNING, PERIODS_UNTIL_ERROR = 1, 2


def source_freshness(sources: Sources, as_of: datetime) -> DataFrame:
    """Return the age of each feed's latest raw row, with a status of 'pass', 'warn' or 'error'."""
    latest_timestamps = union_with_label(
        "feed",
        {feed.name: sources[feed.name].agg(_latest_timestamp(feed)) for feed in FEEDS},
    )
    return _with_freshness_status(latest_timestamps, lit(ensure_timezone_aware(as_of)))


def require_fresh(freshness: DataFrame) -> None:
    """Raise ``CheckFailed`` if any feed has status 'error'. Warnings do not raise."""
    require_empty(freshness.where("status = 'error'"), "source freshness")


def compute_freshness_history(
    sources: Sources,
    first_day: date,
    last_day: date,
    zone: str,
    check_time: time = DAILY_CHECK_TIME,
) -> DataFrame:
    """Compute freshness for each day at the local ``check_time``, using the rows loaded by then.

    Each load is assigned to the first check at or after its load time and carried forward with a
    running maximum, so each feed is scanned once regardless of the number of days.
    """
    if first_day > last_day:
        raise ValueError(f"the first day {first_day} is after the last day {last_day}")
    offset = timedelta(
        hours=check_time.hour, minutes=check_time.minute, seconds=check_time.second
    )
    loads = union_with_label(
        "feed",
        {
            feed.name: sources[feed.name]
            .groupBy("load_epoch")
            .agg(_latest_timestamp(feed))
            for feed in FEEDS
        },
    )
    just_before_load = local_time(timestamp_seconds(col("load_epoch") - 1), zone)
    first_check_date = date_add(to_date(just_before_load - offset), 1)
    assigned_loads = loads.withColumn(
        "check_date", greatest(first_check_date, lit(first_day))
    )
    date_spine = loads.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit([feed.name for feed in FEEDS])).alias("feed"),
        explode(sequence(lit(first_day), lit(last_day))).alias("check_date"),
    )
    running_window = Window.partitionBy("feed").orderBy("check_date")
    checks = (
        union_by_name([date_spine, assigned_loads.where(col("check_date") <= last_day)])
        .groupBy("feed", "check_date")
        .agg(F.max(F.max("newest_at")).over(running_window).alias("newest_at"))
    )
    as_of = local_to_instant(col("check_date").cast("timestamp_ntz") + offset, zone)
    is_error = (col("status") == "error").cast("int")
    window_7d = calendar_window(["feed"], "check_date", -6, 0)
    return _with_freshness_status(checks, as_of).withColumn(
        "error_share_7d", avg(is_error).over(window_7d)
    )


def _latest_timestamp(feed: Feed) -> Column:
    latest = F.max(feed.newest)
    is_daily = feed.leaves[feed.newest] == DATE
    return (local_to_instant(latest, "UTC") if is_daily else latest).alias("newest_at")


def _with_freshness_status(latest_timestamps: DataFrame, as_of: Column) -> DataFrame:
    period_seconds = {feed.name: int(feed.period.total_seconds()) for feed in FEEDS}
    period = constant(period_seconds, "map<string,bigint>")[col("feed")]
    age = col("age_seconds")
    status = (
        when(age <= PERIODS_UNTIL_WARNING * period, "pass")
        .when(age <= PERIODS_UNTIL_ERROR * period, "warn")
        .otherwise("error")
    )
    with_age = latest_timestamps.withColumn(
        "age_seconds", seconds_between("newest_at", as_of)
    )
    return with_age.withColumn("status", status)
