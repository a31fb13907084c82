"""Acquisition performance by install cohort.

The daily report records revenue on the transaction date, which compares revenue from older cohorts
with that day's spend. These analyses attribute revenue to the user's install date instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    product,
    to_date,
    when,
)

from adtally.functions.clock import period_start
from adtally.functions.money import safe_divide, total
from adtally.models.metrics import ratio_columns, sum_measures
from adtally.models.spend import with_channel
from adtally.models.touches import get_user_cohorts
from adtally.operators.joins import lookup_join
from adtally.operators.stacking import with_shuffle_reuse, union_by_name
from adtally.sources.feeds import CHARGE, PURCHASE, TRIAL

ATTRIBUTION_WINDOW_DAYS = (0, 7, 30)


def revenue_by_age(billing: DataFrame, users: DataFrame, how: str) -> DataFrame:
    """Join users to their daily revenue and add ``age``, the days since ``install_date``.

    Transactions are pre-aggregated to one row per user and day to limit skew from hot keys.
    """
    is_charge = col("type") == CHARGE
    daily_revenue = billing.groupBy(
        "user_id", to_date("created_at_local").alias("day")
    ).agg(
        F.sum("amount_usd").alias("net_revenue"),
        count_if(is_charge).alias("charges"),
        F.min(when(is_charge, col("created_at_utc"))).alias("first_charge_at_utc"),
    )
    return users.join(daily_revenue, "user_id", how).withColumn(
        "age", datediff("day", "install_date")
    )


def compute_lifetime_values(
    first_touches: DataFrame,
    billing: DataFrame,
    windows: Sequence[int] = ATTRIBUTION_WINDOW_DAYS,
) -> DataFrame:
    """Return each user's acquisition source and net revenue to date, including non-payers."""
    users = get_user_cohorts(first_touches)
    revenue = col("net_revenue")
    return (
        revenue_by_age(billing, users, "left")
        .groupBy(*users.columns)
        .agg(
            *[
                total(when(col("age").between(0, days), revenue)).alias(
                    f"revenue_d{days}"
                )
                for days in windows
            ],
            total(revenue).alias("revenue_total"),
            coalesce(F.sum("charges"), lit(0)).alias("charges"),
            F.min("first_charge_at_utc").alias("first_charge_at_utc"),
        )
    )


def cohort_roas(
    first_touches: DataFrame,
    billing: DataFrame,
    spend: DataFrame,
    windows: Sequence[int] = ATTRIBUTION_WINDOW_DAYS,
) -> DataFrame:
    """Compute each campaign's return on ad spend within N days of install.

    Revenue and spend include only mature cohorts, whose window had closed by the latest billing
    date. Otherwise the full spend of recent cohorts would be compared with incomplete revenue.
    """
    revenue_cols = {days: f"revenue_d{days}" for days in windows}
    users = compute_lifetime_values(first_touches, billing, windows).selectExpr(
        "campaign_id", "install_date AS day", "1 AS installs", *revenue_cols.values()
    )
    daily_spend = spend.selectExpr("campaign_id", "spend_date AS day", "spend_usd")
    cohorts = (
        union_by_name([users, daily_spend])
        .dropna(subset=["campaign_id", "day"])
        .groupBy("campaign_id", "day")
        .agg(
            *sum_measures(["installs", "spend_usd"]),
            map_from_arrays(
                lit(list(revenue_cols)),
                array(*[total(name) for name in revenue_cols.values()]),
            ).alias("revenues"),
        )
    )
    as_of = billing.agg(to_date(F.max("created_at_local"))).scalar()
    return (
        cohorts.select("*", explode("revenues").alias("window_days", "net_revenue"))
        .withColumn("as_of", as_of)
        .where("date_add(day, window_days) <= as_of")
        .groupBy("campaign_id", "window_days", "as_of")
        .agg(*sum_measures(["installs", "net_revenue", "spend_usd"]))
        .select("*", *ratio_columns(["roas"]))
    )


def compare_attribution_windows(
    first_touches: DataFrame,
    billing: DataFrame,
    campaigns: DataFrame,
    windows: Sequence[int] = (1, 7, 30, 90),
) -> DataFrame:
    """Compute the share of each channel's revenue within an N-day post-install attribution window.

    The ad platforms apply an attribution window to their own metrics, but the report does not.
    """
    revenue = col("net_revenue")
    by_campaign = (
        revenue_by_age(billing, get_user_cohorts(first_touches), "inner")
        .withColumn("window_days", explode(lit(list(windows))))
        .groupBy("campaign_id", "window_days")
        .agg(
            F.sum(revenue).alias("net_revenue"),
            F.sum(when(expr("age BETWEEN 0 AND window_days"), revenue)).alias(
                "kept_revenue"
            ),
        )
    )
    return (
        with_channel(by_campaign, campaigns, "campaign_id", "channel")
        .groupBy("channel", "window_days")
        .agg(*[total(name).alias(name) for name in ("net_revenue", "kept_revenue")])
        .withColumn("kept_share", safe_divide("kept_revenue", "net_revenue"))
    )


def cohort_payback(
    first_touches: DataFrame, billing: DataFrame, spend: DataFrame
) -> DataFrame:
    """Return the age in days at which each campaign's weekly cohort first broke even."""
    cohort_keys = ["campaign_id", "week_start"]
    users = get_user_cohorts(first_touches).withColumn(
        "week_start", period_start("install_date", "week")
    )
    facts = [
        spend.select(
            "campaign_id",
            period_start("spend_date", "week").alias("week_start"),
            "spend_usd",
        ),
        users.selectExpr(*cohort_keys, "1 AS installs"),
        revenue_by_age(billing, users, "inner")
        .where("age >= 0")
        .select(*cohort_keys, "age", "net_revenue"),
    ]
    measures = ["spend_usd", "installs", "net_revenue"]
    # Spend and install rows have a null age, so they sort first in the cohort's running totals.
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("age")
    is_paid_back = F.sum("net_revenue").over(cohort_window) >= F.sum("spend_usd").over(
        cohort_window
    )
    return (
        union_by_name(facts)
        .dropna(subset=cohort_keys)
        .groupBy(*cohort_keys, "age")
        .agg(*sum_measures(measures))
        .withColumn("paid_back_at", when(is_paid_back, col("age")))
        .groupBy(*cohort_keys)
        .agg(*sum_measures(measures), F.min("paid_back_at").alias("payback_day"))
        .where("spend_usd > 0")
    )


def cohort_funnel(
    events: DataFrame, first_touches: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute the install, trial and purchase funnel by install week, channel and device."""
    installs = first_touches.dropna(subset=["user_id", "first_install_at_utc"]).select(
        "user_id",
        "first_install_at_utc",
        period_start(to_date("first_install_at_local"), "week").alias("week_start"),
        col("first_touch_campaign_id").alias("campaign_id"),
        col("first_touch_platform").alias("device"),
    )
    users = with_shuffle_reuse(installs)
    cohort_keys = ["week_start", "campaign_id", "device"]
    event_type = col("event_type")
    event_time = col("event_at_utc")
    funnel_events = events.where(event_type.isin(TRIAL, PURCHASE)).select(
        "event_id", "user_id", event_type, event_time
    )
    converted_users = (
        lookup_join(funnel_events, users, "user_id", "inner", spread_by=["event_id"])
        .where("event_at_utc >= first_install_at_utc")
        .groupBy("user_id", *cohort_keys)
        .agg(
            F.min(when(event_type == TRIAL, event_time)).alias("first_trial"),
            F.max(when(event_type == PURCHASE, event_time)).alias("last_purchase"),
        )
    )
    by_campaign = (
        union_by_name([users, converted_users])
        .groupBy(*cohort_keys)
        .agg(
            count("first_install_at_utc").alias("installs"),
            count("first_trial").alias("trial_users"),
            count("last_purchase").alias("buyers"),
            expr("count_if(last_purchase >= first_trial)").alias("trial_buyers"),
        )
    )
    count_cols = by_campaign.drop(*cohort_keys).columns
    return (
        with_channel(by_campaign, campaigns, "campaign_id", "channel")
        .groupBy("week_start", "channel", "device")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumn("trial_rate", safe_divide("trial_users", "installs"))
        .withColumn("trial_to_paid", safe_divide("trial_buyers", "trial_users"))
    )


def time_to_purchase(
    events: DataFrame, first_touches: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute each channel's Kaplan-Meier curve of days from first install to first purchase.

    Returns one row per channel and ``age_days`` with at least one buyer. ``prospects`` is the
    number at risk: users who reached that age without an earlier purchase. Non-buyers are
    right-censored at the latest event date, so recent installs do not bias ``converted_share``
    downward at later ages.
    """
    event_date = to_date("event_at_local")
    purchases = events.where(col("event_type") == PURCHASE).select(
        "user_id", event_date.alias("day")
    )
    users = get_user_cohorts(first_touches).dropna(subset=["install_date"])
    observation_end = coalesce("bought", events.agg(F.max(event_date)).scalar())
    by_campaign = (
        users.join(purchases.distinct(), "user_id", "left")
        .groupBy(*users.columns)
        .agg(F.min(when(col("day") >= col("install_date"), col("day"))).alias("bought"))
        .withColumn("age_days", datediff(observation_end, "install_date"))
        .groupBy("campaign_id", "age_days")
        .agg(count("*").alias("leavers"), count("bought").alias("buyers"))
    )
    channel_window = Window.partitionBy("channel")
    survival_probability = product(1 - safe_divide("buyers", "prospects")).over(
        channel_window.orderBy("age_days")
    )
    return (
        with_channel(by_campaign, campaigns, "campaign_id", "channel")
        .groupBy("channel", "age_days")
        .agg(*[F.sum(name).alias(name) for name in ("leavers", "buyers")])
        .withColumn(
            "prospects", F.sum("leavers").over(channel_window.orderBy(desc("age_days")))
        )
        .where("buyers > 0")
        .select("channel", "age_days", "prospects", "buyers")
        .withColumn("converted_share", 1 - survival_probability)
    )
