"""Billing analyses: refund and purchase matching, subscriptions and last-touch attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from adtally.functions.clock import MICROS_PER_HOUR, seconds_between
from adtally.functions.money import safe_divide, total
from adtally.models.spend import with_channel
from adtally.models.touches import get_user_cohorts
from adtally.operators.asof import asof_join, nearest_join
from adtally.operators.chains import find_roots
from adtally.operators.dedup import keep_first
from adtally.operators.joins import lookup_join
from adtally.operators.stacking import with_shuffle_reuse
from adtally.sources.feeds import CHARGE, INSTALL, PURCHASE, REFUND
from adtally.storage.scratch import materialize

# Refund validation rules in priority order; the first matching condition sets the status.
REFUND_VIOLATION_CONDITIONS = {
    "no_charge": "charge IS NULL",
    "other_user": "NOT user_id <=> charge.user_id",
    "bad_amount": "refund_usd IS NULL OR refund_usd <= 0",
    "before_charge": "created_at_utc < charge.created_at_utc",
    "over_refunded": "refunded_in_all > charge.amount_usd",
}


def match_refunds(billing: DataFrame) -> DataFrame:
    """Join each refund to its original charge and assign a validation status."""
    billing = with_shuffle_reuse(billing)
    join_key = "original_transaction_id"
    refunds = billing.where(col("type") == REFUND).withColumn(
        "refund_usd", -col("amount_usd")
    )
    refund_totals = refunds.groupBy(join_key).agg(
        F.sum("refund_usd").alias("refunded_in_all")
    )
    charges = billing.where(col("type") == CHARGE).select(
        col("transaction_id").alias(join_key),
        struct("user_id", "amount_usd", "created_at_utc", "created_at_local").alias(
            "charge"
        ),
    )
    matched = lookup_join(
        refunds,
        charges.join(refund_totals, join_key),
        join_key,
        "left",
        spread_by=["transaction_id"],
    )
    violations = [
        when(expr(condition), status)
        for status, condition in REFUND_VIOLATION_CONDITIONS.items()
    ]
    return matched.select(
        "transaction_id",
        join_key,
        "refund_usd",
        col("charge.amount_usd").alias("charge_usd"),
        datediff("created_at_local", "charge.created_at_local").alias("days_to_refund"),
        coalesce(*violations, lit("ok")).alias("status"),
    )


def match_purchases(
    events: DataFrame, billing: DataFrame, tolerance: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Match each purchase event to the user's nearest charge within ``tolerance``.

    CAC is based on purchase events, while ROAS is based on charges.
    """
    purchases = events.where(col("event_type") == PURCHASE).select(
        "event_id", "user_id", "event_at_utc"
    )
    matched = nearest_join(
        purchases,
        billing.where(col("type") == CHARGE),
        "user_id",
        left_time=unix_micros("event_at_utc"),
        right_time=unix_micros("created_at_utc"),
        values=["transaction_id", "amount_usd", "created_at_utc"],
        tolerance=tolerance // timedelta(microseconds=1),
        name="charge",
    )
    return matched.select(
        *purchases.columns,
        "charge.transaction_id",
        "charge.amount_usd",
        seconds_between("event_at_utc", "charge.created_at_utc").alias("gap_seconds"),
    )


def build_subscription_chains(billing: DataFrame) -> DataFrame:
    """Resolve each transaction to its subscription's first charge by following parent links."""
    edges = billing.where("transaction_id IS NOT NULL")
    status = when(isnull("root"), "cycle").otherwise(
        when(col("dangling"), "broken").otherwise("complete")
    )
    return find_roots(edges, "transaction_id", "original_transaction_id").select(
        "transaction_id",
        col("root").alias("root_transaction_id"),
        "depth",
        status.alias("status"),
    )


def subscription_retention(
    billing: DataFrame,
    first_touches: DataFrame,
    campaigns: DataFrame,
    period_days: int = 31,
) -> DataFrame:
    """Compute the share of each channel's subscriptions that reach their nth charge, for n >= 2.

    A subscription is eligible for its nth charge once n - 1 periods have elapsed as of the latest
    billing date. Subscriptions are pre-aggregated by start date and charge count before being
    exploded by charge number.
    """
    if period_days < 1:
        raise ValueError("a period lasts at least a day")
    billing = materialize(
        billing.selectExpr(
            "transaction_id",
            "original_transaction_id",
            "user_id",
            "type",
            "to_date(created_at_local) AS day",
        )
    )
    is_root = col("depth") == 0
    subscriptions = (
        build_subscription_chains(billing)
        .where("status = 'complete'")
        .join(billing.where(col("type") == CHARGE), "transaction_id")
        .groupBy("root_transaction_id")
        .agg(
            *[
                F.max(when(is_root, col(name))).alias(name)
                for name in ("user_id", "day")
            ],
            count("*").alias("charges"),
        )
    )
    subscription_count = F.sum("count").alias("count")
    by_user = subscriptions.dropna().groupBy("user_id", "day", "charges").count()
    by_campaign = by_user.join(get_user_cohorts(first_touches), "user_id")
    by_campaign = by_campaign.groupBy("campaign_id", "day", "charges").agg(
        subscription_count
    )
    expected_charges = expr(f"int(datediff(as_of, day) DIV {period_days:d}) + 1")
    return (
        with_channel(by_campaign, campaigns, "campaign_id", "channel")
        .withColumn("as_of", billing.agg(F.max("day")).scalar())
        .withColumn(
            "charge_number",
            explode(when(expected_charges >= 2, sequence(lit(2), expected_charges))),
        )
        .groupBy("channel", "charge_number", "as_of")
        .agg(
            F.sum("count").alias("subscriptions"),
            expr("sum(if(charges >= charge_number, count, 0)) AS retained"),
        )
        .withColumn("retention", safe_divide("retained", "subscriptions"))
    )


def compare_last_touch(
    events: DataFrame,
    billing: DataFrame,
    first_touches: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Aggregate revenue by first-touch channel and last-touch channel as of each transaction."""

    def aggregate_revenue(df: DataFrame, *group_keys: str) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("transactions").alias("transactions"),
            total("net_revenue").alias("net_revenue"),
        )

    payments = billing.where("user_id IS NOT NULL").selectExpr(
        "user_id", "created_at_utc", "1 AS transactions", "amount_usd AS net_revenue"
    )
    installs = keep_first(
        events.where(col("event_type") == INSTALL),
        ["user_id", "event_at_utc"],
        ["event_id"],
    )
    payments_with_touch = asof_join(
        aggregate_revenue(payments, "user_id", "created_at_utc"),
        installs.select("user_id", "event_at_utc", "campaign_id"),
        "user_id",
        left_time=unix_micros("created_at_utc"),
        right_time=unix_micros("event_at_utc"),
        name="touch",
        slice_width=MICROS_PER_HOUR,
    ).selectExpr(
        "*", "touch IS NOT NULL AS was_touched", "touch.campaign_id AS touch_campaign"
    )
    attributed = (
        aggregate_revenue(
            payments_with_touch, "user_id", "was_touched", "touch_campaign"
        )
        .join(get_user_cohorts(first_touches), "user_id")
        .withColumn(
            "last_campaign", expr("if(was_touched, touch_campaign, campaign_id)")
        )
    )
    by_campaign_pair = aggregate_revenue(attributed, "campaign_id", "last_campaign")
    with_first_channel = with_channel(
        by_campaign_pair, campaigns, "campaign_id", "first_channel"
    )
    with_both_channels = with_channel(
        with_first_channel, campaigns, "last_campaign", "last_channel"
    )
    return aggregate_revenue(with_both_channels, "first_channel", "last_channel")
