"""Integrity checks for rows that the report silently drops, zeroes or duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from adtally.functions.money import MONEY, subtract_money, total
from adtally.models.metrics import MEASURES, measure_delta, sum_measures
from adtally.operators.asof import asof_join
from adtally.operators.assertions import find_orphan_rows
from adtally.operators.diff import changed_columns, diff_rows, outcome
from adtally.operators.stacking import union_by_name, union_with_label
from adtally.sources.feeds import BILLING, EVENTS, INSTALL

CHECKED_TOTALS = ("spend_usd", "installs", "net_revenue")


def orphan_conversions(
    events: DataFrame, billing: DataFrame, first_touches: DataFrame
) -> DataFrame:
    """Return the events and transactions that attribution drops because their user has no install."""
    non_install_events = events.where(~col("event_type").eqNullSafe(INSTALL))
    records_by_feed = {
        EVENTS.name: non_install_events.selectExpr(
            "event_id AS record_id",
            "user_id",
            "event_type AS record_type",
            "event_at_utc AS occurred_at_utc",
        ),
        BILLING.name: billing.selectExpr(
            "transaction_id AS record_id",
            "user_id",
            "type AS record_type",
            "created_at_utc AS occurred_at_utc",
            "amount_usd",
        ),
    }
    return find_orphan_rows(
        union_with_label("feed", records_by_feed), first_touches, "user_id", "record_id"
    )


def find_unmapped_accounts(
    account_spend: DataFrame, account_map: DataFrame
) -> DataFrame:
    """Return ad accounts that have spend but no channel, with the reason and the affected spend."""
    account_totals = account_spend.groupBy("ad_feed", "account_id").agg(
        count("*").alias("spend_rows"),
        total("spend_usd").alias("spend_usd"),
        F.min("spend_date").alias("first_date"),
        F.max("spend_date").alias("last_date"),
    )
    mappings = account_map.groupBy("account_id").agg(
        bool_or(isnull("channel")).alias("blank")
    )
    reason = when(isnull("blank"), "not_in_map").when(col("blank"), "no_channel")
    return (
        account_totals.join(mappings, "account_id", "left")
        .select(
            "ad_feed", "account_id", reason.alias("reason"), *account_totals.columns[2:]
        )
        .where("reason IS NOT NULL")
    )


def find_spend_missing_rates(
    daily_spend: DataFrame, rates: DataFrame, reporting_currency: str
) -> DataFrame:
    """Return foreign-currency spend with no same-day FX rate, estimated at the latest prior rate."""
    foreign_spend = (
        daily_spend.where(~col("currency").eqNullSafe(reporting_currency))
        .groupBy("spend_date", "currency")
        .agg(
            count("*").alias("spend_rows"), total("spend_native").alias("spend_native")
        )
    )
    spend_with_rates = asof_join(
        foreign_spend,
        rates.where("usd_rate IS NOT NULL").select("currency", "rate_date", "usd_rate"),
        "currency",
        left_time=unix_date("spend_date"),
        right_time=unix_date("rate_date"),
        name="quote",
    )
    return spend_with_rates.where(
        "quote IS NULL OR quote.rate_date < spend_date"
    ).select(
        *foreign_spend.columns,
        col("quote.rate_date").alias("last_rate_date"),
        col("quote.usd_rate").alias("last_rate"),
        expr("spend_native * quote.usd_rate").cast(MONEY).alias("estimated_usd"),
    )


def find_duplicate_campaign_days(spend: DataFrame) -> DataFrame:
    """Return duplicate campaign-days, caused by an id on two platforms or an account mapped twice."""
    campaign_day_key = ["spend_date", "campaign_id"]
    campaign_days = (
        spend.dropna(subset=campaign_day_key)
        .groupBy(*campaign_day_key)
        .agg(
            count("*").alias("spend_rows"),
            count_distinct("platform").alias("platforms"),
            count_distinct("channel").alias("channels"),
            total("spend_usd").alias("spend_usd"),
        )
    )
    return campaign_days.where("spend_rows > 1")


def compare_totals(
    report: DataFrame, spend: DataFrame, funnel: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Compare the report's spend, installs and net revenue totals with those of its inputs."""
    report_measures = report.select(
        *[col(name).alias(f"report_{name}") for name in CHECKED_TOTALS]
    )
    inputs = [
        spend.select("spend_usd"),
        funnel.select("installs"),
        revenue.select("net_revenue"),
    ]
    total_pairs = [
        struct(
            lit(name).alias("measure"),
            total(f"report_{name}").alias("report_total"),
            total(name).alias("input_total"),
        )
        for name in CHECKED_TOTALS
    ]
    return (
        union_by_name([report_measures, *inputs])
        .agg(array(*total_pairs).alias("pairs"))
        .select(inline("pairs"))
        .withColumn("difference", subtract_money("report_total", "input_total"))
        .withColumn("status", expr("if(difference = 0, 'pass', 'fail')"))
    )


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the differences between two versions of the report by date, channel and campaign."""
    key = ["date", "channel", "campaign_id"]

    def aggregate_by_key(report: DataFrame) -> DataFrame:
        return report.groupBy(*key).agg(
            F.max("campaign_name").alias("campaign_name"), *sum_measures()
        )

    return diff_rows(aggregate_by_key(before), aggregate_by_key(after), key).select(
        *key,
        outcome(added="added", removed="removed", changed="changed").alias("outcome"),
        changed_columns(["campaign_name", *MEASURES]).alias("changed_columns"),
        measure_delta("spend_usd", "before", "after").alias("spend_delta"),
        measure_delta("installs", "before", "after").alias("installs_delta"),
        measure_delta("net_revenue", "before", "after").alias("net_revenue_delta"),
    )
