"""The prep layer: deduplicates each feed by business key and standardizes column names.

Every model keeps its ranking columns, in the feed's column order, so that a materialized model can
be compared with later loads without re-reading the raw history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from adtally.functions.campaign_ids import clean_campaign_id
from adtally.functions.clock import local_time
from adtally.functions.money import MONEY, from_micros
from adtally.operators.dedup import Precedence
from adtally.sources.feeds import LOAD_COLUMNS

_LATEST_LOAD = ("load_epoch",)

META_PRECEDENCE = Precedence(
    ("spend_date", "campaign_id"), ("exported_at", "load_epoch")
)
GOOGLE_PRECEDENCE = Precedence(("spend_date", "campaign_id"), _LATEST_LOAD)
TIKTOK_PRECEDENCE = Precedence(("stat_hour_utc", "campaign_id"), _LATEST_LOAD)
RATE_PRECEDENCE = Precedence(("rate_date", "currency"), _LATEST_LOAD)
TOTALS_PRECEDENCE = Precedence(("spend_date", "platform", "account_id"), _LATEST_LOAD)
EVENT_PRECEDENCE = Precedence(("event_id",), ("received_at_utc", "load_epoch"))
BILLING_PRECEDENCE = Precedence(("transaction_id",), _LATEST_LOAD)


def meta_versions(raw: DataFrame) -> DataFrame:
    """Flatten raw Meta rows, without deduplicating."""
    return raw.selectExpr(
        "date AS spend_date",
        "account_id",
        "campaign.id AS campaign_id",
        "campaign.name AS campaign_name",
        "metrics.spend_usd AS spend_usd",
        "export_ts AS exported_at",
        *LOAD_COLUMNS,
    )


def meta_spend_clean(raw: DataFrame) -> DataFrame:
    """Keep the latest export of each Meta campaign-day, regardless of load order."""
    return META_PRECEDENCE.winners(meta_versions(raw))


def google_versions(raw: DataFrame) -> DataFrame:
    """Standardize raw Google rows and convert micros to dollars, without deduplicating."""
    return raw.select(
        col("date").alias("spend_date"),
        col("customer_id").alias("account_id"),
        "campaign_id",
        "campaign_name",
        from_micros("cost_micros").alias("spend_usd"),
        *LOAD_COLUMNS,
    )


def google_spend_clean(raw: DataFrame) -> DataFrame:
    """Keep the latest load of each Google campaign-day."""
    return GOOGLE_PRECEDENCE.winners(google_versions(raw))


def tiktok_spend_clean(raw: DataFrame, zone: str) -> DataFrame:
    """Keep the latest load of each TikTok campaign-hour, in the account's currency.

    Hours are keyed in UTC, since a local hour repeats when daylight saving time ends.
    """
    return tiktok_versions(TIKTOK_PRECEDENCE.winners(raw), zone)


def tiktok_versions(raw: DataFrame, zone: str) -> DataFrame:
    """Add the local hour to raw TikTok rows, without deduplicating."""
    return raw.select(
        "stat_hour_utc",
        local_time("stat_hour_utc", zone).alias("stat_hour_local"),
        "account_id",
        "campaign_id",
        "campaign_name",
        "currency",
        col("spend").alias("spend_native"),
        *LOAD_COLUMNS,
    )


def tiktok_spend_daily(hours: DataFrame) -> DataFrame:
    """Sum clean hourly TikTok spend per reporting day, account, campaign and currency."""
    spend_date = to_date("stat_hour_local").alias("spend_date")
    daily_spend = hours.groupBy(
        spend_date, "account_id", "campaign_id", "currency"
    ).agg(
        F.max("campaign_name").alias("campaign_name"),
        F.sum("spend_native").cast(MONEY).alias("spend_native"),
        F.max("data_source").alias("data_source"),
    )
    return daily_spend.select(
        "spend_date",
        "account_id",
        "campaign_id",
        "campaign_name",
        "currency",
        "spend_native",
        "data_source",
    )


def forex_rates_clean(raw: DataFrame) -> DataFrame:
    """Keep the latest load of each day's rate per currency. Missing days are not filled."""
    return RATE_PRECEDENCE.winners(raw.withColumnRenamed("date", "rate_date"))


def platform_total_versions(raw: DataFrame) -> DataFrame:
    """Rename ``date`` to ``spend_date`` in the raw daily totals, without deduplicating."""
    return raw.withColumnRenamed("date", "spend_date")


def platform_totals_clean(raw: DataFrame) -> DataFrame:
    """Keep the latest load of each daily total that a platform reports for an ad account."""
    return TOTALS_PRECEDENCE.winners(platform_total_versions(raw))


def events_clean(raw: DataFrame, zone: str) -> DataFrame:
    """Keep the latest delivery of each event, with its local time and a clean campaign id.

    A redelivery may change an event's type, user or time, so filters on those must come after this.
    """
    return event_versions(EVENT_PRECEDENCE.winners(raw), zone)


def event_versions(raw: DataFrame, zone: str) -> DataFrame:
    """Add the local time and a clean campaign id to raw events, without deduplicating."""
    return raw.select(
        "event_id",
        "user_id",
        "event_type",
        "platform",
        col("event_time_utc").alias("event_at_utc"),
        local_time("event_time_utc", zone).alias("event_at_local"),
        "received_at_utc",
        col("campaign_id").alias("raw_campaign_id"),
        clean_campaign_id("campaign_id").alias("campaign_id"),
        "country",
        *LOAD_COLUMNS,
    )


def billing_clean(raw: DataFrame, zone: str) -> DataFrame:
    """Keep the latest load of each transaction, with its local time."""
    return billing_versions(BILLING_PRECEDENCE.winners(raw), zone)


def billing_versions(raw: DataFrame, zone: str) -> DataFrame:
    """Add the local time to raw transactions, without deduplicating."""
    return raw.select(
        "transaction_id",
        "user_id",
        "type",
        "amount_usd",
        "created_at_utc",
        local_time("created_at_utc", zone).alias("created_at_local"),
        "original_transaction_id",
        *LOAD_COLUMNS,
    )
