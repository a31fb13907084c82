"""Spend across all platforms, converted to one currency and labelled by channel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, to_date

from adtally.functions.campaign_ids import ORGANIC_CHANNEL, ORGANIC_KEY
from adtally.functions.money import converted
from adtally.operators.dedup import Precedence
from adtally.operators.joins import lookup_join
from adtally.operators.stacking import union_by_name, union_with_label

LABEL_COLUMNS = ("channel", "platform", "campaign_name")
_ACCOUNT_SPEND = (
    "spend_date",
    "account_id",
    "campaign_id",
    "campaign_name",
    "spend_usd",
    "data_source",
)


def convert_spend(spend: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    """Add ``spend_usd`` by converting ``spend_native`` at the rate for its exact ``spend_date``.

    The rate's source file, if any, is appended to ``data_source``.
    """
    daily_rates = rates.selectExpr(
        "rate_date AS spend_date", "currency", "usd_rate", "data_source AS rate_source"
    )
    converted_spend = spend.join(
        daily_rates, ["spend_date", "currency"], "left"
    ).withColumns(
        {
            "spend_usd": converted("spend_native", "currency", "usd_rate", currency),
            "data_source": concat_ws("|", "data_source", "rate_source"),
        }
    )
    return converted_spend.drop("usd_rate", "rate_source")


def tiktok_spend_usd(days: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    """Convert daily TikTok spend to the reporting currency. A missing rate yields null spend."""
    return convert_spend(days, rates, currency).select(*_ACCOUNT_SPEND)


def tiktok_hours_usd(
    hourly_spend: DataFrame, rates: DataFrame, currency: str
) -> DataFrame:
    """Convert hourly TikTok spend at its local date's rate, dropping null hours and campaigns."""
    valid_spend = hourly_spend.dropna(subset=["stat_hour_utc", "campaign_id"])
    dated_spend = valid_spend.withColumn("spend_date", to_date("stat_hour_local"))
    return convert_spend(dated_spend, rates, currency).select(
        "campaign_id", "stat_hour_utc", "spend_date", "spend_usd"
    )


def account_spend(meta: DataFrame, google: DataFrame, tiktok: DataFrame) -> DataFrame:
    """Union daily spend from all three platforms, tagging each row with its ``ad_feed``."""
    feeds = {"meta": meta, "google": google, "tiktok": tiktok}
    return union_with_label(
        "ad_feed", {name: df.select(*_ACCOUNT_SPEND) for name, df in feeds.items()}
    )


def spend_daily(
    meta: DataFrame, google: DataFrame, tiktok: DataFrame, account_map: DataFrame
) -> DataFrame:
    """Enrich every spend row with its account's channel and platform.

    Unmapped spend is kept with null labels, and a duplicate account in the map duplicates its
    spend. The data tests report both cases.
    """
    spend = union_by_name(
        feed.selectExpr(*_ACCOUNT_SPEND) for feed in (meta, google, tiktok)
    )
    salt_cols = ["spend_date", "campaign_id"]
    enriched = lookup_join(
        spend, account_map, "account_id", "left", spread_by=salt_cols, share_facts=True
    )
    return enriched.select(
        "spend_date",
        "channel",
        "platform",
        "campaign_id",
        "campaign_name",
        "spend_usd",
        "data_source",
    )


def campaign_channel_map(spend: DataFrame) -> DataFrame:
    """Return each campaign's labels from its latest spend date, plus a row for organic activity."""
    paid = spend.where(col("campaign_id") != ORGANIC_KEY)
    precedence = Precedence(key=("campaign_id",), recency=("spend_date",))
    campaigns = precedence.winners(
        paid.select("campaign_id", "spend_date", *LABEL_COLUMNS)
    )
    organic = spend.sparkSession.range(0, 1, numPartitions=1).select(
        lit(ORGANIC_KEY).alias("campaign_id"), lit(ORGANIC_CHANNEL).alias("channel")
    )
    return union_by_name([campaigns.drop("spend_date"), organic])


def with_channel(
    df: DataFrame, campaigns: DataFrame, campaign_col: str, output_col: str
) -> DataFrame:
    """Add the channel as ``output_col``: organic for a null campaign, null for an unknown one.

    Aggregate by campaign first to avoid skew, since organic accounts for a large share of users.
    """
    channels = campaigns.select(
        col("campaign_id").alias("_key"), col("channel").alias(output_col)
    )
    keyed = df.withColumn("_key", coalesce(campaign_col, lit(ORGANIC_KEY)))
    return keyed.join(channels, "_key", "left").drop("_key")
