"""Entry points for the sixteen models, each computed from a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from adtally.models.graph import MODELS, REPORT, Models
from adtally.models.report import sort_report
from adtally.settings import DEFAULTS, Settings


def meta_spend_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened Meta spend from the latest export of each campaign-day."""
    return Models.from_parquet(spark, data_dir, lineage=True)["meta_spend_clean"]


def google_spend_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Google spend in dollars from the latest load of each campaign-day."""
    return Models.from_parquet(spark, data_dir, lineage=True)["google_spend_clean"]


def tiktok_spend_clean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return TikTok spend in the account currency from the latest load of each campaign-hour."""
    return Models.from_parquet(spark, data_dir, settings, lineage=True)[
        "tiktok_spend_clean"
    ]


def tiktok_spend_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return TikTok spend per reporting day in the account currency."""
    return Models.from_parquet(spark, data_dir, settings, lineage=True)[
        "tiktok_spend_daily"
    ]


def forex_rates_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded exchange rate for each day and currency."""
    return Models.from_parquet(spark, data_dir, lineage=True)["forex_rates_clean"]


def platform_totals_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load of each platform-reported daily total."""
    return Models.from_parquet(spark, data_dir, lineage=True)["platform_totals_clean"]


def events_clean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest delivery of each event, with a normalized campaign id and local time."""
    return Models.from_parquet(spark, data_dir, settings, lineage=True)["events_clean"]


def billing_clean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest load of each transaction, with local time."""
    return Models.from_parquet(spark, data_dir, settings, lineage=True)["billing_clean"]


def tiktok_spend_usd(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily TikTok spend converted at each day's rate, with file lineage from both feeds."""
    return Models.from_parquet(spark, data_dir, settings, lineage=True)[
        "tiktok_spend_usd"
    ]


def spend_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily spend for all platforms, enriched from the account map."""
    return Models.from_parquet(spark, data_dir, settings, lineage=True)["spend_daily"]


def campaign_channel_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each campaign's current channel, platform and name, plus a row for organic."""
    return Models.from_parquet(spark, data_dir, settings)["campaign_channel_map"]


def first_touch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the campaign of each user's earliest install."""
    return Models.from_parquet(spark, data_dir, settings, lineage=True)["first_touch"]


def events_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count installs, trials and purchases per reporting day and first-touch campaign."""
    return Models.from_parquet(spark, data_dir, settings)["events_daily"]


def revenue_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum gross revenue, refunds and net revenue per reporting day and first-touch campaign."""
    return Models.from_parquet(spark, data_dir, settings)["revenue_daily"]


def spend_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile modelled spend with platform totals and publish it as an intermediate view."""
    model = MODELS["spend_reconciliation"]
    return model.publish(Models.from_parquet(spark, data_dir, settings)[model.name])


def marketing_performance_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the sorted daily campaign report and publish it as the mart view."""
    report = Models.from_parquet(spark, data_dir, settings)[REPORT]
    return MODELS[REPORT].publish(sort_report(report))
