"""Data quality checks, profiles and monitors over a directory of Parquet input tables.

Each function returns its results as a DataFrame. To fail a run, pass the result to
``require_empty``, ``require_passed`` or ``require_fresh``, or use the corresponding command.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from adtally.models.graph import PLATFORM_SPEND_MODELS, REPORT, Models
from adtally.models.spend import account_spend
from adtally.quality import freshness, gates, integrity, monitors, profiles
from adtally.quality.data_tests import DATA_TESTS, run_data_tests
from adtally.quality.feed_contracts import find_contract_violations
from adtally.quality.gates import TOLERANCE
from adtally.quality.model_contracts import count_model_violations
from adtally.settings import DEFAULTS
from adtally.sources.feeds import ACCOUNT_MAP
from adtally.sources.lines import read_line_table
from adtally.sources.tables import Sources
from adtally.storage.scratch import Scratch


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 3, 16, 4, 30, tzinfo=UTC),
) -> DataFrame:
    """Check the age of each feed's latest row to detect stale feeds before a build."""
    return freshness.source_freshness(Sources.from_parquet(spark, data_dir), as_of)


def freshness_sla_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 10, 21),
    last_day: date = date(2026, 3, 16),
) -> DataFrame:
    """Replay the freshness check for each day to show each feed's SLA compliance."""
    sources = Sources.from_parquet(spark, data_dir)
    return freshness.compute_freshness_history(
        sources, first_day, last_day, DEFAULTS.zone
    )


def data_test_suite(
    spark: SparkSession, data_dir: str, names: Collection[str] = DATA_TESTS
) -> DataFrame:
    """Run the named data tests (all by default) and return one result per test."""
    return run_data_tests(
        Models.from_parquet(spark, data_dir).share("spend_daily"), names
    )


def feed_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the column names, types, keys and values of landed files against their contracts."""
    return find_contract_violations(
        read_line_table(spark, data_dir), Scratch(spark, "feed-check")
    )


def model_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's violations of its schema, not-null and value rules."""
    return count_model_violations(Models.from_parquet(spark, data_dir).sharing_all())


def reconciliation_gate(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return platform-days where modelled and reported spend differ by more than the tolerance."""
    return gates.breaches(
        Models.from_parquet(spark, data_dir)["spend_reconciliation"], tolerance
    )


def reconciliation_gate_strict(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return gate breaches plus any spend for which the platform reports no total."""
    reconciliation = Models.from_parquet(spark, data_dir)["spend_reconciliation"]
    return gates.strict_breaches(reconciliation, tolerance)


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spend reconciliation by platform."""
    return gates.summarize_by_platform(
        Models.from_parquet(spark, data_dir)["spend_reconciliation"]
    )


def reconciliation_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend after each cleaning step to explain why raw spend and totals differ."""
    return gates.build_spend_bridge(Models.from_parquet(spark, data_dir))


def reconciliation_sla_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each platform-day reconciled on time, only after late data, or not at all."""
    return gates.compute_reconciliation_history(Models.from_parquet(spark, data_dir))


def reconciliation_by_account(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return account-days that differ from the platform's total, with a reason and gate breach flag."""
    models = Models.from_parquet(spark, data_dir)
    spend = account_spend(*models.pick(*PLATFORM_SPEND_MODELS))
    return gates.find_account_breaches(
        spend, *models.pick(ACCOUNT_MAP, "platform_totals_clean"), tolerance
    )


def spend_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to backfill, where a platform reports spend but its feed has no rows."""
    models = Models.from_parquet(spark, data_dir)
    return gates.find_feed_gaps(*models.pick("spend_daily", "platform_totals_clean"))


def orphan_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events and transactions whose user has no install."""
    models = Models.from_parquet(spark, data_dir)
    return integrity.orphan_conversions(
        *models.pick("events_clean", "billing_clean", "first_touch")
    )


def unmapped_spend_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad accounts that have spend but no channel in the account map."""
    models = Models.from_parquet(spark, data_dir)
    spend = account_spend(*models.pick(*PLATFORM_SPEND_MODELS))
    return integrity.find_unmapped_accounts(spend, models[ACCOUNT_MAP])


def missing_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TikTok spend that the report zeroes due to a missing FX rate, with a USD estimate."""
    models = Models.from_parquet(spark, data_dir)
    daily_spend, rates = models.pick("tiktok_spend_daily", "forex_rates_clean")
    return integrity.find_spend_missing_rates(daily_spend, rates, DEFAULTS.currency)


def spend_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign-days whose installs and revenue are duplicated in the report."""
    return integrity.find_duplicate_campaign_days(
        Models.from_parquet(spark, data_dir)["spend_daily"]
    )


def report_totals_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the report's totals equal those of its inputs."""
    models = Models.from_parquet(spark, data_dir)
    spend, funnel, revenue, _ = models.report_inputs
    return integrity.compare_totals(models[REPORT], spend, funnel, revenue)


def report_data_diff(
    spark: SparkSession, data_dir: str, loaded_through: date = date(2026, 2, 20)
) -> DataFrame:
    """Diff the current report against one built from the loads up to ``loaded_through``."""
    current_models = Models.from_parquet(spark, data_dir)
    previous_models = Models(current_models.sources.loaded_through(loaded_through))
    return integrity.diff_reports(previous_models[REPORT], current_models[REPORT])


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicates and restatements in each raw feed."""
    return profiles.duplicate_profile(Sources.from_parquet(spark, data_dir))


def campaign_id_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile dirty campaign ids in the raw events, with match counts before and after cleaning."""
    return profiles.campaign_id_profile(Sources.from_parquet(spark, data_dir))


def campaign_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of renamed campaigns."""
    models = Models.from_parquet(spark, data_dir).share("spend_daily")
    return profiles.campaign_renames(
        *models.pick("spend_daily", "campaign_channel_map")
    )


def spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change from first to final spend for each restated Meta or Google campaign-day."""
    return profiles.spend_restatements(
        Sources.from_parquet(spark, data_dir).without_lineage()
    )


def late_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag of new and restated records to help choose the refresh lookback."""
    return profiles.profile_lateness(
        Sources.from_parquet(spark, data_dir), DEFAULTS.zone
    )


def load_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded per feed and day, flagging drops and surges."""
    return monitors.monitor_load_volumes(Sources.from_parquet(spark, data_dir))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a channel's spend, installs or net revenue deviates from its baseline."""
    return monitors.metric_anomalies(Models.from_parquet(spark, data_dir)[REPORT])
