"""SCD Type 2 history of account and campaign labels for point-in-time reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, unix_date, when

from adtally.functions.money import total
from adtally.models.spend import LABEL_COLUMNS
from adtally.operators.asof import asof_join
from adtally.operators.history import (
    build_scd2_from_observations,
    build_scd2_from_snapshots,
)

ACCOUNT_LABELS = ("channel", "platform")


def account_map_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD2 history of each account's channel and platform."""
    history = build_scd2_from_snapshots(
        snapshots, "account_id", "snapshot_date", ACCOUNT_LABELS
    )
    return history.withColumn("is_current", isnull("valid_to"))


def campaign_label_history(spend: DataFrame) -> DataFrame:
    """Build the SCD2 history of each campaign's channel, platform and name from its spend rows."""
    return build_scd2_from_observations(
        spend, "campaign_id", "spend_date", LABEL_COLUMNS
    )


def spend_by_historical_channel(
    account_spend: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate daily spend by each account's channel and platform as of the spend date."""
    daily_spend = account_spend.groupBy("account_id", "spend_date").agg(
        count("*").alias("spend_rows"), F.sum("spend_usd").alias("spend_usd")
    )
    labelled = asof_join(
        daily_spend,
        history,
        "account_id",
        left_time=unix_date("spend_date"),
        right_time=unix_date("valid_from"),
        name="version",
    )
    is_effective = expr("version.valid_to IS NULL OR spend_date < version.valid_to")
    labels = [
        when(is_effective, col(f"version.{name}")).alias(name)
        for name in ACCOUNT_LABELS
    ]
    return labelled.groupBy("spend_date", *labels).agg(
        F.sum("spend_rows").alias("spend_rows"), total("spend_usd").alias("spend_usd")
    )


def with_historical_labels(report: DataFrame, history: DataFrame) -> DataFrame:
    """Apply campaign labels as of each report date. Version 1 also covers all earlier dates."""
    effective_from = expr("if(version = 1, DATE '0001-01-01', valid_from)")
    labelled = asof_join(
        report,
        history,
        "campaign_id",
        left_time=unix_date("date"),
        right_time=unix_date(effective_from),
        name="of_the_day",
    )
    labels = {
        name: expr(f"if(of_the_day IS NULL, {name}, of_the_day.{name})")
        for name in LABEL_COLUMNS
    }
    return labelled.withColumns(labels).drop("of_the_day")
