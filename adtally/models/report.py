"""The daily campaign report."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from adtally.functions.campaign_ids import ORGANIC_KEY
from adtally.models.attribution import (
    COUNTS,
    REVENUES,
    daily_totals,
    funnel_of,
    revenue_of,
)
from adtally.models.metrics import MEASURES, measure, ratio_columns
from adtally.models.spend import campaign_channel_map
from adtally.operators.stacking import with_shuffle_reuse


class ReportInputs(NamedTuple):
    """The report's four upstream models."""

    spend: DataFrame
    funnel: DataFrame
    revenue: DataFrame
    campaigns: DataFrame


def build_report_inputs(
    spend: DataFrame, events: DataFrame, billing: DataFrame, first_touches: DataFrame
) -> ReportInputs:
    """Build the report inputs on the fly so that a query plan scans and ranks each feed once."""
    spend = with_shuffle_reuse(spend.drop("data_source"))
    totals = with_shuffle_reuse(daily_totals(events, billing, first_touches))
    return ReportInputs(
        spend, funnel_of(totals), revenue_of(totals), campaign_channel_map(spend)
    )


def marketing_performance_daily(
    spend: DataFrame, funnel: DataFrame, revenue: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Join spend, funnel counts and revenue by date and campaign, and add CAC and ROAS.

    Inputs are not re-aggregated, so duplicate spend rows for a campaign-day fan out its counts and
    revenue; the totals check reports this. Rows with a null date and spend with a null campaign
    never match in the joins and remain separate rows.
    """
    join_keys = ["date", "campaign_id"]
    organic_key = lit(ORGANIC_KEY)
    attributed_campaign = coalesce("campaign_id", organic_key).alias("campaign_id")
    spend_df = spend.selectExpr("spend_date AS date", "campaign_id", "spend_usd")
    funnel_df = funnel.select(
        col("event_date").alias("date"), attributed_campaign, *COUNTS
    )
    revenue_df = revenue.select(
        col("transaction_date").alias("date"), attributed_campaign, *REVENUES
    )
    return (
        spend_df.join(funnel_df, join_keys, "full")
        .join(revenue_df, join_keys, "full")
        .join(campaigns, "campaign_id", "left")
        .select(
            "date",
            "channel",
            "platform",
            nullif("campaign_id", organic_key).alias("campaign_id"),
            "campaign_name",
            *[measure(name, name) for name in MEASURES],
        )
        .select("*", *ratio_columns())
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report for display. Downstream jobs skip this sort."""
    return report.orderBy("date", "channel", "campaign_id")
