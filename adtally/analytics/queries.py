"""Entry points that run each analysis on a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import (
    billing,
    bridges,
    cohorts,
    grains,
    labels,
    response,
    shared_credit,
    sketches,
)
from adtally.models.attribution import installs_daily
from adtally.models.graph import PLATFORM_SPEND_MODELS, REPORT, Models
from adtally.models.spend import account_spend
from adtally.sources.feeds import EVENTS
from adtally.sources.tables import read_table


def user_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's acquisition source and day-0, day-7, day-30 and total net revenue."""
    models = Models.from_parquet(spark, data_dir)
    return cohorts.compute_lifetime_values(*models.pick("first_touch", "billing_clean"))


def cohort_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-0, day-7 and day-30 return on ad spend per campaign, for mature cohorts only."""
    models = Models.from_parquet(spark, data_dir)
    return cohorts.cohort_roas(
        *models.pick("first_touch", "billing_clean", "spend_daily")
    )


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payback period in days for each campaign's weekly cohort."""
    models = Models.from_parquet(spark, data_dir)
    return cohorts.cohort_payback(
        *models.pick("first_touch", "billing_clean", "spend_daily")
    )


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the install, trial and purchase funnel by install week, channel and device."""
    models = Models.from_parquet(spark, data_dir)
    return cohorts.cohort_funnel(
        *models.pick("events_clean", "first_touch", "campaign_channel_map")
    )


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative conversion by channel and days since install, including recent users."""
    models = Models.from_parquet(spark, data_dir)
    inputs = models.pick("events_clean", "first_touch", "campaign_channel_map")
    return cohorts.time_to_purchase(*inputs)


def attribution_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each channel's revenue within 1, 7, 30 and 90 days of install."""
    models = Models.from_parquet(spark, data_dir)
    inputs = models.pick("first_touch", "billing_clean", "campaign_channel_map")
    return cohorts.compare_attribution_windows(*inputs)


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by day, week, month and overall, per campaign, channel and platform."""
    return grains.compute_metric_rollup(Models.from_parquet(spark, data_dir)[REPORT])


def rolling_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's rolling 7-day and 28-day CAC and ROAS."""
    return grains.compute_rolling_metrics(Models.from_parquet(spark, data_dir)[REPORT])


def campaign_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five campaigns per month and channel."""
    return grains.build_leaderboard(Models.from_parquet(spark, data_dir)[REPORT])


def tiktok_hourly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly spend, funnel counts, revenue, CAC and ROAS for each TikTok campaign."""
    models = Models.from_parquet(spark, data_dir)
    inputs = models.pick(
        "tiktok_spend_clean",
        "forex_rates_clean",
        "events_clean",
        "billing_clean",
        "first_touch",
    )
    return grains.tiktok_hourly_performance(*inputs, models.settings)


def spend_by_historical_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily spend by each account's channel as of the spend date."""
    models = Models.from_parquet(spark, data_dir)
    history = labels.account_map_history(models["account_map_snapshots"])
    return labels.spend_by_historical_channel(
        account_spend(*models.pick(*PLATFORM_SPEND_MODELS)), history
    )


def report_historical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report with each campaign's channel and name as of the report date."""
    models = Models.from_parquet(spark, data_dir)
    history = labels.campaign_label_history(models.report_inputs.spend)
    return labels.with_historical_labels(models[REPORT], history)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original charge and flag inconsistencies."""
    return billing.match_refunds(Models.from_parquet(spark, data_dir)["billing_clean"])


def purchase_charge_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase event to the user's nearest charge within one hour."""
    models = Models.from_parquet(spark, data_dir)
    return billing.match_purchases(*models.pick("events_clean", "billing_clean"))


def subscription_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renewal and refund to the first charge of its subscription."""
    return billing.build_subscription_chains(
        Models.from_parquet(spark, data_dir)["billing_clean"]
    )


def subscription_retention(
    spark: SparkSession, data_dir: str, period_days: int = 31
) -> DataFrame:
    """Compute the share of each channel's subscriptions that reach their nth charge, for n >= 2."""
    models = Models.from_parquet(spark, data_dir)
    inputs = models.pick("billing_clean", "first_touch", "campaign_channel_map")
    return billing.subscription_retention(*inputs, period_days)


def last_touch_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channel revenue under first-touch and last-touch attribution."""
    models = Models.from_parquet(spark, data_dir)
    return billing.compare_last_touch(
        *models.pick(
            "events_clean", "billing_clean", "first_touch", "campaign_channel_map"
        )
    )


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel revenue with credit split equally across each user's installs to date."""
    models = Models.from_parquet(spark, data_dir)
    inputs = models.pick("events_clean", "billing_clean", "campaign_channel_map")
    return shared_credit.linear_attribution(*inputs)


def revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each channel's monthly change in charges by movement, such as new or churned."""
    models = Models.from_parquet(spark, data_dir)
    inputs = models.pick("billing_clean", "first_touch", "campaign_channel_map")
    return bridges.revenue_movements(*inputs)


def install_cost_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each channel's weekly change in cost per install into price, mix and turnover."""
    return bridges.install_cost_bridge(Models.from_parquet(spark, data_dir)[REPORT])


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a response curve of installs against daily spend for each campaign."""
    models = Models.from_parquet(spark, data_dir)
    return response.fit_response_curves(
        models["spend_daily"], installs_daily(models["first_touch"])
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event delivery lag percentiles per day and device."""
    return sketches.estimate_delivery_lag(
        Models.from_parquet(spark, data_dir)["events_clean"]
    )


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter user and campaign IDs in the raw events, such as placeholder values."""
    return sketches.find_frequent_ids(read_table(spark, data_dir, EVENTS.name))
