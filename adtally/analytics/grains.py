"""Report metrics at other grains: rollups, rolling windows, rankings and hourly breakdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from adtally.functions.clock import (
    TIME_GRAINS,
    calendar_window,
    explode_periods,
    local_time,
    period_start,
    utc_hour,
)
from adtally.functions.money import subtract_money
from adtally.models.attribution import (
    conversion_activity,
    credited_totals,
    payment_activity,
)
from adtally.models.metrics import MEASURES, measure, ratio_columns, sum_measures
from adtally.models.spend import tiktok_hours_usd
from adtally.operators.stacking import with_shuffle_reuse, union_by_name
from adtally.settings import Settings

# Maps each dimension to its grouping column in the report; the grand total has none.
DIMENSIONS = {
    "campaign": "campaign_id",
    "channel": "channel",
    "platform": "platform",
    "total": None,
}


def compute_metric_rollup(
    report: DataFrame,
    time_grains: tuple[str, ...] = TIME_GRAINS,
    dimensions: tuple[str, ...] = tuple(DIMENSIONS),
) -> DataFrame:
    """Compute all metrics for each time grain and dimension combination in a single aggregation."""
    dimension_structs = [
        struct(
            lit(name).alias("dimension"),
            expr(DIMENSIONS[name] or "string(NULL)").alias("member"),
        )
        for name in dimensions
    ]
    return (
        report.select(
            explode_periods("date", time_grains),
            inline(array(*dimension_structs)),
            *MEASURES,
        )
        .groupBy("time_grain", "period_start", "dimension", "member")
        .agg(*sum_measures())
        .select("*", *ratio_columns())
    )


def compute_rolling_metrics(
    report: DataFrame, windows: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each campaign's CAC and ROAS over trailing windows of calendar days."""
    group_keys = ["campaign_id", "date"]
    measures = ["spend_usd", "purchases", "net_revenue"]
    rolling_totals = [
        struct(
            lit(days).alias("window_days"),
            *[
                measure(
                    name,
                    F.sum(name).over(
                        calendar_window(["campaign_id"], "date", 1 - days, 0)
                    ),
                )
                for name in measures
            ],
        )
        for days in windows
    ]
    return (
        report.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*sum_measures(measures))
        .withColumn("trailing", array(*rolling_totals))
        .select(*group_keys, inline("trailing"))
        .select("*", *ratio_columns())
    )


def build_leaderboard(report: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top and bottom N campaigns per month and channel, by net revenue minus spend."""
    month = period_start("date", "month").alias("month_start")
    rank_window = Window.partitionBy("month_start", "channel", "side").orderBy(
        expr("if(side = 'best', -margin_usd, margin_usd)"), "campaign_id"
    )
    return (
        report.dropna(subset=["date", "campaign_id"])
        .groupBy(month, "channel", "campaign_id")
        .agg(*sum_measures(["spend_usd", "net_revenue"]))
        .where("spend_usd > 0")
        .withColumn("margin_usd", subtract_money("net_revenue", "spend_usd"))
        .withColumn("side", explode(lit(["best", "worst"])))
        .select(
            "month_start",
            "channel",
            "side",
            row_number().over(rank_window).alias("place"),
            "campaign_id",
            "spend_usd",
            "net_revenue",
            "margin_usd",
            *ratio_columns(["roas"]),
        )
        .where(col("place") <= top_n)
    )


def tiktok_hourly_performance(
    hourly_spend: DataFrame,
    fx_rates: DataFrame,
    events: DataFrame,
    billing: DataFrame,
    first_touches: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute campaign metrics per UTC hour for TikTok, the only source with hourly spend."""
    hourly_spend = with_shuffle_reuse(hourly_spend.drop("account_id", "campaign_name"))
    hourly_spend_usd = tiktok_hours_usd(hourly_spend, fx_rates, settings.currency)
    campaigns = hourly_spend.selectExpr(
        "campaign_id AS first_touch_campaign_id"
    ).distinct()
    acquired_users = first_touches.join(
        campaigns, "first_touch_campaign_id", "left_semi"
    )
    activity = [
        conversion_activity(events, utc_hour("event_at_utc")),
        payment_activity(billing, utc_hour("created_at_utc")),
    ]
    facts = [
        hourly_spend_usd.select(
            utc_hour("stat_hour_utc").alias("period"), "campaign_id", "spend_usd"
        ),
        credited_totals(
            union_by_name(activity), acquired_users, utc_hour("first_install_at_utc")
        ),
    ]
    return (
        union_by_name(facts)
        .groupBy(col("period").alias("hour_utc"), "campaign_id")
        .agg(*sum_measures())
        .where("hour_utc IS NOT NULL")
        .select(
            "hour_utc",
            local_time("hour_utc", settings.zone).alias("hour_local"),
            "campaign_id",
            *MEASURES,
            *ratio_columns(),
        )
    )
