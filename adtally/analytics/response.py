"""Spend response curves for identifying campaigns where more budget still drives installs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    ln,
    log1p,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from adtally.models.metrics import sum_measures
from adtally.operators.stacking import union_by_name


def fit_response_curves(
    spend: DataFrame, funnel: DataFrame, min_points: int = 14
) -> DataFrame:
    """Regress ln(1 + installs) on ln(spend) per campaign, using days with positive spend.

    The slope is the ``elasticity``: near 1, installs scale proportionally with spend; near 0, the
    campaign is saturated. The fit uses aggregate functions, so data points are never collected.
    """
    group_keys = ["campaign_id", "day"]
    facts = [
        spend.selectExpr("campaign_id", "spend_date AS day", "spend_usd"),
        funnel.selectExpr("campaign_id", "event_date AS day", "installs"),
    ]
    daily_totals = (
        union_by_name(facts)
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*sum_measures(["spend_usd", "installs"]))
    )
    x, y = ln("spend_usd"), log1p("installs")
    installs_vary = F.min("installs") < F.max("installs")
    return (
        daily_totals.where("spend_usd > 0")
        .groupBy("campaign_id")
        .agg(
            count("*").alias("points"),
            when(installs_vary, regr_slope(y, x)).otherwise(0.0).alias("elasticity"),
            when(installs_vary, regr_intercept(y, x))
            .otherwise(F.min(y))
            .alias("intercept"),
            when(installs_vary, regr_r2(y, x)).alias("r_squared"),
            (F.min("spend_usd") < F.max("spend_usd")).alias("spend_varies"),
        )
        .where(col("spend_varies") & (col("points") >= min_points))
        .drop("spend_varies")
    )
