"""Bridge analyses that decompose period-over-period channel changes into additive components."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from adtally.functions.clock import period_start
from adtally.functions.money import subtract_money, safe_divide, total
from adtally.models.spend import with_channel
from adtally.models.touches import get_user_cohorts
from adtally.sources.feeds import CHARGE


def revenue_movements(
    billing: DataFrame, first_touches: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Aggregate ``users`` and ``change_usd`` by month, first-touch channel and ``movement``.

    A user is a payer in a month if their total charges are positive. Relative to the previous
    month, users are classified as new, reactivated, expanded, contracted, steady or churned. The
    movements sum to the change in the channel's total charges. The month of the latest transaction
    is excluded because users with a pending renewal would appear to have churned.
    """
    month = period_start(to_date("created_at_local"), "month")
    payers = (
        billing.where(col("type") == CHARGE)
        .groupBy("user_id", month.alias("month"))
        .agg(total("amount_usd").alias("paid"))
        .where("month IS NOT NULL AND paid > 0")
        .join(get_user_cohorts(first_touches), "user_id")
    )
    # Already aggregated to one row per user and month, so hot keys cannot skew this window.
    user_window = Window.partitionBy("user_id").orderBy("month")
    paid = col("paid")
    last_paid_month = lag("month").over(user_window)
    previous_amount = when(
        last_paid_month == add_months("month", -1), lag(paid).over(user_window)
    )
    movement = (
        when(last_paid_month.isNull(), "new")
        .when(previous_amount.isNull(), "reactivated")
        .when(paid > previous_amount, "expanded")
        .when(paid < previous_amount, "contracted")
        .otherwise("steady")
    )
    next_month = add_months("month", 1)
    churns_next_month = ~lead("month").over(user_window).eqNullSafe(next_month)
    movements = array(
        _movement_struct(col("month"), movement, subtract_money(paid, previous_amount)),
        when(churns_next_month, _movement_struct(next_month, lit("churned"), -paid)),
    )
    by_campaign = (
        payers.withColumn("moves", movements)
        .select("campaign_id", inline("moves"))
        .where(col("month_start") < billing.agg(F.max(month)).scalar())
        .groupBy("month_start", "campaign_id", "movement")
        .agg(count("*").alias("users"), total("change_usd").alias("change_usd"))
    )
    return (
        with_channel(by_campaign, campaigns, "campaign_id", "channel")
        .groupBy("month_start", "channel", "movement")
        .agg(F.sum("users").alias("users"), total("change_usd").alias("change_usd"))
    )


def _movement_struct(month: Column, movement: Column, change: Column) -> Column:
    fields = (
        month.alias("month_start"),
        movement.alias("movement"),
        change.alias("change_usd"),
    )
    return struct(*fields)


def install_cost_bridge(report: DataFrame) -> DataFrame:
    """Decompose each channel's week-over-week change in cost per install (CPI) into three effects.

    ``price_effect`` is the CPI change of campaigns with installs in both weeks, weighted by their
    mean share of installs. ``turnover_effect`` comes from all other campaigns' costs relative to
    the channel's previous CPI. ``mix_effect`` is the residual, caused by installs shifting between
    campaigns. A channel is included only if both weeks have installs and at least one has spend.
    """
    is_current_week = col("days_on") == 0
    is_previous_week = col("days_on") == 7
    by_campaign = (
        report.dropna(subset=["date"])
        .withColumn("days_on", explode(lit([0, 7])))
        .withColumn("week_start", date_add(period_start("date", "week"), "days_on"))
        .groupBy("week_start", "channel", "campaign_id")
        .agg(
            _sum_spend_and_installs(is_previous_week).alias("before"),
            _sum_spend_and_installs(is_current_week).alias("now"),
        )
    )
    cpi_change = _cost_per_install("now") - _cost_per_install("before")
    by_channel = by_campaign.groupBy("week_start", "channel").agg(
        *[
            _sum_spend_and_installs(lit(True), f"{week}.").alias(week)
            for week in ("before", "now")
        ],
        *[
            _sum_spend_and_installs(cpi_change.isNull(), f"{week}.").alias(
                f"only_{week}"
            )
            for week in ("before", "now")
        ],
        *[
            coalesce(F.sum(cpi_change * col(f"{week}.installs")), lit(0.0)).alias(
                f"rise_{week}"
            )
            for week in ("before", "now")
        ],
    )

    def compute_excess_cpi(week: str) -> Column:
        turnover_totals = col(f"only_{week}")
        return safe_divide(
            turnover_totals.spend_usd
            - _cost_per_install("before") * turnover_totals.installs,
            f"{week}.installs",
        )

    price_effect = (
        safe_divide("rise_before", "before.installs")
        + safe_divide("rise_now", "now.installs")
    ) / 2
    turnover_effect = compute_excess_cpi("now") - compute_excess_cpi("before")
    return (
        by_channel.where("before.installs > 0 AND now.installs > 0")
        .where("before.spend_usd != 0 OR now.spend_usd != 0")
        .select(
            "week_start",
            "channel",
            _cost_per_install("before").alias("previous_cost"),
            _cost_per_install("now").alias("cost"),
            price_effect.alias("price_effect"),
            (
                _cost_per_install("now")
                - _cost_per_install("before")
                - price_effect
                - turnover_effect
            ).alias("mix_effect"),
            turnover_effect.alias("turnover_effect"),
        )
    )


def _sum_spend_and_installs(condition: Column, prefix: str = "") -> Column:
    """Sum spend and installs over rows matching ``condition`` and return them as a struct."""
    spend = total(when(condition, col(f"{prefix}spend_usd")))
    installs = F.sum(when(condition, col(f"{prefix}installs")).otherwise(0))
    return struct(spend.alias("spend_usd"), installs.alias("installs"))


def _cost_per_install(struct_col: str) -> Column:
    return safe_divide(f"{struct_col}.spend_usd", f"{struct_col}.installs")
