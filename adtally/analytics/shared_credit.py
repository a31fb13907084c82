"""Multi-touch attribution across all of a user's installs; the report uses first-touch only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from adtally.functions.money import safe_divide
from adtally.models.metrics import sum_measures
from adtally.models.spend import with_channel
from adtally.operators.stacking import with_shuffle_reuse, union_by_name
from adtally.sources.feeds import INSTALL


def linear_attribution(
    events: DataFrame, billing: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute each channel's ``installs``, including reinstalls, and their attributed net revenue.

    Each transaction is split equally across the user's installs on or before its reporting date,
    and excluded if there are none. A running sum over each user's days gives the revenue per
    install from that day onward, which avoids a many-to-many join of installs and transactions.
    """
    user_day_keys = ["user_id", "day"]
    installs = with_shuffle_reuse(
        events.where(col("event_type") == INSTALL)
        .selectExpr("user_id", "to_date(event_at_local) AS day", "campaign_id")
        .dropna(subset=user_day_keys)
        .groupBy(*user_day_keys, "campaign_id")
        .agg(count("*").alias("installs"))
    )
    payments = billing.selectExpr(
        "user_id", "to_date(created_at_local) AS day", "amount_usd AS net_revenue"
    )
    user_window = Window.partitionBy("user_id")
    revenue_per_install = (
        union_by_name([installs, payments.dropna(subset=user_day_keys)])
        .groupBy(*user_day_keys)
        .agg(*sum_measures(["installs", "net_revenue"]))
        .withColumn(
            "each",
            safe_divide(
                "net_revenue", F.sum("installs").over(user_window.orderBy("day"))
            ),
        )
        .withColumn("worth", F.sum("each").over(user_window.orderBy(desc("day"))))
        .where("installs > 0")
        .select(*user_day_keys, "worth")
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("installs", "credited_revenue")]
    by_campaign = (
        installs.join(revenue_per_install, user_day_keys)
        .withColumn("credited_revenue", col("installs") * col("worth"))
        .groupBy("campaign_id")
        .agg(*agg_exprs)
    )
    return (
        with_channel(by_campaign, campaigns, "campaign_id", "channel")
        .groupBy("channel")
        .agg(*agg_exprs)
        .withColumn("revenue_per_install", safe_divide("credited_revenue", "installs"))
    )
