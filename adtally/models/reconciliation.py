"""Reconciliation of modelled spend against the totals reported by the ad platforms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.money import subtract_money, money_or_zero, safe_divide, total

PLATFORM_DAY_KEY = ["spend_date", "platform"]


def platform_day_totals(spend: DataFrame, output_col: str) -> DataFrame:
    """Sum ``spend_usd`` per day and platform into ``output_col``."""
    return spend.groupBy(*PLATFORM_DAY_KEY).agg(total("spend_usd").alias(output_col))


def spend_reconciliation(spend: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare modelled and reported spend per platform-day, treating a missing side as 0.

    ``diff_pct`` is the absolute difference as a fraction of the platform's total.
    """
    modelled = platform_day_totals(spend, "spend_ours")
    reported = platform_day_totals(totals, "spend_truth")
    compared = modelled.join(reported, PLATFORM_DAY_KEY, "full").select(
        *PLATFORM_DAY_KEY,
        money_or_zero("spend_ours").alias("spend_ours"),
        money_or_zero("spend_truth").alias("spend_truth"),
        subtract_money("spend_ours", "spend_truth").alias("diff"),
    )
    return compared.withColumn("diff_pct", safe_divide(F.abs("diff"), "spend_truth"))
