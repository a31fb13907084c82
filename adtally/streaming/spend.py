"""Live tables over the spend streams. Each micro-batch recomputes only the affected days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.money import money_or_zero
from adtally.models.graph import MART, Model
from adtally.models.reconciliation import PLATFORM_DAY_KEY
from adtally.models.spend import tiktok_hours_usd
from adtally.quality.gates import breaches
from adtally.sources.feeds import ACCOUNT_MAP, GOOGLE, META, TIKTOK, TOTALS
from adtally.streaming.live_table import LiveTable


def spend_pacing(hours: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    """Return hourly spend per TikTok campaign, with a running total for each reporting day."""
    running_window = Window.partitionBy("campaign_id", "spend_date").orderBy(
        "stat_hour_utc"
    )
    day_to_date = money_or_zero(F.sum("spend_usd").over(running_window))
    return tiktok_hours_usd(hours, rates, currency).withColumn(
        "day_to_date_usd", day_to_date
    )


def reconciliation_alerts(reconciliation: DataFrame) -> DataFrame:
    """Return the quality gate breaches that have a non-null day and platform."""
    return breaches(reconciliation).dropna(subset=PLATFORM_DAY_KEY)


class LivePacing(LiveTable):
    """Hourly cumulative spend for each TikTok campaign within the reporting day.

    A late-arriving or restated hour updates the totals of all later hours of that day.
    """

    feeds = (TIKTOK,)
    result = Model(
        spend_pacing, MART, ("tiktok_spend_clean", "forex_rates_clean"), "currency"
    )
    fixed_inputs = ("forex_rates_clean",)


class LiveAlerts(LiveTable):
    """Alerts for platform-days that fail reconciliation on the data received so far.

    Alerts are opened, updated and closed as loads arrive.
    """

    feeds = (META, GOOGLE, TIKTOK, TOTALS)
    result = Model(reconciliation_alerts, MART, ("spend_reconciliation",))
    fixed_inputs = ("forex_rates_clean", ACCOUNT_MAP)
