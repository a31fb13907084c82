"""First-touch attribution: a user's activity is attributed to the campaign of their first install.

Activity is pre-aggregated before the first-touch join, so even a heavily skewed user id contributes
at most one row per period and type. For materialized activity, only hot keys go through that
shuffle; the remaining rows are joined directly. Materialized first touches are partitioned by day,
so their installs reduce to a few counts map-side when they bypass the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from adtally.functions.money import MONEY
from adtally.operators.dedup import row_number_by_key
from adtally.operators.joins import build_hot_key_filter, fits_broadcast
from adtally.operators.stacking import union_by_name
from adtally.sources.feeds import CHARGE, INSTALL, PURCHASE, REFUND, TRIAL

COUNTS = ("installs", "trials", "purchases")
REVENUES = ("gross_revenue", "refund_amount", "net_revenue")
_OTHER_PAYMENT = "other"
_IS_PAYMENT = f"type IN ('{CHARGE}', '{REFUND}', '{_OTHER_PAYMENT}')"

# Each row's contribution to each measure. A row holds a count of ``records`` of one ``type`` and
# their summed ``amount_usd``; refunds arrive as negative amounts.
MEASURE_EXPRESSIONS = {
    "installs": f"if(type = '{INSTALL}', records, 0)",
    "trials": f"if(type = '{TRIAL}', records, 0)",
    "purchases": f"if(type = '{PURCHASE}', records, 0)",
    "transactions": f"if({_IS_PAYMENT}, records, 0)",
    "gross_revenue": f"CASE WHEN type = '{CHARGE}' THEN amount_usd WHEN {_IS_PAYMENT} THEN 0 END",
    "refund_amount": f"CASE WHEN type = '{REFUND}' THEN -amount_usd WHEN {_IS_PAYMENT} THEN 0 END",
    "net_revenue": "amount_usd",
}


def conversion_activity(
    events: DataFrame, period: Column, *extra_columns: str
) -> DataFrame:
    """Select trials and purchases as activity: ``user_id``, ``period``, ``type``, ``amount_usd``."""
    return events.where(col("event_type").isin(TRIAL, PURCHASE)).select(
        "user_id",
        period.alias("period"),
        F.expr("event_type AS type"),
        lit(None).cast(MONEY).alias("amount_usd"),
        *extra_columns,
    )


def payment_activity(
    billing: DataFrame, period: Column, *extra_columns: str
) -> DataFrame:
    """Select transactions as activity, mapping all types except charge and refund to ``other``."""
    payment_type = F.expr(
        f"if(type IN ('{CHARGE}', '{REFUND}'), type, '{_OTHER_PAYMENT}') AS type"
    )
    return billing.select(
        "user_id", period.alias("period"), payment_type, "amount_usd", *extra_columns
    )


def credited_totals(
    activity: DataFrame,
    first_touches: DataFrame,
    install_period: Column | None = None,
    *,
    stored: bool = False,
    stored_touches: bool = False,
) -> DataFrame:
    """Aggregate activity by ``period`` and first-touch campaign using ``MEASURE_EXPRESSIONS``.

    Activity is attributed even if it precedes the install, but users without an install are
    dropped. If ``install_period`` is given, one install per user is also counted.
    If ``stored`` is set, the activity is cheap to re-read and is first scanned for hot user ids.
    If ``stored_touches`` is set, installs are counted map-side.
    """
    if stored and not fits_broadcast(activity):
        is_hot_key = build_hot_key_filter(activity, "user_id")
        unskewed_activity = activity.where(~is_hot_key).withColumn("records", lit(1))
        user_activity = union_by_name(
            [_per_user(activity.where(is_hot_key)), unskewed_activity]
        )
    else:
        user_activity = _per_user(activity)
    touches = first_touches.withColumnRenamed("first_touch_campaign_id", "campaign_id")
    if install_period is None:
        attributed = user_activity.join(touches, "user_id")
    elif stored_touches:
        installs = touches.select(install_period.alias("period"), "campaign_id")
        installs = installs.withColumns({"type": lit(INSTALL), "records": lit(1)})
        attributed = union_by_name([user_activity.join(touches, "user_id"), installs])
    else:
        attributed = _with_installs(
            user_activity, touches.withColumn("install_period", install_period)
        )
    aggregates = [
        F.expr(f"sum({expr}) AS {name}") for name, expr in MEASURE_EXPRESSIONS.items()
    ]
    return attributed.groupBy("period", "campaign_id").agg(*aggregates)


def _per_user(activity: DataFrame) -> DataFrame:
    return activity.groupBy("user_id", "period", "type").agg(
        F.expr("count(*) AS records"), F.expr("sum(amount_usd) AS amount_usd")
    )


def _with_installs(user_activity: DataFrame, touches: DataFrame) -> DataFrame:
    """Join activity to first touches and emit one additional install row per user.

    A union with the installs would give the same rows, but compute first touch twice.
    """
    return (
        touches.join(user_activity, "user_id", "left")
        .withColumn("place", row_number_by_key(["user_id"], ["user_id"]))
        .selectExpr(
            "campaign_id",
            f"""stack(2, period, type, records, amount_usd,
                      install_period, if(place = 1, '{INSTALL}', NULL), 1L, NULL)
                AS (period, type, records, amount_usd)""",
        )
        .where("type IS NOT NULL")
    )


def daily_totals(
    events: DataFrame,
    billing: DataFrame,
    first_touches: DataFrame,
    *,
    stored: bool = False,
    stored_touches: bool = False,
) -> DataFrame:
    """Compute funnel counts and revenue per reporting day and campaign in one first-touch join."""
    activity_dfs = [
        conversion_activity(events, to_date("event_at_local")),
        payment_activity(billing, to_date("created_at_local")),
    ]
    install_day = to_date("first_install_at_local")
    return credited_totals(
        union_by_name(activity_dfs),
        first_touches,
        install_day,
        stored=stored,
        stored_touches=stored_touches,
    )


def funnel_of(totals: DataFrame) -> DataFrame:
    """Select funnel counts from the daily totals, keeping rows with at least one nonzero count."""
    funnel_totals = totals.where(f"greatest({', '.join(COUNTS)}) > 0")
    return funnel_totals.selectExpr("period AS event_date", "campaign_id", *COUNTS)


def revenue_of(totals: DataFrame) -> DataFrame:
    """Select revenue from the daily totals that have transactions. All-null amounts sum to null."""
    amounts = [f"CAST({name} AS {MONEY.simpleString()})" for name in REVENUES]
    revenue_totals = totals.where("transactions > 0")
    return revenue_totals.selectExpr(
        "period AS transaction_date", "campaign_id", *amounts
    )


# Models that can be derived from the daily totals.
TOTALS_SELECTOR_BY_MODEL = {"events_daily": funnel_of, "revenue_daily": revenue_of}


def events_daily(events: DataFrame, first_touches: DataFrame) -> DataFrame:
    """Count installs, trials and purchases per reporting day and campaign (null means organic)."""
    activity = conversion_activity(events, to_date("event_at_local"))
    return funnel_of(
        credited_totals(activity, first_touches, to_date("first_install_at_local"))
    )


def installs_daily(first_touches: DataFrame) -> DataFrame:
    """Compute only the install counts of :func:`events_daily`, which need no join."""
    return first_touches.groupBy(
        F.expr("to_date(first_install_at_local) AS event_date"),
        F.expr("first_touch_campaign_id AS campaign_id"),
    ).agg(F.expr("count(*) AS installs"))


def revenue_daily(billing: DataFrame, first_touches: DataFrame) -> DataFrame:
    """Sum revenue per reporting day and campaign. Refunds are booked on the refund date."""
    activity = payment_activity(billing, to_date("created_at_local"))
    return revenue_of(credited_totals(activity, first_touches))
