"""The spend reconciliation quality gate and its diagnostic reports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from adtally.functions.clock import calendar_window, local_date
from adtally.functions.money import MONEY, from_micros, subtract_money, total
from adtally.models.graph import Models
from adtally.models.reconciliation import PLATFORM_DAY_KEY, platform_day_totals
from adtally.operators.stacking import with_shuffle_reuse, union_by_name
from adtally.sources.feeds import FOREX, GOOGLE, META, SPEND_FEEDS, TIKTOK, TOTALS

TOLERANCE = Decimal("0.005")
CENT = Decimal("0.01")
MAX_ON_TIME_LAG_DAYS = 1
BRIDGE_STAGES = (
    "raw_amount",
    "deduped_amount",
    "local_day_amount",
    "usd_amount",
    "truth_usd",
)
# Reasons for an account-day mismatch, in priority order: the first matching condition is reported.
ACCOUNT_BREACH_REASONS = {
    "unmapped_account": "fed_rows > 0 AND listings = 0",
    "mapped_to_other_platform": "fed_rows > 0 AND counted = 0",
    "mapped_from_other_platform": "foreign_rows > 0",
    "mapped_twice": "counted > 1",
    "missing_total": "spend_truth IS NULL",
    "missing_feed_day": "fed_rows = 0",
    "missing_amount": "unpriced_rows > 0",
    "amount_differs": "true",
}


def exceeds_tolerance(tolerance: Decimal = TOLERANCE) -> Column:
    """Return whether a platform-day's difference exceeds the tolerance, using exact decimals."""
    reported_spend = col("spend_truth")
    return (reported_spend > 0) & (
        F.abs("diff") > reported_spend * Decimal(str(tolerance))
    )


def breaches(reconciliation: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return the platform-days that fail the gate. Days without a positive total are not checked."""
    return reconciliation.where(exceeds_tolerance(tolerance))


def strict_breaches(
    reconciliation: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return gate breaches plus mismatches on days without a positive total, each with a reason."""
    reason = when(exceeds_tolerance(tolerance), "over_tolerance").when(
        expr("spend_truth <= 0 AND diff != 0"), "no_truth"
    )
    return reconciliation.withColumn("reason", reason).where("reason IS NOT NULL")


def summarize_by_platform(
    reconciliation: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Sum modelled and reported spend per platform, and count checked, breached and unverified days."""
    return reconciliation.groupBy("platform").agg(
        *[total(name).alias(name) for name in ("spend_ours", "spend_truth", "diff")],
        count("*").alias("days_checked"),
        count_if(exceeds_tolerance(tolerance)).alias("days_in_breach"),
        count_if(isnull("diff_pct")).alias("days_unverified"),
        F.max("diff_pct").alias("worst_diff_pct"),
    )


def find_account_breaches(
    account_spend: DataFrame,
    account_map: DataFrame,
    totals: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return the account-days whose difference exceeds the tolerance, each with a ``reason``.

    ``spend_ours`` matches the gate's calculation: an account's spend is counted once per account map
    row, under that row's platform. Account differences therefore sum to the gate's difference, and
    ``in_gate_breach`` flags those that contribute to a breach. Outside a breach, a difference must
    also exceed one cent, since totals are rounded. ``spend_truth`` is null where the platform
    reported no total.
    """
    feed_spend = account_spend.groupBy("spend_date", "ad_feed", "account_id").agg(
        count("*").alias("fed_rows"),
        count_if(isnull("spend_usd")).alias("unpriced_rows"),
        total("spend_usd").alias("spend_ours"),
    )
    mappings = account_map.selectExpr("account_id", "platform", "1 AS listings")
    mapped_spend = with_shuffle_reuse(feed_spend.join(mappings, "account_id", "left"))
    account_day_key = [*PLATFORM_DAY_KEY, "account_id"]
    inputs = [
        mapped_spend.drop("platform", "spend_ours").withColumnRenamed(
            "ad_feed", "platform"
        ),
        mapped_spend.where("platform IS NOT NULL").selectExpr(
            *account_day_key,
            "spend_ours",
            "listings AS counted",
            "if(platform = ad_feed, 0, fed_rows) AS foreign_rows",
        ),
        totals.selectExpr(*account_day_key, "spend_usd AS spend_truth"),
    ]
    count_columns = ("fed_rows", "unpriced_rows", "listings", "counted", "foreign_rows")
    accounts = (
        union_by_name(inputs)
        .groupBy(*account_day_key)
        .agg(
            total("spend_ours").alias("spend_ours"),
            F.sum("spend_truth").cast(MONEY).alias("spend_truth"),
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns],
        )
    )
    accounts = with_shuffle_reuse(
        accounts.withColumn("diff", subtract_money("spend_ours", "spend_truth"))
    )
    sum_exprs = [total(name).alias(name) for name in ("spend_truth", "diff")]
    platform_days = accounts.groupBy(*PLATFORM_DAY_KEY).agg(*sum_exprs)
    gate_results = platform_days.select(
        *PLATFORM_DAY_KEY, exceeds_tolerance(tolerance).alias("in_gate_breach")
    )

    rounding_tolerance = when(col("in_gate_breach"), 0).otherwise(CENT)
    allowed_diff = greatest(
        col("spend_truth") * Decimal(str(tolerance)), rounding_tolerance
    )
    reason = coalesce(
        *[
            when(expr(condition), label)
            for label, condition in ACCOUNT_BREACH_REASONS.items()
        ]
    )
    return (
        accounts.join(gate_results, PLATFORM_DAY_KEY)
        .where(F.abs("diff") > allowed_diff)
        .withColumn("reason", reason)
        .select(
            *account_day_key,
            "spend_ours",
            "spend_truth",
            "diff",
            "reason",
            "in_gate_breach",
        )
    )


def find_feed_gaps(spend: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the date ranges to backfill, where a platform reports spend but its feed has no rows."""
    reported_totals = platform_day_totals(
        totals.dropna(subset=PLATFORM_DAY_KEY), "reported"
    )
    gap_days = reported_totals.where("reported > 0").join(
        spend.select(*PLATFORM_DAY_KEY).distinct(), PLATFORM_DAY_KEY, "left_anti"
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("platform").orderBy("spend_date")
    )
    return (
        gap_days.withColumn("run", date_sub("spend_date", row_number))
        .groupBy("platform", "run")
        .agg(
            F.min("spend_date").alias("gap_start"),
            F.max("spend_date").alias("gap_end"),
            count("*").cast("int").alias("gap_days"),
            total("reported").alias("missing_usd"),
        )
        .drop("run")
    )


def build_spend_bridge(models: Models) -> DataFrame:
    """Return each feed's daily spend by stage: raw, deduplicated, by local date and in USD.

    Columns are in pipeline order, showing which step reconciles spend with the platform's total.
    """
    raw, deduped, local, usd, reported = BRIDGE_STAGES

    def select_amounts(
        feed: Column, table: str, day: Column, amount: Column, *stages: str
    ) -> DataFrame:
        columns = [amount.alias(stage) for stage in stages]
        return models[table].select(
            feed.alias("ad_feed"), day.alias("spend_date"), *columns
        )

    meta = lit("meta")
    google = lit("google")
    tiktok = lit("tiktok")
    day = col("spend_date")
    utc_day = local_date("stat_hour_utc", "UTC")
    spend_usd = col("spend_usd")
    spend_native = col("spend_native")
    stage_amounts = [
        select_amounts(meta, META.name, col("date"), col("metrics.spend_usd"), raw),
        select_amounts(meta, "meta_spend_clean", day, spend_usd, deduped, local, usd),
        select_amounts(
            google, GOOGLE.name, col("date"), from_micros("cost_micros"), raw
        ),
        select_amounts(
            google, "google_spend_clean", day, spend_usd, deduped, local, usd
        ),
        select_amounts(tiktok, TIKTOK.name, utc_day, col("spend"), raw),
        select_amounts(tiktok, "tiktok_spend_clean", utc_day, spend_native, deduped),
        select_amounts(tiktok, "tiktok_spend_daily", day, spend_native, local),
        select_amounts(tiktok, "tiktok_spend_usd", day, spend_usd, usd),
        select_amounts(
            col("platform"), "platform_totals_clean", day, spend_usd, reported
        ),
    ]
    return (
        union_by_name(stage_amounts)
        .where(col("ad_feed").isin(*SPEND_FEEDS) & isnotnull("spend_date"))
        .groupBy("ad_feed", "spend_date")
        .agg(*[total(stage).alias(stage) for stage in BRIDGE_STAGES])
    )


def compute_reconciliation_history(
    models: Models, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return each platform-day's reconciliation status with and without late-arriving rows."""
    on_time_tables = {
        feed.name: models[feed.name].where(
            datediff("load_date", feed.reporting_day(models.settings.zone))
            <= MAX_ON_TIME_LAG_DAYS
        )
        for feed in (*SPEND_FEEDS.values(), FOREX, TOTALS)
    }

    def evaluate_gate(prefix: str, input_models: Models) -> DataFrame:
        reconciliation = input_models["spend_reconciliation"].dropna(
            subset=PLATFORM_DAY_KEY
        )
        return reconciliation.select(
            *PLATFORM_DAY_KEY,
            col("diff_pct").alias(f"{prefix}_diff_pct"),
            exceeds_tolerance(tolerance).alias(f"{prefix}_breach"),
        )

    def derive_status(prefix: str) -> Column:
        unverified = when(isnull(f"{prefix}_diff_pct"), "unverified")
        return unverified.when(col(f"{prefix}_breach"), "fail").otherwise("pass")

    on_time_results = evaluate_gate(
        "first", Models(models.sources.replacing(on_time_tables), models.settings)
    )
    passed_on_time = (derive_status("first") == "pass").cast("int")
    window_28d = calendar_window(["platform"], "spend_date", -27, 0)
    return on_time_results.join(
        evaluate_gate("final", models), PLATFORM_DAY_KEY, "full"
    ).select(
        *PLATFORM_DAY_KEY,
        "first_diff_pct",
        "final_diff_pct",
        derive_status("first").alias("first_status"),
        derive_status("final").alias("final_status"),
        avg(passed_on_time).over(window_28d).alias("on_time_rate_28d"),
    )
