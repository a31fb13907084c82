"""Test analytics on hand-computed cases and compare approximations with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, to_date

from adtally.analytics import billing, cohorts, grains, response, sketches
from adtally.functions.clock import explode_periods
from adtally.models.graph import REPORT, Models
from adtally.plans.queries import approx_campaign_users
from tests import small_case
from tests.builders import day, event, make_df, google, make_models, transaction, usd
from tests.compare import collect_sorted_rows

COHORT_INPUTS = ("first_touch", "billing_clean", "spend_daily")


def test_cohort_roas_limits_revenue_and_spend_to_mature_cohorts(spark):
    rows = [
        google("04-01", "g", "1", "n", 10_000_000),
        google("04-02", "g", "1", "n", 10_000_000),
        google("04-03", "g", "1", "n", 80_000_000),
        event("1", "u", "install", "04-01 12:00", "1"),
        transaction("before", "u", "charge", 99, "03-31 12:00"),
        transaction("day7", "u", "charge", 30, "04-08 12:00"),
        transaction("day8", "u", "charge", 99, "04-09 12:00"),
    ]
    assert collect_sorted_rows(
        cohorts.cohort_roas(*make_models(spark, rows).pick(*COHORT_INPUTS))
    ) == [
        ("1", 0, day("04-09"), 1, 0, 100, 0.0),
        ("1", 7, day("04-09"), 1, 30, 20, 1.5),
    ]


def test_payback_day_is_unaffected_by_later_refund(spark):
    rows = [
        google("04-20", "g", "1", "n", 10_000_000),
        event("1", "u", "install", "04-21 12:00", "1"),
        transaction("a", "u", "charge", 4, "04-21 12:00"),
        transaction("b", "u", "charge", 6, "04-24 12:00"),
        transaction("c", "u", "refund", -6, "04-29 12:00"),
    ]
    payback_df = cohorts.cohort_payback(*make_models(spark, rows).pick(*COHORT_INPUTS))
    assert collect_sorted_rows(payback_df) == [("1", day("04-20"), 10, 1, 4, 3)]


def test_match_refunds_assigns_first_applicable_status(spark, either_join):
    rows = [
        transaction("c1", "u", "charge", 10, "04-20 12:00"),
        transaction("c2", None, "charge", 10, "04-20 12:00"),
        transaction("ok", None, "refund", -10, "04-21 12:00", "c2"),
        transaction("no_charge", "u", "refund", -1, "04-21 12:00", "ok"),
        transaction("other_user", "v", "refund", -5, "04-21 12:00", "c1"),
        transaction("bad_amount", "u", "refund", 1, "04-19 12:00", "c1"),
        transaction("before_charge", "u", "refund", -5, "04-19 12:00", "c1"),
        transaction("over_refunded", "u", "refund", -2, None, "c1"),
    ]
    matched_rows = collect_sorted_rows(
        billing.match_refunds(make_models(spark, rows)["billing_clean"])
    )
    assert [row[0] for row in matched_rows] == [row[-1] for row in matched_rows] != []


def test_metric_rollup_recomputes_ratios_from_sums(spark):
    rollup_df = grains.compute_metric_rollup(
        make_models(spark, small_case.ROWS)[REPORT], ("month",), ("total",)
    )
    assert collect_sorted_rows(rollup_df, "period_start", "cac", "roas") == [
        (day("04-01"), 215 / 2, 95 / 215)
    ]


def test_response_curves_match_least_squares_fit(spark):
    rng = Random(0)
    points_by_campaign = {
        "noisy": [(rng.randint(1, 500), rng.choice([0, 3, 40])) for _ in range(30)],
        "flat installs": [(amount, 2) for amount in range(1, 15)],
        "flat spend": [(5, installs) for installs in range(20)],
        "too few": [(amount, amount) for amount in range(-3, 14)],
        None: [(amount, 1) for amount in range(1, 20)],
    }
    spend_rows = [(None, "noisy", usd(1))]
    funnel_rows = []
    for campaign_id, points in points_by_campaign.items():
        for offset, (amount, installs) in enumerate(points):
            activity_date = day("04-01") + timedelta(offset)
            spend_rows += [
                (activity_date, campaign_id, usd(part))
                for part in (amount - 1, 1, None)
            ]
            funnel_rows += (
                [(activity_date, campaign_id, installs)] if installs > 0 else []
            )
    curves_df = response.fit_response_curves(
        make_df(
            spark,
            "spend_date date, campaign_id string, spend_usd decimal(24,9)",
            spend_rows,
        ),
        make_df(
            spark, "event_date date, campaign_id string, installs bigint", funnel_rows
        ),
    )
    amounts, installs = np.array(points_by_campaign["noisy"]).T
    x, y = np.log(amounts), np.log1p(installs)
    assert collect_sorted_rows(curves_df) == [
        pytest.approx(("flat installs", 14, 0.0, np.log(3), None), abs=1e-9),
        pytest.approx(
            ("noisy", 30, *np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1] ** 2), abs=1e-9
        ),
    ]


def test_approx_campaign_users_matches_exact_groups_and_counts(spark, messy_dir):
    events_df = Models.from_parquet(spark, messy_dir)["events_clean"]
    expected_df = (
        events_df.dropna(subset=["user_id", "event_at_utc"])
        .select(
            "*", explode_periods(to_date("event_at_local"), ("week", "month", "all"))
        )
        .groupBy("campaign_id", "time_grain", "period_start")
        .agg(count_distinct("user_id"))
    )
    assert collect_sorted_rows(
        approx_campaign_users(spark, messy_dir)
    ) == collect_sorted_rows(expected_df)


def test_daily_sketches_estimate_distinct_users_over_date_range(spark):
    events_df = spark.range(400_000).selectExpr(
        "string(id % 150000) AS user_id",
        "'1' AS campaign_id",
        "current_timestamp() AS event_at_utc",
        "date_add(DATE '2026-04-01', int(id DIV 40000)) AS event_at_local",
    )
    estimates_df = sketches.estimate_users_between(
        sketches.daily_user_sketches(events_df), day("04-02"), day("04-09")
    )
    assert collect_sorted_rows(estimates_df) == [
        ("1", pytest.approx(150_000, rel=0.03))
    ]


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, messy_dir):
    synthetic_df = spark.range(60_000).selectExpr(
        "timestamp_seconds(0) AS event_at_utc",
        "TIMESTAMP_NTZ '2026-04-01' AS event_at_local",
        "timestamp_seconds(xxhash64(id) % 1000000) AS received_at_utc",
    )
    messy_df = Models.from_parquet(spark, messy_dir)["events_clean"]
    events_df = messy_df.unionByName(synthetic_df, allowMissingColumns=True)
    lags = defaultdict(list)
    timestamped_df = events_df.dropna(subset=["event_at_utc", "received_at_utc"])
    for event_at_local, platform, event_at_utc, received_at_utc in collect_sorted_rows(
        timestamped_df, "event_at_local", "platform", "event_at_utc", "received_at_utc"
    ):
        lags[event_at_local.date(), platform].append(
            int((received_at_utc - event_at_utc).total_seconds())
        )
    estimates = collect_sorted_rows(sketches.estimate_delivery_lag(events_df))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(lags[key]) for key in lags
    }
    for event_date, platform, count, *percentiles in estimates:
        ranked_lags = list(enumerate(sorted(lags[event_date, platform]), 1))
        for quantile, estimate in zip(sketches.LAG_QUANTILES.values(), percentiles):
            acceptable_lags = [
                lag
                for rank, lag in ranked_lags
                if abs(rank - quantile * count) <= 0.002 * count + 1
            ]
            assert estimate in acceptable_lags


def test_find_frequent_ids_detects_heavy_hitters(spark):
    total_rows = 200_000
    user_id_counts = {
        "placeholder": 60_000,
        "just over": 1001,
        "under half": 499,
        None: 9000,
        "": 2000,
    }
    user_ids = list(Counter(user_id_counts).elements())
    user_ids += [f"u{i}" for i in range(total_rows - len(user_ids))]
    Random(0).shuffle(user_ids)
    rows = [
        (user_id, ["meta_7", "7.0", " ", str(i + 10)][i % 4])
        for i, user_id in enumerate(user_ids)
    ]
    events_df = make_df(spark, "user_id string, campaign_id string", rows).repartition(
        5
    )
    assert collect_sorted_rows(sketches.find_frequent_ids(events_df)) == [
        (column, value, pytest.approx(count, abs=0.001 * total_rows), total_rows)
        for column, value, count in [
            ("campaign_id", "7", 100_000),
            ("user_id", "", 2000),
            ("user_id", "just over", 1001),
            ("user_id", "placeholder", 60_000),
        ]
    ]
