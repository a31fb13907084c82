"""Boundary tests for the data quality checks."""

from datetime import timedelta
from decimal import Decimal

import pytest

from adtally.operators.assertions import CheckFailed
from adtally.quality import freshness, gates, integrity, monitors
from adtally.quality.data_tests import DATA_TESTS, require_passed, run_data_tests
from tests import small_case
from tests.builders import (
    account,
    at,
    day,
    event,
    make_df,
    meta,
    make_models,
    platform_total,
    rate,
    make_sources,
    tiktok,
    transaction,
)
from tests.compare import collect_sorted_rows


def test_reconciliation_gate_is_exact_at_tolerance_boundary(spark):
    spend_by_date = {
        "04-01": (1005, 1000),
        "04-02": (1005.000000001, 1000),
        "04-03": (5, 0),
        "04-04": (5, -5),
    }
    rows = [account("m", "Social", "meta")]
    for spend_date, (feed_spend, platform_spend) in spend_by_date.items():
        rows += [
            meta(spend_date, "m", "1", "n", feed_spend),
            platform_total(spend_date, "meta", platform_spend),
        ]
    reconciliation_df = make_models(spark, rows)["spend_reconciliation"]
    assert collect_sorted_rows(gates.breaches(reconciliation_df), "spend_date") == [
        (day("04-02"),)
    ]
    assert gates.breaches(reconciliation_df, Decimal("0.01")).isEmpty()
    assert collect_sorted_rows(
        gates.strict_breaches(reconciliation_df), "spend_date", "reason"
    ) == [
        (day("04-02"), "over_tolerance"),
        (day("04-03"), "no_truth"),
        (day("04-04"), "no_truth"),
    ]


def test_spend_row_with_null_amount_ends_feed_gap(spark):
    rows = [
        platform_total(f"04-0{day_number}", "meta", day_number)
        for day_number in range(1, 5)
    ]
    models = make_models(
        spark, [*rows, account("m", "c", "meta"), meta("04-03", "m", "1", "n", None)]
    )
    assert collect_sorted_rows(
        gates.find_feed_gaps(*models.pick("spend_daily", "platform_totals_clean"))
    ) == [
        ("meta", day("04-01"), day("04-02"), 2, 3),
        ("meta", day("04-04"), day("04-04"), 1, 4),
    ]


def test_freshness_thresholds_are_inclusive_and_empty_feed_has_error_status(spark):
    rows = [
        event("1", "u", "install", "04-20 23:00"),
        tiktok("04-20 22:00", "t", "1", "n", "USD", 1),
        transaction("t", "u", "charge", 1, "04-20 21:59:59"),
        rate("04-20", "EUR", 1),
        platform_total("04-22", "meta", 1),
    ]
    freshness_df = freshness.source_freshness(
        make_sources(spark, rows), at("04-21 00:00")
    )
    assert collect_sorted_rows(freshness_df, "feed", "age_seconds", "status") == [
        ("attribution_events", 3600, "pass"),
        ("billing_transactions", 7201, "error"),
        ("forex_rates", 86400, "pass"),
        ("google_ads_spend", None, "error"),
        ("meta_spend_export", None, "error"),
        ("platform_daily_totals", -86400, "pass"),
        ("tiktok_spend_hourly", 7200, "warn"),
    ]
    with pytest.raises(CheckFailed):
        freshness.require_fresh(freshness_df)


def test_data_tests_detect_only_injected_errors(spark):
    models = make_models(spark, small_case.ROWS)
    results = collect_sorted_rows(run_data_tests(models))
    assert len(results) == len(DATA_TESTS) == 11
    assert [name for name, _, status in results if status == "fail"] == [
        "billing_user_known",
        "events_user_known",
        "spend_reconciles",
    ]
    orphans_df = integrity.orphan_conversions(
        *models.pick("events_clean", "billing_clean", "first_touch")
    )
    assert collect_sorted_rows(orphans_df, "record_id") == [("b5",), ("e8",)]


def test_data_test_can_be_selected_by_name(spark):
    models = make_models(spark, [account("1", "a", "meta"), account("1", "b", "meta")])
    require_passed(run_data_tests(models, ["map_channel_not_null"]))
    with pytest.raises(CheckFailed):
        require_passed(run_data_tests(models, ["map_account_unique"]))
    with pytest.raises(ValueError, match="typo"):
        run_data_tests(models, ["typo"])


@pytest.mark.parametrize(
    ("rows", "status"), [(1, "drop"), (2, "ok"), (8, "ok"), (9, "surge")]
)
def test_load_volume_is_flagged_only_when_strictly_outside_thresholds(
    spark, rows, status
):
    baseline_rows = [
        rate("04-20", "EUR", 1, load=load) for load in (1, 2, 4, 7) for _ in range(7)
    ]
    volumes_df = monitors.monitor_load_volumes(
        make_sources(spark, baseline_rows + [rate("04-20", "EUR", 1, load=8)] * rows)
    )
    assert collect_sorted_rows(
        volumes_df.where("baseline IS NOT NULL"), "baseline", "status"
    ) == [(4.0, status)]


def test_anomaly_detection_requires_enough_history_and_nonzero_variance(spark):
    def make_series(channel: str | None, values: list[int]) -> list[tuple]:
        return [
            (day("04-01") + timedelta(n), channel, value, 0, 0)
            for n, value in enumerate(values)
        ]

    rows = make_series(None, [9, 11] * 7 + [50]) + make_series("flat", [10] * 14 + [50])
    rows += make_series("short", [9, 11] * 6 + [50])
    report_df = make_df(
        spark,
        "date date, channel string, spend_usd int, installs int, net_revenue int",
        rows,
    )
    stddev = (14 / 13) ** 0.5
    expected_stats = 50, 10, pytest.approx(stddev), pytest.approx(40 / stddev)
    anomalies = collect_sorted_rows(monitors.metric_anomalies(report_df))
    assert anomalies == [(day("04-15"), None, "spend_usd", *expected_stats)]
