"""Tests that streaming tables match their batch definitions across arrival orders and restarts."""

import pytest
from adtally.plans.ingest import count_rows_by_load
from adtally.sources.feeds import EVENTS
from adtally.storage.table import Table
from adtally.streaming.spend import LiveAlerts, LivePacing
from tests.builders import (
    account,
    at,
    day,
    google,
    make_models,
    platform_total,
    rate,
    make_sources,
    tiktok,
)
from tests.compare import collect_sorted_rows


def test_alert_is_opened_updated_and_closed(spark, tmp_path):
    table = LiveAlerts(
        spark, str(tmp_path), make_models(spark, [account("g", "Search", "google")])
    )
    micro_batches = [
        (platform_total("04-20", "google", 10), [(-10,)]),
        (google("04-20", "g", "1", "n", 4_000_000), [(-6,)]),
        (google("04-20", "g", "1", "n", 10_000_000, load=2), []),
    ]
    for row, expected_diffs in micro_batches:
        table.take(make_sources(spark, [row]))
        assert collect_sorted_rows(table.read(), "diff") == expected_diffs


def test_pacing_updates_running_totals_resets_daily_and_applies_new_rates(
    spark, tmp_path
):
    def make_hourly_row(
        timestamp: str, amount, currency: str = "EUR", load: int = 1
    ) -> tuple:
        return tiktok(timestamp, "t", "1", "n", currency, amount, load=load)

    first_batch = [
        make_hourly_row("04-21 02:00", 1),
        make_hourly_row("04-21 03:00", 10),
        make_hourly_row("04-21 04:00", 7),
        make_hourly_row(None, 5),
    ]
    LivePacing(spark, str(tmp_path), make_models(spark, [])).take(
        make_sources(spark, first_batch)
    )
    table = LivePacing(
        spark, str(tmp_path), make_models(spark, [rate("04-21", "EUR", 2)])
    )
    table.take(make_sources(spark, [make_hourly_row("04-21 02:00", 3, "USD", load=2)]))
    assert collect_sorted_rows(table.read()) == [
        ("1", at("04-21 02:00"), day("04-20"), 3, 3),
        ("1", at("04-21 03:00"), day("04-20"), None, 3),
        ("1", at("04-21 04:00"), day("04-21"), 14, 14),
    ]
