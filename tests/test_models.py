"""Test the models against hand-computed expected results."""

from datetime import timedelta

import pytest

from adtally.models import queries
from adtally.models.graph import MODELS, REPORT, downstream_of, upstream_of
from adtally.settings import Settings
from adtally.sources.feeds import FOREX, TIKTOK
from tests import small_case
from tests.builders import (
    account,
    at,
    day,
    event,
    make_file_path,
    google,
    meta,
    make_models,
    rate,
    tiktok,
    transaction,
    write_tables,
)
from tests.compare import collect_sorted_rows


def test_report_is_sorted_and_published(spark, tmp_path):
    report_df = queries.marketing_performance_daily(
        spark, write_tables(tmp_path, small_case.ROWS)
    )
    assert [tuple(row) for row in report_df.collect()] == small_case.REPORT_ROWS
    assert spark.table("mart_marketing_performance_daily").schema == report_df.schema


def test_models_are_queryable_as_views_without_materialization(spark):
    make_models(spark, small_case.ROWS).publish()
    assert collect_sorted_rows(
        spark.sql("SELECT sum(installs) FROM intermediate_events_daily")
    ) == [(4,)]


def test_reconciliation_keeps_dates_missing_from_either_side(spark):
    reconciliation_df = make_models(spark, small_case.ROWS)["spend_reconciliation"]
    assert collect_sorted_rows(reconciliation_df.where("diff != 0")) == [
        (day("04-21"), "google", 0, 40, -40, 1.0),
        (day("04-21"), "tiktok", 24, 0, 24, None),
    ]


def test_time_zone_and_currency_are_configurable(spark):
    models = make_models(
        spark, small_case.ROWS, Settings(zone="Asia/Tokyo", currency="EUR")
    )
    assert collect_sorted_rows(
        models["tiktok_spend_usd"], "spend_date", "spend_usd"
    ) == [(day("04-21"), 30)]


@pytest.mark.parametrize(("on", "hours"), [("03-08", 23), ("11-01", 25)])
def test_dst_transition_day_has_correct_hour_count(spark, on, hours):
    timestamps = [at(f"{on} 00:00") + timedelta(hours=hour) for hour in range(48)]
    rows = [tiktok(f"{ts:%m-%d %H:%M}", "t", "1", "n", "USD", 1) for ts in timestamps]
    daily_df = make_models(spark, rows)["tiktok_spend_daily"]
    assert (
        dict(collect_sorted_rows(daily_df, "spend_date", "spend_native"))[day(on)]
        == hours
    )


def test_key_missing_from_newer_load_is_retained(spark):
    rows = [google("04-20", "g", campaign, "n", 1_000_000) for campaign in "12"]
    rows.append(google("04-20", "other", "2", "n", None, load=2))
    clean_df = make_models(spark, rows)["google_spend_clean"]
    assert collect_sorted_rows(clean_df, "campaign_id", "spend_usd") == [
        ("1", 1),
        ("2", None),
    ]


def test_missing_exchange_rate_yields_null_spend_and_no_forex_lineage(spark):
    rows = [
        rate("04-20", "EUR", 2),
        tiktok("04-20 12:00", "t", "priced", "n", "EUR", 5),
        tiktok("04-21 12:00", "t", "unpriced", "n", "EUR", 5),
        tiktok("04-21 12:00", "t", "usd", "n", "USD", 5),
    ]
    converted_df = make_models(spark, rows)["tiktok_spend_usd"]
    assert collect_sorted_rows(
        converted_df, "campaign_id", "spend_usd", "data_source"
    ) == [
        ("priced", 10, f"{make_file_path(TIKTOK)}|{make_file_path(FOREX)}"),
        ("unpriced", None, make_file_path(TIKTOK)),
        ("usd", 5, make_file_path(TIKTOK)),
    ]


def test_first_touch_attribution_rules(spark):
    rows = [
        event("9", "tied", "install", "04-20 12:00", "loser"),
        event("10", "tied", "install", "04-20 12:00", "least-as-text"),
        event("a", "organic", "install", "04-20 12:00"),
        event("b", "organic", "install", "04-20 13:00", "paid"),
        event("c", "withdrawn", "install", "04-20 12:00", "1"),
        event("c", "withdrawn", "purchase", "04-20 12:00", "1", received="04-21 12:00"),
    ]
    first_touch_df = make_models(spark, rows)["first_touch"]
    assert collect_sorted_rows(
        first_touch_df, "user_id", "first_touch_campaign_id"
    ) == [
        ("organic", None),
        ("tied", "least-as-text"),
    ]


def test_counts_pre_install_conversions_and_only_installs_for_null_user(spark):
    rows = [
        event("1", "u", "purchase", "04-19 12:00", "other"),
        event("2", "u", "install", "04-20 12:00", "7"),
        event("3", None, "install", "04-20 12:00", "7"),
        event("4", None, "purchase", "04-20 12:00", "7"),
    ]
    assert collect_sorted_rows(make_models(spark, rows)["events_daily"]) == [
        (day("04-19"), "7", 0, 0, 1),
        (day("04-20"), "7", 2, 0, 0),
    ]


def test_net_revenue_includes_all_transaction_types_and_all_null_sum_is_null(spark):
    rows = [
        event("1", "u", "install", "04-20 12:00"),
        transaction("a", "u", "charge", 10, "04-20 12:00"),
        transaction("b", "u", "chargeback", -4, "04-20 12:00"),
        transaction("c", "u", "charge", None, "04-21 12:00"),
    ]
    assert collect_sorted_rows(make_models(spark, rows)["revenue_daily"]) == [
        (day("04-20"), None, 10, 0, 6),
        (day("04-21"), None, None, 0, None),
    ]


def test_counts_repeat_per_spend_row_and_null_campaign_spend_is_not_organic(spark):
    rows = [
        account("m", "Social", "meta"),
        meta("04-20", "m", "7", "n", 1),
        google("04-20", "unmapped", "7", "n", 2_000_000),
        google("04-20", "unmapped", None, "n", 3_000_000),
        event("1", "paid", "install", "04-20 12:00", "7"),
        event("2", "organic", "install", "04-20 12:00"),
    ]
    report_df = make_models(spark, rows)[REPORT]
    assert collect_sorted_rows(
        report_df, "spend_usd", "channel", "campaign_id", "installs"
    ) == [
        (0, "Organic", None, 1),
        (1, "Social", "7", 1),
        (2, "Social", "7", 1),
        (3, None, None, 0),
    ]


def test_empty_feeds_produce_empty_report(spark):
    assert make_models(spark, [])[REPORT].isEmpty()


def test_models_are_in_topological_order():
    model_names = list(MODELS)
    assert len(model_names) == 16
    for index, model in enumerate(MODELS.values()):
        assert not set(model.inputs) & set(model_names[index:])


def test_model_selection_follows_dependencies():
    assert downstream_of(["billing_transactions"]) == [
        "billing_clean",
        "revenue_daily",
        REPORT,
    ]
    assert downstream_of(["mart"]) == [REPORT]
    assert downstream_of(["prep"]) == list(MODELS)
    assert upstream_of(["events_daily"]) == [
        "events_clean",
        "first_touch",
        "events_daily",
    ]
    with pytest.raises(ValueError, match="gogle"):
        downstream_of(["gogle"])
