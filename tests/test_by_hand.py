"""Test queries against hand-computed results, covering ties, nulls and window boundaries.

Load 1 runs on 04-22 at 06:00 UTC, and each subsequent load runs one day later. In April, a
reporting day begins at 04:00 UTC.
"""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from adtally.cli import discover_queries
from adtally.functions.campaign_ids import ORGANIC_CHANNEL
from adtally.quality.model_contracts import MODEL_CONTRACTS
from adtally.sources.feeds import BILLING, EVENTS, GOOGLE
from tests import small_case
from tests.builders import (
    account,
    at,
    day,
    event,
    google,
    meta,
    platform_total,
    rate,
    snapshot,
    tiktok,
    transaction,
    usd,
    write_tables,
)
from tests.compare import collect_sorted_rows

ACCOUNT_MAPPINGS = [account("m", "Social", "meta"), account("g", "Search", "google")]
CAMPAIGN_ROWS = [
    *ACCOUNT_MAPPINGS,
    meta("04-01", "m", "M", "n", 0),
    google("04-01", "g", "G", "n", 0),
]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, rows: list, **options) -> DataFrame:
        return discover_queries()[query_name](
            spark, write_tables(tmp_path, rows), **options
        )

    return run_query


def charge(
    transaction_id: str,
    amount,
    timestamp: str | None,
    user: str = "u",
    original: str | None = None,
):
    return transaction(transaction_id, user, "charge", amount, timestamp, original)


def test_reconciliation_by_account_reports_reason_for_each_discrepancy(ask):
    mapped_accounts = [
        "fine",
        "no_feed",
        "no_total",
        "twice",
        "twice",
        "unpriced",
        "off",
    ]
    accounts_with_spend = ["fine", "no_total", "twice", "off", "unlisted", "astray"]
    accounts_with_totals = [
        "fine",
        "no_feed",
        "twice",
        "unpriced",
        "unlisted",
        "astray",
    ]
    rows = [account(account_id, "Social", "meta") for account_id in mapped_accounts]
    rows += [
        account("astray", "Search", "google"),
        meta("04-20", "unpriced", "0", "n", None),
    ]
    rows += [
        meta("04-20", account_id, account_id, "n", 100)
        for account_id in accounts_with_spend
    ]
    rows += [
        platform_total("04-20", "meta", 100, account_id)
        for account_id in accounts_with_totals
    ]
    rows += [platform_total("04-20", "meta", 99, "off")]
    assert collect_sorted_rows(
        ask("reconciliation_by_account", rows).drop("spend_date")
    ) == [
        ("google", "astray", 100, None, 100, "mapped_from_other_platform", False),
        ("meta", "astray", 0, 100, -100, "mapped_to_other_platform", True),
        ("meta", "no_feed", 0, 100, -100, "missing_feed_day", True),
        ("meta", "no_total", 100, None, 100, "missing_total", True),
        ("meta", "off", 100, 99, 1, "amount_differs", True),
        ("meta", "twice", 200, 100, 100, "mapped_twice", True),
        ("meta", "unlisted", 0, 100, -100, "unmapped_account", True),
        ("meta", "unpriced", 0, 100, -100, "missing_amount", True),
    ]


COHORT_AGE_ROWS = [
    *CAMPAIGN_ROWS,
    event("1", "u", "install", "04-02 03:59", "M"),
    charge("before", 1, "03-31 12:00"),
    charge("day 0", 2, "04-01 12:00"),
    charge("day 1", 4, "04-02 04:00"),
    charge("day 7", 8, "04-09 03:59"),
    charge("day 8", 16, "04-09 04:00"),
    transaction("day 31", "u", "refund", -6, "05-02 12:00"),
    charge("undated", 25, None),
]


def test_attribution_windows_end_on_last_local_day_inclusive(ask):
    assert collect_sorted_rows(
        ask("attribution_window_comparison", COHORT_AGE_ROWS)
    ) == [
        ("Social", 1, 50, 6, 0.12),
        ("Social", 7, 50, 14, 0.28),
        ("Social", 30, 50, 30, 0.6),
        ("Social", 90, 50, 24, 0.48),
    ]


def test_lifetime_value_totals_all_transactions_and_includes_non_paying_users(ask):
    other_installs = [
        event("2", "free", "install", None),
        event("3", None, "install", "04-01 12:00"),
    ]
    assert collect_sorted_rows(
        ask("user_lifetime_value", COHORT_AGE_ROWS + other_installs)
    ) == [
        ("free", None, None, 0, 0, 0, 0, 0, None),
        ("u", "M", day("04-01"), 2, 14, 30, 50, 6, at("03-31 12:00")),
    ]


def test_retention_counts_only_subscriptions_old_enough_to_renew(ask):
    rows = [*CAMPAIGN_ROWS, event("1", "u", "install", "03-01 12:00", "M")]
    rows += [
        charge("a1", 9, "03-01 12:00"),
        charge("a2", 9, "05-02 12:00", "other", "a1"),
    ]
    rows += [transaction("a3", "u", "refund", -9, "05-02 13:00", "a2")]
    rows += [charge("31 days", 9, "04-01 12:00"), charge("30 days", 9, "04-02 12:00")]
    rows += [charge("broken", 9, "03-01 12:00", original="x")]
    rows += [charge("o", 9, "03-01 12:00", "other")]
    assert collect_sorted_rows(ask("subscription_retention", rows)) == [
        ("Social", 2, day("05-02"), 2, 1, 0.5),
        ("Social", 3, day("05-02"), 1, 0, 0),
    ]


def test_freshness_history_uses_only_data_loaded_by_check_time(ask):
    date_range = {"first_day": day("04-22"), "last_day": day("04-24")}
    history_df = ask(
        "freshness_sla_history", [google("04-22", "g", "1", "n", 1)], **date_range
    )
    assert collect_sorted_rows(
        history_df.where(f"feed = '{GOOGLE.name}'").drop("feed")
    ) == [
        (day("04-22"), None, None, "error", 1),
        (day("04-23"), at("04-22 00:00"), 28.5 * 3600, "warn", 1 / 2),
        (day("04-24"), at("04-22 00:00"), 52.5 * 3600, "error", 2 / 3),
    ]


RECONCILIATION_ROWS = [
    *ACCOUNT_MAPPINGS,
    *[
        platform_total(spend_date, "meta", 200, load=load)
        for load, spend_date in enumerate(["04-21", "04-22"], 1)
    ],
    meta("04-21", "m", "1", "n", 201),
    meta("04-22", "m", "1", "n", 100, load=2),
    meta("04-22", "m", "1", "n", 190, load=3),
    meta("04-20", "m", "1", "n", 5),
    meta("04-20", "unlisted", "2", "n", 7),
]


def test_reconciliation_summary_passes_at_half_percent_tolerance_boundary(ask):
    assert collect_sorted_rows(ask("reconciliation_summary", RECONCILIATION_ROWS)) == [
        (None, 7, 0, 7, 1, 0, 1, None),
        ("meta", 396, 400, -4, 3, 1, 1, 0.05),
    ]


def test_initial_reconciliation_status_uses_only_loads_through_next_day(ask):
    assert collect_sorted_rows(
        ask("reconciliation_sla_history", RECONCILIATION_ROWS).drop("platform")
    ) == [
        (day("04-20"), None, None, "unverified", "unverified", 0),
        (day("04-21"), 0.005, 0.005, "pass", "pass", 1 / 2),
        (day("04-22"), 0.5, 0.05, "fail", "fail", 1 / 3),
    ]


def test_reconciliation_bridge_shifts_hourly_spend_to_local_date_before_fx_conversion(
    ask,
):
    rows = [
        tiktok("04-21 03:00", "t", "1", "n", "EUR", 5 * load, load=load)
        for load in (1, 2)
    ]
    rows += [rate("04-20", "EUR", 1.5), platform_total("04-20", "tiktok", 16)]
    rows += [google("04-20", "g", "2", "n", 2_000_000)] * 2 + [
        google(None, "g", "2", "n", 1)
    ]
    assert collect_sorted_rows(ask("reconciliation_bridge", rows)) == [
        ("google", day("04-20"), 4, 2, 2, 2, 0),
        ("tiktok", day("04-20"), 0, 0, 10, 15, 16),
        ("tiktok", day("04-21"), 15, 10, 0, 0, 0),
    ]


def test_unmapped_spend_is_not_inflated_by_duplicate_mappings(ask):
    rows = [
        *ACCOUNT_MAPPINGS,
        *[account("blank", None, "meta")] * 2,
        account(None, "Social", "meta"),
    ]
    rows += [
        meta("04-20", "blank", "1", "n", 1),
        meta("04-22", "blank", "1", "n", None),
    ]
    rows += [meta(None, None, "2", "n", 4), meta("04-20", "m", "3", "n", 8)]
    assert collect_sorted_rows(ask("unmapped_spend_accounts", rows)) == [
        ("meta", None, "not_in_map", 1, 4, None, None),
        ("meta", "blank", "no_channel", 2, 1, day("04-20"), day("04-22")),
    ]


def test_missing_fx_rates_are_estimated_from_latest_prior_rate(ask):
    currencies = ["EUR", "EUR", "USD", "eur", None]
    rows = [
        tiktok("04-20 12:00", "t", str(i), "n", currency, 2)
        for i, currency in enumerate(currencies)
    ]
    rates = {"03-01": 1, "04-01": 1.5, "04-19": None, "04-20": None, "04-21": 9}
    rows += [rate(rate_date, "EUR", usd_rate) for rate_date, usd_rate in rates.items()]
    assert collect_sorted_rows(ask("missing_fx_rates", rows).drop("spend_date")) == [
        (None, 1, 2, None, None, None),
        ("EUR", 2, 4, day("04-01"), usd(1.5), 6),
        ("eur", 1, 2, None, None, None),
    ]


DUPLICATE_MAPPING_ROWS = [
    *ACCOUNT_MAPPINGS,
    *[account("twice", "Social", "meta")] * 2,
    meta("04-20", "twice", "1", "n", 1),
    meta("04-20", "twice", None, "n", 10),
    meta("04-20", "m", "2", "n", None),
    google("04-20", "g", "2", "n", 4_000_000),
    event("1", "u", "install", "04-20 12:00", "2"),
    charge("t", 9, "04-20 12:00"),
]


def test_grain_duplicates_distinguish_shared_campaign_id_from_duplicate_mapping(ask):
    assert collect_sorted_rows(
        ask("spend_grain_duplicates", DUPLICATE_MAPPING_ROWS).drop("spend_date")
    ) == [
        ("1", 2, 1, 1, 2),
        ("2", 2, 2, 2, 4),
    ]


def test_totals_integrity_fails_on_duplicate_campaign_day_spend_rows(ask):
    assert collect_sorted_rows(
        ask("report_totals_integrity", DUPLICATE_MAPPING_ROWS)
    ) == [
        ("installs", 2, 1, 1, "fail"),
        ("net_revenue", 18, 9, 9, "fail"),
        ("spend_usd", 26, 26, 0, "pass"),
    ]


def test_report_diff_detects_late_arriving_install_and_restatement(ask):
    rows = [
        *ACCOUNT_MAPPINGS,
        meta("04-20", "m", "1", "old", 5),
        meta("04-20", "m", "1", "new", 7, load=2),
    ]
    rows += [
        event("1", "u", "install", "04-19 12:00"),
        google("04-20", "g", "2", "same", 1),
    ]
    rows += [event("0", "u", "install", "04-18 12:00", load=2)]
    assert collect_sorted_rows(
        ask("report_data_diff", rows, loaded_through=day("04-22"))
    ) == [
        (day("04-18"), "Organic", None, "added", None, 0, 1, 0),
        (day("04-19"), "Organic", None, "removed", None, 0, -1, 0),
        (day("04-20"), "Social", "1", "changed", "campaign_name,spend_usd", 2, 0, 0),
    ]


RESTATED_SPEND_ROWS = [
    google("04-20", "g", "1", "n", 1_000_000),
    google("04-20", "g", "1", "n", 1_000_000, load=2),
    google("04-20", "g", "1", "n", 3_000_000, load=3),
    google("04-23", "g", None, "n", None),
    google("04-23", "g", None, "n", 0, load=4),
    google(None, "g", "2", "n", 5),
]


def test_duplicate_profile_distinguishes_exact_duplicates_from_restatements(ask):
    profile_df = ask("duplicate_profile", RESTATED_SPEND_ROWS)
    assert collect_sorted_rows(profile_df.where("raw_rows > 0")) == [
        (GOOGLE.name, 6, 3, 1, 2, 2)
    ]
    assert profile_df.count() == 7


def test_null_to_zero_change_counts_as_restatement(ask):
    assert collect_sorted_rows(ask("spend_restatements", RESTATED_SPEND_ROWS)) == [
        ("google", day("04-20"), "1", 1, 3, 2, 3),
        ("google", day("04-23"), None, None, 0, 0, 2),
    ]


def test_late_data_profile_counts_each_record_version_at_first_load(ask):
    rows = [*RESTATED_SPEND_ROWS, event("1", "u", "install", "04-22 03:59")]
    assert collect_sorted_rows(ask("late_data_profile", rows)) == [
        (EVENTS.name, 1, 1, 1),
        (GOOGLE.name, -1, 1, 0.25),
        (GOOGLE.name, 2, 2, 0.75),
        (GOOGLE.name, 4, 1, 1),
    ]


def test_campaign_id_profile_groups_by_applicable_cleaning_rules(ask):
    campaign_ids = ["M", "other", None, "\xa0meta_M.0", "meta_", "G.0", "G.0"]
    rows = [
        *CAMPAIGN_ROWS,
        *[
            event("1", "u", "install", None, campaign_id)
            for campaign_id in campaign_ids
        ],
    ]
    assert collect_sorted_rows(ask("campaign_id_profile", rows)) == [
        (False, False, False, False, 2, 1, 1),
        (False, False, False, True, 1, 0, 0),
        (False, False, True, False, 2, 0, 2),
        (False, True, False, True, 1, 0, 0),
        (True, True, True, False, 1, 0, 1),
    ]


RENAMED_CAMPAIGN_ROWS = [
    *ACCOUNT_MAPPINGS,
    *[
        meta(f"04-{day_of_month}", "m", "1", name, 1)
        for day_of_month, name in zip((10, 12, 14, 16), "AAaA")
    ],
    meta("04-10", "m", "2", "Constant", 1),
]


def test_reverted_campaign_name_is_listed_once_but_creates_new_version(ask):
    assert collect_sorted_rows(ask("campaign_renames", RENAMED_CAMPAIGN_ROWS)) == [
        ("1", "A", day("04-10"), day("04-16"), 3, True),
        ("1", "a", day("04-14"), day("04-14"), 1, False),
    ]
    assert collect_sorted_rows(
        ask("campaign_label_history", RENAMED_CAMPAIGN_ROWS).drop("channel", "platform")
    ) == [
        ("1", 1, "A", day("04-10"), day("04-14")),
        ("1", 2, "a", day("04-14"), day("04-16")),
        ("1", 3, "A", day("04-16"), None),
        ("2", 1, "Constant", day("04-10"), None),
    ]


def test_historical_labels_use_campaign_name_as_of_report_date(ask):
    installs = [
        event(day_of_month, day_of_month, "install", f"04-{day_of_month} 12:00", "1")
        for day_of_month in ("01", "15")
    ]
    labelled_df = ask(
        "report_historical_labels", RENAMED_CAMPAIGN_ROWS + installs
    ).where("campaign_id = '1'")
    assert [
        name for _, name in collect_sorted_rows(labelled_df, "date", "campaign_name")
    ] == [*"AAAaaA"]


def test_spend_has_channel_only_while_account_mapping_is_effective(ask):
    rows = [
        snapshot("04-06", "m", "A"),
        snapshot("04-13", "m", "B"),
        snapshot("04-20", "x", "C"),
    ]
    rows += [
        meta(f"04-{day_of_month:02}", "m", "1", "n", day_of_month)
        for day_of_month in (5, 6, 12, 13, 20)
    ]
    labelled_df = ask("spend_by_historical_channel", rows)
    assert collect_sorted_rows(labelled_df, "spend_usd", "channel", "spend_rows") == [
        (5, None, 1),
        (6, "A", 1),
        (12, "A", 1),
        (13, "B", 1),
        (20, None, 1),
    ]


def test_cohort_funnel_counts_only_in_order_steps(ask):
    steps_by_user = {
        "all": [("trial_start", "04-20 12:00"), ("purchase", "04-20 12:00")],
        "buys first": [("purchase", "04-21 12:00"), ("trial_start", "04-22 12:00")],
        "too early": [("trial_start", "04-20 11:59"), ("purchase", None)],
        "idle": [],
    }
    rows = [*CAMPAIGN_ROWS, event("0", "sunday", "install", "04-20 03:59", device=None)]
    for user, steps in steps_by_user.items():
        for event_type, timestamp in [("install", "04-20 12:00"), *steps]:
            rows.append(event(user + event_type, user, event_type, timestamp, "M"))
    assert collect_sorted_rows(ask("cohort_funnel", rows)) == [
        (day("04-13"), "Organic", None, 1, 0, 0, 0, 0, None),
        (day("04-20"), "Social", "ios", 4, 2, 2, 1, 0.5, 0.5),
    ]


def test_rolling_windows_count_calendar_days(ask):
    rows = [
        *ACCOUNT_MAPPINGS,
        *[
            meta(f"04-{day_of_month:02}", "m", "1", "n", day_of_month)
            for day_of_month in (1, 7, 8, 29)
        ],
    ]
    rows += [
        event("1", "u", "install", "04-01 12:00", "1"),
        charge("t", 30, "04-08 12:00"),
    ]
    rows += [event("2", "u", "purchase", "04-01 12:00")]
    rolling_df = (
        ask("rolling_campaign_metrics", rows).where("day(date) > 1").drop("campaign_id")
    )
    assert collect_sorted_rows(rolling_df) == [
        (day("04-07"), 7, 8, 1, 0, 8, 0),
        (day("04-07"), 28, 8, 1, 0, 8, 0),
        (day("04-08"), 7, 15, 0, 30, None, 2),
        (day("04-08"), 28, 16, 1, 30, 16, 30 / 16),
        (day("04-29"), 7, 29, 0, 0, None, 0),
        (day("04-29"), 28, 44, 0, 30, None, 30 / 44),
    ]


def test_leaderboard_breaks_ties_by_id_and_excludes_zero_spend(ask):
    spend_by_campaign = {"9": 1, "10": 1, "a": 2, "b": 3, "c": 4, "d": 5, "free": 0}
    leaderboard_df = ask(
        "campaign_leaderboard",
        [
            meta("04-20", "m", campaign_id, "n", spend)
            for campaign_id, spend in spend_by_campaign.items()
        ],
    )
    ranked_ids = [
        campaign_id
        for _, _, campaign_id in collect_sorted_rows(
            leaderboard_df, "side", "place", "campaign_id"
        )
    ]
    assert ranked_ids == ["10", "9", "a", "b", "c", "d", "c", "b", "a", "10"]


def test_hourly_performance_separates_repeated_dst_hour_and_excludes_non_tiktok_users(
    ask,
):
    rows = [tiktok(f"11-01 0{hour}:00", "t", "T", "n", "USD", hour) for hour in (5, 6)]
    rows += [
        event("1", "u", "install", "11-01 05:59", "T"),
        charge("t", 12, "11-01 06:30"),
    ]
    rows += [
        event("2", "u", "purchase", "11-01 06:00"),
        charge("o", 99, "11-01 06:30", "other"),
    ]
    rows += [event("3", "other", "install", "10-01 12:00", "M")]
    rows += [event("4", "other", "install", "11-01 05:30", "T")]
    repeated_local_hour = datetime(2026, 11, 1, 1)
    assert collect_sorted_rows(ask("tiktok_hourly_performance", rows)) == [
        (at("11-01 05:00"), repeated_local_hour, "T", 5, 1, 0, 0, 0, 0, 0, None, 0),
        (at("11-01 06:00"), repeated_local_hour, "T", 6, 0, 0, 1, 12, 0, 12, 6, 2),
    ]


def test_last_touch_is_latest_install_at_or_before_payment(ask):
    rows = [*CAMPAIGN_ROWS, event("1", "u", "install", "04-10 12:00", "M")]
    rows += [event("10", "u", "install", "04-20 12:00", "G")]
    rows += [event("9", "u", "install", "04-20 12:00")]
    charge_times = ["04-01 12:00", None, "04-20 11:59", "04-20 12:00"]
    rows += [
        charge(str(i), 2**i, timestamp) for i, timestamp in enumerate(charge_times)
    ]
    assert collect_sorted_rows(ask("last_touch_comparison", rows)) == [
        ("Social", "Search", 1, 8),
        ("Social", "Social", 3, 7),
    ]


def test_purchase_matches_nearest_charge_within_one_hour(ask):
    purchase_times = {
        "tie": "04-20 12:00",
        "edge": "04-20 13:30",
        "far": "04-20 13:31",
        "undated": None,
    }
    rows = [
        event(event_id, "u", "purchase", timestamp)
        for event_id, timestamp in purchase_times.items()
    ]
    rows += [charge("9", 1, "04-20 11:30"), charge("10", 2, "04-20 11:30")]
    rows += [
        charge("0", 3, "04-20 12:30"),
        transaction("r", "u", "refund", -1, "04-20 12:00"),
    ]
    assert collect_sorted_rows(
        ask("purchase_charge_matching", rows).drop("user_id", "event_at_utc")
    ) == [
        ("edge", "0", 3, -3600),
        ("far", None, None, None),
        ("tie", "10", 2, -1800),
        ("undated", None, None, None),
    ]


def test_billing_upsert_reports_outcome_per_transaction(ask):
    def make_charge_version(
        transaction_id: str, amount: int | None, load: int
    ) -> tuple:
        return transaction(
            transaction_id, "u", "charge", amount, "04-20 12:00", load=load
        )

    existing_rows = [
        make_charge_version(transaction_id, 9, 2)
        for transaction_id in ("absent", "older", "re-pulled", "restated")
    ]
    incoming_rows = [
        make_charge_version("new", 1, 3),
        make_charge_version("older", 1, 1),
        make_charge_version("re-pulled", 9, 3),
    ]
    incoming_lines = small_case.to_landed_lines(
        [*incoming_rows, make_charge_version("restated", None, 3)]
    )
    merged_df = ask("billing_upsert", existing_rows + incoming_lines)
    assert collect_sorted_rows(merged_df, *BILLING.key, "amount_usd", "outcome") == [
        ("absent", 9, "unchanged"),
        ("new", 1, "inserted"),
        ("older", 9, "unchanged"),
        ("re-pulled", 9, "unchanged"),
        ("restated", None, "updated"),
    ]


def test_model_contract_reports_schema_drift_without_raising(ask):
    rows = [account("m", "Social", "Meta"), meta("04-20", "m", "7.0", "n", 1)]
    spend_df = ask("spend_daily", [*rows, meta(None, "m", "7\xa0", "n", 1)])
    drifted_df = spend_df.selectExpr(
        "* EXCEPT (spend_usd, channel)", "1 AS spend_usd", "2 AS surplus"
    )
    assert collect_sorted_rows(
        MODEL_CONTRACTS["spend_daily"].violations(drifted_df)
    ) == [
        (None, "schema", 3),
        ("campaign_id", "clean_id", 2),
        ("platform", "allowed_values", 2),
        ("spend_date", "not_null", 1),
        ("spend_usd", "not_null", 0),
    ]


def test_linear_attribution_splits_revenue_across_installs_through_transaction_date(
    ask,
):
    rows = [
        *CAMPAIGN_ROWS,
        event("1", "u", "install", "04-01 12:00", "M"),
        event("2", "u", "install", "04-04 03:59", "G"),
        event("3", "u", "install", "04-04 04:00", "G"),
        event("4", "u", "install", None, "M"),
        event("5", "free", "install", "04-01 12:00"),
        charge("too early", 100, "03-31 12:00"),
        charge("one install", 5, "04-02 12:00"),
        charge("two installs", 8, "04-03 12:00"),
        transaction("three installs", "u", "refund", -3, "04-09 12:00"),
        charge("undated", 100, None),
        charge("no install", 100, "04-09 12:00", user="stranger"),
    ]
    assert collect_sorted_rows(ask("linear_attribution", rows)) == [
        (ORGANIC_CHANNEL, 1, 0, 0),
        ("Search", 2, 2, 1),
        ("Social", 1, 8, 8),
    ]


def test_time_to_purchase_right_censors_recent_users(ask):
    install_dates = {
        "fast": "04-01",
        "slow": "04-01",
        "never": "04-01",
        "recent": "04-09",
    }
    rows = [
        event(user, user, "install", f"{install_date} 12:00", "M")
        for user, install_date in install_dates.items()
    ]
    rows += [
        event("1", "fast", "purchase", "04-02 03:59"),
        event("2", "fast", "purchase", "04-10 12:00"),
        event("3", "slow", "purchase", "04-03 04:00"),
        event("4", "never", "purchase", "03-31 12:00"),
        event("5", "undated", "install", None, "M"),
    ]
    assert collect_sorted_rows(ask("time_to_purchase", CAMPAIGN_ROWS + rows)) == [
        ("Social", 0, 4, 1, 0.25),
        ("Social", 2, 2, 1, 0.625),
    ]


def test_revenue_movements_classify_payer_for_each_closed_month(ask):
    amounts_by_date = {
        "01-15": 10,
        "02-15": 10,
        "03-15": 12,
        "04-15": 7,
        "05-15": 0,
        "06-15": 4,
    }
    rows = [
        charge(charge_date, amount, f"{charge_date} 12:00")
        for charge_date, amount in amounts_by_date.items()
    ]
    rows += [
        event("1", "u", "install", "01-10 12:00", "M"),
        charge("still March", 3, "04-01 03:59"),
        transaction("no charge", "u", "refund", -10, "02-20 12:00"),
        charge("July is open", 1, "07-02 12:00", user="stranger"),
    ]
    assert collect_sorted_rows(ask("revenue_movements", CAMPAIGN_ROWS + rows)) == [
        (day("01-01"), "Social", "new", 1, 10),
        (day("02-01"), "Social", "steady", 1, 0),
        (day("03-01"), "Social", "expanded", 1, 5),
        (day("04-01"), "Social", "contracted", 1, -8),
        (day("05-01"), "Social", "churned", 1, -7),
        (day("06-01"), "Social", "reactivated", 1, 4),
    ]


def test_install_cost_bridge_separates_price_mix_and_turnover_effects(ask):
    campaigns_by_week = {
        "03-23": {"A": (2, 2), "B": (6, 2)},
        "03-30": {"A": (6, 2), "B": (10, 2)},
        "04-06": {"A": (9, 3), "B": (5, 1)},
        "04-13": {"A": (9, 3), "B": (5, 1), "C": (6, 0)},
    }
    rows = [event("organic", "organic", "install", "03-30 12:00")]
    for week_start, campaigns in campaigns_by_week.items():
        for campaign_id, (spend, installs) in campaigns.items():
            users = [f"{week_start} {campaign_id} {i}" for i in range(installs)]
            rows += [
                event(user, user, "install", f"{week_start} 12:00", campaign_id)
                for user in users
            ]
            rows.append(meta(week_start, "m", campaign_id, "n", spend))
    assert collect_sorted_rows(ask("install_cost_bridge", ACCOUNT_MAPPINGS + rows)) == [
        (day("03-30"), "Social", 2, 4, 2, 0, 0),
        (day("04-06"), "Social", 4, 3.5, 0, -0.5, 0),
        (day("04-13"), "Social", 3.5, 5, 0, 0, 1.5),
    ]
