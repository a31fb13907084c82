"""Test which data the warehouse jobs rewrite, and that the jobs are idempotent and restartable."""

from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adtally.analytics.labels import account_map_history
from adtally.models.graph import MODELS, REPORT, upstream_of
from adtally.operators.assertions import CheckFailed
from adtally.plans import (
    checks,
    daily,
    dictionaries,
    erasure,
    ingest,
    refresh,
    rollback,
    upserts,
)
from adtally.plans.build import build_models, rebuild
from adtally.plans.warehouse import CHECKS, Warehouse
from adtally.quality.data_tests import run_data_tests
from adtally.settings import Settings
from adtally.sources.feeds import ACCOUNT_MAP, BILLING, EVENTS, FOREX, META, USER_FEEDS
from adtally.sources.records import read_feed_lines
from adtally.sources.tables import read_table
from adtally.storage.table import Table
from tests import small_case
from tests.builders import (
    account,
    at,
    day,
    event,
    make_file_path,
    make_df,
    google,
    landed,
    make_lines_df,
    meta,
    make_models,
    rate,
    snapshot,
    make_sources,
    transaction,
    write_files,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.stops import targets_table, rewritten_folders, stopped_at

LATE_ROWS = [
    event("e0", "u1", "install", "04-01 12:00", "301", load=5),
    event("e6", "u4", "install", "04-20 14:00", "101", received="04-25 00:00", load=5),
    transaction("b1", "u1", "charge", 70, "04-19 15:00", load=5),
    meta("04-22", "m1", "101", "Renamed", 5, load=5),
]


def test_daily_runs_match_full_build_after_interruption(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    now = at("04-26 07:00")
    dictionaries.load_account_map(
        warehouse, make_sources(spark, small_case.ROWS)[ACCOUNT_MAP]
    )
    first_run = daily.daily_run(
        warehouse,
        write_files(landing_dir, small_case.to_landed_lines(small_case.ROWS)),
        now,
    )
    assert collect_sorted_rows(first_run.report) == small_case.REPORT_ROWS
    assert "feed forex_rates is stale (error)" in first_run.problems
    assert "test spend_reconciles failed 1 times" in first_run.problems

    write_files(landing_dir, small_case.to_landed_lines(LATE_ROWS))
    with rewritten_folders(warehouse.model("events_clean").path) as rewritten:
        with stopped_at(Table, "apply", when=targets_table("events_clean")):
            daily.daily_run(warehouse, str(landing_dir), now)
        daily.daily_run(warehouse, str(landing_dir), now)
    assert rewritten == {"event_date=2026-04-01", "event_date=2026-04-20"}
    expected = make_models(spark, small_case.ROWS + LATE_ROWS)
    for name in (EVENTS.name, *MODELS):
        assert_same_rows(warehouse[name], expected[name])
    assert_same_rows(
        warehouse.table(CHECKS, "data_tests").read(), run_data_tests(expected)
    )


def build_warehouse(warehouse: Warehouse, rows: list) -> None:
    sources = make_sources(warehouse.spark, rows)
    warehouse.source(ACCOUNT_MAP).overwrite(sources[ACCOUNT_MAP])
    with warehouse.building(in_full=True):
        build_models(warehouse, ingest.import_history(warehouse, sources))
    checks.mark_files_processed(warehouse)


def test_new_loads_and_account_map_recompute_only_affected_partitions(spark, warehouse):
    build_warehouse(warehouse, small_case.ROWS)
    new_rows = [rate("04-21", "EUR", 2, load=3)]
    new_rows += [transaction("b6", "u2", "charge", 1, "04-23 12:00", load=3)]
    with rewritten_folders(
        f"{warehouse.folder.path}/intermediate", depth=2
    ) as rewritten:
        for _ in range(2):
            ingest.append_history(
                warehouse, make_sources(spark, new_rows), [FOREX, BILLING]
            )
        daily.merge_new_loads(warehouse)
    forex_dependents = ("tiktok_spend_usd", "spend_daily", "spend_reconciliation")
    assert rewritten == {
        "revenue_daily/transaction_date=2026-04-23",
        *(f"{name}/spend_date=2026-04-21" for name in forex_dependents),
    }
    rows = [account("m1", "Meta B", "meta"), *small_case.ROWS[1:], *new_rows]
    dictionaries.load_account_map(warehouse, make_sources(spark, rows)[ACCOUNT_MAP])
    daily.merge_new_loads(warehouse)
    for name in (BILLING.name, REPORT):
        assert_same_rows(warehouse[name], make_models(spark, rows)[name])


def test_rollback_restores_older_rows_and_prevents_reingestion(spark, warehouse):
    feeds = [EVENTS.name, BILLING.name, META.name]
    with pytest.raises(ValueError):
        rollback.roll_back_loads(warehouse, feeds, day("04-26"), None)
    assert not warehouse.folder.exists()

    build_warehouse(warehouse, small_case.ROWS + LATE_ROWS)
    with rewritten_folders(warehouse.folder.path, depth=2) as rewritten:
        with stopped_at(Table, "apply", when=targets_table("events_clean")):
            rollback.roll_back_loads(warehouse, feeds, day("04-25"), day("04-26"))
        rollback.finish_pending_rollback(warehouse)
    assert not any("google" in table or "tiktok" in table for table in rewritten)
    assert collect_sorted_rows(warehouse[REPORT]) == small_case.REPORT_ROWS
    for ingest_fn in (
        ingest.append_history,
        ingest.import_history,
        ingest.append_history,
    ):
        ingest_fn(warehouse, make_sources(spark, small_case.ROWS + LATE_ROWS), [EVENTS])
        assert_same_rows(
            warehouse[EVENTS.name], make_sources(spark, small_case.ROWS)[EVENTS.name]
        )


def test_warehouse_persists_settings_and_build_status(spark, tmp_path):
    tokyo_settings = Settings(zone="Asia/Tokyo")
    with Warehouse(spark, str(tmp_path), tokyo_settings).building(in_full=True):
        assert not Warehouse(spark, str(tmp_path)).is_fully_built()
    assert Warehouse(spark, str(tmp_path)).settings == tokyo_settings
    assert Warehouse(spark, str(tmp_path)).is_fully_built()
    assert not Warehouse(spark, str(tmp_path), Settings()).is_fully_built()


def test_no_file_is_ingested_twice(spark, warehouse):
    def make_load_lines(load_number: int) -> list:
        rate_lines = landed(
            make_file_path(FOREX, load_number),
            "date",
            "2026-04-20",
            "2026-04-20",
            "broken",
        )
        return rate_lines + landed(make_file_path(EVENTS, load_number), "event_id", "1")

    ingest.ingest_lines(warehouse, make_lines_df(spark, make_load_lines(1)))
    both_loads_df = make_lines_df(spark, make_load_lines(1) + make_load_lines(2))
    with stopped_at(Table, "append", when=targets_table("ingested_files")):
        ingest.ingest_lines(warehouse, both_loads_df)
    # Simulate a killed append that left uncommitted output from a completed task.
    uncommitted_df = warehouse[FOREX.name].where("load_date = '2026-04-23'").coalesce(1)
    uncommitted_df.write.parquet(
        f"{warehouse.source(FOREX.name).path}/_temporary/0/task_1_0001_m_000000"
    )
    for _ in range(2):
        ingest.ingest_lines(warehouse, both_loads_df)
    counts = collect_sorted_rows(
        ingest.count_rows_by_load(warehouse), "feed", "accepted", "rejected"
    )
    assert counts == [(EVENTS.name, 1, 0)] * 2 + [(FOREX.name, 2, 1)] * 2


def test_empty_files_are_recorded_and_late_files_require_full_scan(warehouse, tmp_path):
    rows = [
        line
        for load in (1, 2)
        for line in landed(make_file_path(FOREX, load), "date", "2026-04-20")
    ]
    landing_dir = write_files(tmp_path / "a + b%20", rows)
    Path(landing_dir, make_file_path(FOREX, 2, "no bytes")).touch()
    ingest.ingest_landing_zone(warehouse, landing_dir, since=day("04-23"))
    recent_files = [
        (make_file_path(FOREX, 2), 1),
        (make_file_path(FOREX, 2, "no bytes"), 0),
    ]
    assert (
        collect_sorted_rows(
            warehouse.ingested_files().read(), "data_source", "accepted"
        )
        == recent_files
    )
    ingest.ingest_landing_zone(warehouse, landing_dir)
    assert warehouse.ingested_files().read().count() == 3


def test_json_object_amount_does_not_overwrite_existing_charge(
    spark, warehouse, scratch
):
    existing_rows = [transaction("t", "u", "charge", 9, "04-20 12:00")]
    build_models(warehouse, make_sources(spark, existing_rows), ["billing_clean"])
    lines = landed(
        make_file_path(BILLING, 2),
        '{"transaction_id": "t", "amount_usd": {"value": 9}}',
    )
    incoming_df = read_feed_lines(make_lines_df(spark, lines), BILLING)
    upserts.upsert_feed(warehouse, BILLING, incoming_df, scratch)
    assert collect_sorted_rows(warehouse["billing_clean"], "amount_usd") == [(9,)]


def test_out_of_order_upserts_keep_rows_from_latest_load(spark, warehouse, scratch):
    loads = {
        load: [
            transaction("moves", "u", "charge", load, f"04-0{load} 12:00", load=load),
            transaction(None, "u", "charge", load, None, load=load),
            transaction(f"only{load}", "u", "charge", 1, "04-10 12:00", load=load),
        ]
        for load in (1, 2, 3)
    }
    build_models(warehouse, make_sources(spark, loads[2]), ["billing_clean"])
    for load in (3, 1, 3):
        incoming_df = make_sources(spark, loads[load])[BILLING.name]
        changes_df = upserts.upsert_feed(warehouse, BILLING, incoming_df, scratch)
    assert changes_df.isEmpty()
    expected_df = make_models(spark, loads[1] + loads[2] + loads[3])["billing_clean"]
    assert_same_rows(warehouse["billing_clean"], expected_df)


def test_stale_export_in_newer_load_does_not_rewrite_partition(
    spark, warehouse, scratch
):
    existing_rows = [
        meta(date, "m", "1", "n", 1) for date in ("04-19", "04-20", "04-21")
    ]
    build_models(warehouse, make_sources(spark, existing_rows), ["meta_spend_clean"])
    incoming_rows = [
        meta("04-19", "m", "1", "n", 2, exported="04-20 06:00", load=2),
        meta("04-20", "m", "1", "n", 3, load=2),
    ]
    with rewritten_folders(warehouse.model("meta_spend_clean").path) as rewritten:
        upserts.upsert_feed(
            warehouse, META, make_sources(spark, incoming_rows)[META.name], scratch
        )
    assert collect_sorted_rows(warehouse["meta_spend_clean"], "spend_usd") == [
        (1,),
        (1,),
        (3,),
    ]
    assert rewritten == {"spend_date=2026-04-20"}


def test_retracted_first_install_falls_back_to_next_install(
    spark, warehouse, scratch, either_join
):
    existing_rows = [
        event("1", "twice", "install", "04-01 12:00", "first"),
        event("2", "twice", "install", "04-02 12:00", "second"),
        event("3", None, "install", "04-02 12:00", "only"),
    ]
    redelivered_rows = [
        event("1", "twice", "purchase", "04-01 12:00", received="04-09 12:00"),
        event("3", "named", "install", "04-02 12:00", "only", received="04-09 12:00"),
    ]
    build_models(
        warehouse, make_sources(spark, existing_rows), upstream_of(["first_touch"])
    )
    changes_df = upserts.merge_first_touch(
        warehouse, make_sources(spark, redelivered_rows)[EVENTS.name], scratch
    )
    assert [
        row[:4]
        for row in collect_sorted_rows(upserts.get_reattributed_users(changes_df))
    ] == [
        (None, "deleted", "only", None),
        ("named", "inserted", None, "only"),
        ("twice", "updated", "first", "second"),
    ]
    assert_same_rows(
        warehouse["first_touch"],
        make_models(spark, existing_rows + redelivered_rows)["first_touch"],
    )


def test_interrupted_merge_can_restart_with_additional_loads(spark, warehouse, scratch):
    def merge_events(rows: list) -> None:
        upserts.merge_first_touch(
            warehouse, make_sources(spark, rows)[EVENTS.name], scratch
        )

    build_models(warehouse, make_sources(spark, []), upstream_of(["first_touch"]))
    incoming_rows = [event("1", "mistaken", "install", "04-01 12:00")]
    with stopped_at(Table, "apply", when=targets_table("events_clean")):
        merge_events(incoming_rows)
    merge_events(
        [*incoming_rows, event("1", "right", "install", "04-01 12:00", load=2)]
    )
    assert collect_sorted_rows(warehouse["first_touch"], "user_id") == [("right",)]


def test_refresh_rewrites_only_date_range_and_lookback(spark, warehouse):
    old_rows = [
        google(date, "g", "1", "old", 1_000_000)
        for date in ("04-10", "04-17", "04-21", None)
    ]
    old_rows.append(event("1", "u", "install", "04-20 12:00"))
    new_rows = [
        google(date, "g", "1", "new", 2_000_000, load=2)
        for date in ("04-10", "04-17", "04-21")
    ]
    new_rows.append(event("1", "u", "install", "04-25 12:00", load=2))
    warehouse.model(REPORT).overwrite(make_models(spark, old_rows)[REPORT])
    with rewritten_folders(warehouse.model(REPORT).path) as rewritten:
        with stopped_at(Table, "_write_partitions"):
            refresh.refresh_report(
                warehouse,
                make_models(spark, old_rows + new_rows),
                day("04-20"),
                day("04-20"),
            )
        refresh.refresh_report(
            warehouse,
            make_models(spark, old_rows + new_rows),
            day("04-20"),
            day("04-20"),
        )
    assert rewritten == {"date=2026-04-17", "date=2026-04-20"}
    assert collect_sorted_rows(
        warehouse[REPORT], "date", "campaign_name", "spend_usd"
    ) == [
        (None, "old", 1),
        (day("04-10"), "old", 1),
        (day("04-17"), "new", 2),
        (day("04-21"), "old", 1),
    ]


@pytest.mark.parametrize(
    ("start", "end"), [(None, "04-20"), ("04-20", None), ("04-21", "04-20")]
)
def test_refresh_with_invalid_date_range_fails_before_writing(
    spark, warehouse, start, end
):
    with pytest.raises(ValueError):
        refresh.refresh_report(warehouse, make_models(spark, []), day(start), day(end))
    assert not warehouse.folder.exists()


def test_partial_run_reports_late_feed(spark, warehouse):
    rows = [*small_case.ROWS, google("04-21", "0071", "301", "Search", 1, load=2)]
    result = refresh.partial_run(
        warehouse, make_sources(spark, rows), at("04-22 06:00")
    )
    assert result.problems == ["google spend for 2026-04-21 is late"]
    missing_feeds = set(collect_sorted_rows(result.report, "date", "missing_feeds"))
    assert missing_feeds == {(day("04-20"), ""), (day("04-21"), "google")}


def test_selective_rebuild_leaves_other_models_unchanged(spark, warehouse):
    build_models(warehouse, make_sources(spark, small_case.ROWS))
    for model in MODELS.values():
        assert spark.catalog.tableExists(f"{model.layer}_{model.name}")
    with rewritten_folders(warehouse.folder.path, depth=2) as rewritten:
        rebuild(
            warehouse, make_sources(spark, small_case.ROWS + LATE_ROWS), [BILLING.name]
        )
    assert rewritten == {
        "prep/billing_clean",
        "intermediate/revenue_daily",
        f"mart/{REPORT}",
    }
    late_billing_rows = [row for row in LATE_ROWS if row[0] == BILLING.name]
    assert_same_rows(
        warehouse[REPORT],
        make_models(spark, small_case.ROWS + late_billing_rows)[REPORT],
    )


def find_files_containing(folder: str, text: str) -> list[Path]:
    files = Path(folder).rglob("*.parquet")
    return [
        file for file in files if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_removes_user_from_all_files_and_restores_superseded_row(
    spark, warehouse
):
    rows = [
        event("1", "kept", "install", "04-20 12:00", "a", load=2),
        event(
            "1", "leaver", "install", "04-20 12:00", "b", received="04-21 12:00", load=3
        ),
        event("2", "expired", "purchase", "04-20 12:00", load=1),
        transaction("t", "leaver", "charge", 5, "04-20 12:00", load=1),
        transaction("n", None, "charge", 5, "04-20 12:00", load=2),
    ]
    # These lines are deliberately truncated so that they are quarantined.
    truncated_lines = landed(
        make_file_path(BILLING, 2, "cut"),
        '{"user_id": "leaver", "am',
        '{"user_id": "kept", "am',
    )
    ingest.ingest_lines(
        warehouse,
        make_lines_df(spark, small_case.to_landed_lines(rows) + truncated_lines),
    )
    build_models(
        warehouse, warehouse.sources(), upstream_of(["events_daily", "revenue_daily"])
    )
    requests_df = make_df(spark, "user_id string", [("leaver",), ("leaver",), (None,)])

    with rewritten_folders(warehouse.source(EVENTS.name).path) as rewritten:
        erasure.erase_users(warehouse, requests_df, keep_since=day("04-23"))
    assert rewritten == {"load_date=2026-04-22", "load_date=2026-04-24"}
    assert collect_sorted_rows(warehouse.table(CHECKS, "erasure_audit").read()) == [
        (EVENTS.name, day("04-22"), 1, 0, 1, 0),
        (EVENTS.name, day("04-23"), 1, 0, 0, 1),
        (EVENTS.name, day("04-24"), 1, 1, 0, 0),
        (BILLING.name, day("04-22"), 1, 1, 0, 0),
        (BILLING.name, day("04-23"), 1, 0, 0, 1),
    ]
    assert collect_sorted_rows(warehouse.table(CHECKS, "erasure_impact").read()) == [
        (day("04-20"), "a", -1, 0, 0, 0),
        (day("04-20"), "b", 1, 0, 0, 5),
    ]
    assert find_files_containing(warehouse.folder.path, "leaver") == []
    assert warehouse.quarantine().read().count() == 1
    with rewritten_folders(warehouse.source(EVENTS.name).path) as rewritten:
        erasure.erase_from_feeds(warehouse, requests_df, keep_since=day("04-23"))
    assert not rewritten


def test_erasure_removes_data_staged_by_interrupted_run(spark, warehouse, either_join):
    rows = [
        event(user, user, "install", "04-20 12:00")
        for user in ("first", "second", "kept")
    ]
    ingest.import_history(warehouse, make_sources(spark, rows), USER_FEEDS)
    with stopped_at(Table, "_write_partitions"):
        erasure.erase_from_feeds(
            warehouse, make_df(spark, "user_id string", [("first",)])
        )
    requests_df = make_df(spark, "user_id string", [("first",), ("second",)])
    audit_df = erasure.erase_from_feeds(warehouse, requests_df)
    assert collect_sorted_rows(audit_df) == [(EVENTS.name, day("04-22"), 3, 2, 0, 1)]
    assert collect_sorted_rows(warehouse[EVENTS.name], "user_id") == [("kept",)]
    assert find_files_containing(warehouse.folder.path, "second") == []


def test_erasure_preserves_audits_across_repeated_interruptions(spark, warehouse):
    rows = [
        event(user, user, "install", "04-20 12:00", "a") for user in ("leaver", "kept")
    ]
    history = ingest.import_history(warehouse, make_sources(spark, rows), USER_FEEDS)
    build_models(warehouse, history, upstream_of(["events_daily", "revenue_daily"]))
    requests_df = make_df(spark, "user_id string", [("leaver",)])
    for table in ("erasure_audit", "erasure_impact", "erasure_by_file"):
        with stopped_at(Table, "overwrite", when=targets_table(table)):
            erasure.erase_users(warehouse, requests_df)
    erasure.erase_users(warehouse, requests_df)

    def read_audit(name: str) -> list[tuple]:
        return collect_sorted_rows(warehouse.table(CHECKS, name).read())

    assert read_audit("erasure_audit") == [(EVENTS.name, day("04-22"), 2, 1, 0, 1)]
    assert read_audit("erasure_impact") == [(day("04-20"), "a", 1, 0, 0, 0)]
    affected_tables = (EVENTS.name, "events_clean", "first_touch")
    assert read_audit("erasure_by_file") == [
        (name, make_file_path(EVENTS), 2, 1) for name in affected_tables
    ]


def test_loading_invalid_account_map_overwrites_table_then_raises(spark, warehouse):
    valid_df = make_sources(spark, [account("1", "Search", "google")])[ACCOUNT_MAP]
    assert dictionaries.load_account_map(warehouse, valid_df).isEmpty()
    invalid_sources = make_sources(
        spark, [account("007", None, "metaa"), account("007", "", "meta")]
    )
    with pytest.raises(CheckFailed) as exc_info:
        dictionaries.load_account_map(warehouse, invalid_sources[ACCOUNT_MAP])
    assert_same_rows(warehouse[ACCOUNT_MAP], invalid_sources[ACCOUNT_MAP])
    assert collect_sorted_rows(exc_info.value.findings) == [
        ("account_repeated", "007", 2),
        ("channel_null", "007", 1),
        ("platform_unknown", "metaa", 1),
    ]


def test_incremental_and_replayed_snapshots_produce_full_history(
    spark, warehouse, messy_dir
):
    snapshots_df = read_table(spark, messy_dir, "account_map_snapshots").where(
        "day(snapshot_date) < 15"
    )
    dates = [
        row[0]
        for row in collect_sorted_rows(snapshots_df.select("snapshot_date").distinct())
    ]
    for date in [*dates, dates[-1], dates[1]]:
        history_df = dictionaries.apply_map_snapshots(
            warehouse, snapshots_df.where(f"snapshot_date = '{date}'")
        )
    assert_same_rows(history_df, account_map_history(snapshots_df))


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_snapshot_history_is_independent_of_arrival_order(spark, warehouse, order):
    weeks = ["04-06", "04-13", "04-20"]
    for week in order:
        rows = [
            snapshot(weeks[week], channels, channels[week])
            for channels in ("ABA", "ABC")
        ]
        incoming_df = make_sources(spark, rows)["account_map_snapshots"]
        history_df = dictionaries.apply_map_snapshots(warehouse, incoming_df)
    assert collect_sorted_rows(
        history_df, "account_id", "valid_from", "valid_to", "channel", "is_current"
    ) == [
        (channels, day(start), day(end), channel, end is None)
        for channels in ("ABA", "ABC")
        for start, end, channel in zip(weeks, [*weeks[1:], None], channels)
    ]
