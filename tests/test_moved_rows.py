"""Test that jobs rank, join and rewrite only the necessary rows of tables too big to broadcast."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adtally.models import attribution, touches
from adtally.models.graph import upstream_of
from adtally.operators import joins, shortlist
from adtally.operators.dedup import Precedence
from adtally.operators.shortlist import KeyHashFilter
from adtally.plans import barring, checks, erasure, upserts
from adtally.plans.barring import UserBlocklist
from adtally.plans.build import build_models, rebuild
from adtally.plans.upkeep import adopt, recompute_changed_days
from adtally.sources.feeds import BILLING, EVENTS
from adtally.storage import table as tables
from adtally.storage.scratch import Scratch
from adtally.storage.table import Layout, Table
from tests.builders import (
    event,
    make_df,
    google,
    meta,
    make_models,
    platform_total,
    rate,
    make_sources,
    transaction,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.stops import list_parquet_files, stopped_at

INSTALLS = [event(str(n), f"u{n}", "install", "04-20 12:00", "a") for n in range(20)]
REDELIVERED_INSTALL = event(
    "0", "u1", "install", "04-10 12:00", "b", received="04-21 12:00", load=2
)
NEW_USER_INSTALL = event("new", "newcomer", "install", "04-20 13:00", "c", load=2)


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a function, returning a list that records one argument's row count on each call."""

    def spy_on(target, name: str, arg_index: int = 0) -> list[int]:
        original, row_counts = getattr(target, name), []

        def wrapper(*args, **kwargs):
            row_counts.append(args[arg_index].count())
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return row_counts

    return spy_on


def assert_matches_full_build(warehouse, rows: list, *model_names: str) -> None:
    for name in model_names:
        assert_same_rows(warehouse[name], make_models(warehouse.spark, rows)[name])


@pytest.mark.parametrize(("most_keys", "unlisted"), [(2, [("once",)]), (1, [])])
def test_key_hash_filter_matches_null_keys_and_matches_all_rows_above_key_limit(
    spark, scratch, monkeypatch, most_keys, unlisted
):
    monkeypatch.setattr(shortlist, "MOST_KEYS", most_keys)
    df = make_df(spark, "id string", [(None,), ("twice",)] * 2 + [("once",)])
    duplicate_filter = KeyHashFilter.repeated(df, ["id"], scratch)
    assert collect_sorted_rows(duplicate_filter.unlisted(df)) == unlisted
    assert_same_rows(
        duplicate_filter.listed(df).union(duplicate_filter.unlisted(df)), df
    )


def test_upsert_ranks_only_duplicate_ids_and_recovers_from_interruption_before_append(
    spark, warehouse, scratch, rows_given_to
):
    build_models(warehouse, make_sources(spark, INSTALLS), ["events_clean"])
    incoming_df = make_sources(spark, [REDELIVERED_INSTALL, NEW_USER_INSTALL])[
        EVENTS.name
    ]
    ranked_counts = rows_given_to(Precedence, "winners", 1)
    with stopped_at(Table, "_write", when=lambda _table, _df, mode: mode == "append"):
        upserts.upsert_feed(warehouse, EVENTS, incoming_df, scratch)
    upserts.upsert_feed(warehouse, EVENTS, incoming_df, scratch)
    assert ranked_counts == [1, 1]
    assert_matches_full_build(
        warehouse, [*INSTALLS, REDELIVERED_INSTALL, NEW_USER_INSTALL], "events_clean"
    )


def test_only_blocked_user_rows_are_joined_to_blocklist_digests(spark, rows_given_to):
    blocklist = UserBlocklist.requested(
        make_df(spark, "user_id string", [("u0",), (None,)])
    )
    retained_rows = [*INSTALLS[1:], event("x", None, "install", None)]
    joined_counts = rows_given_to(barring, "lookup_join")
    filtered_df = blocklist.rows_outside(
        make_sources(spark, [INSTALLS[0], *retained_rows])[EVENTS.name], EVENTS
    )
    assert joined_counts == [1]
    assert_same_rows(filtered_df, make_sources(spark, retained_rows)[EVENTS.name])


def test_rollback_ranks_only_rolled_back_ids(spark, warehouse, scratch, rows_given_to):
    build_models(
        warehouse,
        make_sources(spark, [*INSTALLS, REDELIVERED_INSTALL]),
        ["events_clean"],
    )
    rolled_back_df = warehouse.model("events_clean").read().where("event_id = '0'")
    remaining_df = make_sources(spark, INSTALLS)[EVENTS.name]
    ranked_counts = rows_given_to(Precedence, "winners", 1)
    upserts.roll_back_clean_rows(
        warehouse, EVENTS, rolled_back_df, remaining_df, scratch
    )
    assert ranked_counts == [1]
    assert_matches_full_build(warehouse, INSTALLS, "events_clean")


def test_erasure_restores_superseded_row_without_ranking_all_rows(
    spark, warehouse, rows_given_to
):
    sources = make_sources(spark, [*INSTALLS, REDELIVERED_INSTALL])
    build_models(warehouse, sources, ["events_clean"])
    blocklist = UserBlocklist.requested(make_df(spark, "user_id string", [("u1",)]))
    ranked_counts = rows_given_to(Precedence, "winners", 1)
    erasure.erase_from_models(warehouse, blocklist.removed_from(sources))
    assert ranked_counts == [0]
    assert_matches_full_build(warehouse, [INSTALLS[0], *INSTALLS[2:]], "events_clean")


def test_first_touch_merge_ranks_only_users_with_multiple_candidates(
    spark, warehouse, scratch, rows_given_to
):
    existing_rows = [*INSTALLS, event("again", "u0", "install", "04-21 12:00", "d")]
    build_models(
        warehouse, make_sources(spark, existing_rows), upstream_of(["first_touch"])
    )
    # Simulate a killed append that left uncommitted output from a completed task.
    events_table = warehouse.model("events_clean")
    uncommitted_path = Path(
        events_table.path, "_temporary/0/task_1_0001_m_000000/event_date=2026-04-20"
    )
    events_table.read().write.parquet(str(uncommitted_path))
    ranked_counts = rows_given_to(touches, "_earliest")
    incoming_df = make_sources(spark, [REDELIVERED_INSTALL, NEW_USER_INSTALL])[
        EVENTS.name
    ]
    upserts.merge_first_touch(warehouse, incoming_df, scratch)
    assert ranked_counts == [3]
    assert_matches_full_build(
        warehouse,
        [*existing_rows, REDELIVERED_INSTALL, NEW_USER_INSTALL],
        "events_clean",
        "first_touch",
    )


def test_build_ranks_only_rows_with_duplicate_keys(spark, warehouse, rows_given_to):
    event_counts = rows_given_to(Precedence, "winners", 1)
    install_counts = rows_given_to(touches, "_earliest")
    rows = [*INSTALLS, REDELIVERED_INSTALL]
    build_models(warehouse, make_sources(spark, rows), upstream_of(["first_touch"]))
    assert (event_counts, install_counts) == ([2], [2])
    assert_matches_full_build(warehouse, rows, "events_clean", "first_touch")


@pytest.mark.parametrize(("days", "shuffles"), [("id DIV 40", []), ("id % 2", [80])])
def test_raw_history_is_shuffled_only_if_not_clustered_by_date(
    spark, warehouse, rows_given_to, days, shuffles
):
    load_date_expr = f"date_add(DATE '2026-04-20', int({days})) AS load_date"
    df = spark.range(0, 80, 1, 8).selectExpr("id", load_date_expr)
    shuffled_counts = rows_given_to(Layout, "by_day", 1)
    warehouse.source(EVENTS.name).overwrite(df)
    assert shuffled_counts == shuffles
    assert_same_rows(warehouse[EVENTS.name], df)


def test_fixed_input_is_computed_once(spark, warehouse, monkeypatch):
    rates_df = make_models(spark, [rate("04-20", "EUR", 2)])["forex_rates_clean"]
    plans = []
    original_write = type(rates_df).write

    def write_spy(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_write.fget(df)

    monkeypatch.setattr(type(rates_df), "write", property(write_spy))
    adopt(warehouse, "forex_rates_clean", rates_df)
    assert sum("row_number" in plan for plan in plans) == 1
    assert_same_rows(warehouse["forex_rates_clean"], rates_df)


def test_build_joins_first_touch_once_for_both_aggregates(
    spark, warehouse, rows_given_to
):
    rows = [*INSTALLS, transaction("t", "u3", "charge", 5, "04-21 12:00")]
    joined_counts = rows_given_to(attribution, "credited_totals", 1)
    build_models(
        warehouse, make_sources(spark, rows), ["events_daily", "revenue_daily"]
    )
    assert joined_counts == [20]
    assert_matches_full_build(warehouse, rows, "events_daily", "revenue_daily")


def test_timestamps_are_written_as_int64_and_readable_alongside_int96(
    spark, warehouse, request
):
    def get_timestamp_types() -> set[str]:
        schemas = [
            pq.read_metadata(table.path / file).schema
            for file in list_parquet_files(table.path)
        ]
        return {
            c.physical_type
            for schema in schemas
            for c in schema
            if c.name.endswith("_utc")
        }

    table = warehouse.source(EVENTS.name)
    conf_key = "spark.sql.parquet.outputTimestampType"
    table.overwrite(make_sources(spark, INSTALLS)[EVENTS.name])
    assert get_timestamp_types() == {"INT64"}
    assert spark.conf.get(conf_key, None) is None
    spark.conf.set(conf_key, "INT96")
    request.addfinalizer(lambda: spark.conf.unset(conf_key))
    table.append(make_sources(spark, [NEW_USER_INSTALL])[EVENTS.name])
    assert get_timestamp_types() == {"INT64", "INT96"}
    assert_same_rows(
        table.read(), make_sources(spark, [*INSTALLS, NEW_USER_INSTALL])[EVENTS.name]
    )


def test_builds_before_and_after_erasure_preaggregate_only_high_volume_users(
    spark, warehouse, monkeypatch, rows_given_to
):
    monkeypatch.setattr(joins, "FEW_ROWS", 3)
    retained_rows = [
        *INSTALLS[1:],
        *(transaction(f"busy{n}", "u1", "charge", 5, "04-21 12:00") for n in range(4)),
        *(transaction(f"pair{n}", "u2", "refund", -2, "04-21 12:00") for n in range(2)),
        event("trial", "u2", "trial_start", "04-21 12:00"),
        transaction("blank", "u3", "charge", None, "04-19 12:00"),
        transaction("ownerless", None, "charge", 7, "04-21 12:00"),
    ]
    erased_rows = [INSTALLS[0], transaction("erased", "u0", "charge", 9, "04-20 12:00")]
    sources = make_sources(spark, retained_rows + erased_rows)
    preaggregated_counts = rows_given_to(attribution, "_per_user")
    build_models(warehouse, sources, upstream_of(["events_daily", "revenue_daily"]))
    blocklist = UserBlocklist.requested(make_df(spark, "user_id string", [("u0",)]))
    impact_df = erasure.erase_from_models(warehouse, blocklist.removed_from(sources))
    assert preaggregated_counts == [4, 4]
    assert collect_sorted_rows(
        impact_df, "campaign_id", "installs_lost", "net_revenue_lost"
    ) == [("a", 1, 9)]
    assert_matches_full_build(warehouse, retained_rows, "events_daily", "revenue_daily")


@pytest.mark.parametrize(("most_keys", "lookups"), [(2, 0), (0, 3)])
def test_merge_derives_partitions_from_duplicate_ids_unless_above_key_limit(
    spark, warehouse, scratch, monkeypatch, rows_given_to, most_keys, lookups
):
    build_models(warehouse, make_sources(spark, INSTALLS), upstream_of(["first_touch"]))
    monkeypatch.setattr(shortlist, "MOST_KEYS", most_keys)
    lookup_row_counts = rows_given_to(Table, "days_with", 2)
    incoming_df = make_sources(spark, [REDELIVERED_INSTALL, NEW_USER_INSTALL])[
        EVENTS.name
    ]
    upserts.merge_first_touch(warehouse, incoming_df, scratch)
    assert len(lookup_row_counts) == lookups
    assert_matches_full_build(
        warehouse,
        [*INSTALLS, REDELIVERED_INSTALL, NEW_USER_INSTALL],
        "events_clean",
        "first_touch",
    )


def test_keys_with_truncated_hash_collisions_are_ranked_and_all_retained(
    spark, warehouse, scratch, monkeypatch, rows_given_to
):
    monkeypatch.setattr(shortlist, "SEARCHED_BITS", 2**4 - 1)
    ranked_counts = rows_given_to(Precedence, "winners", 1)
    build_models(warehouse, make_sources(spark, INSTALLS), upstream_of(["first_touch"]))
    assert 0 < ranked_counts[0] < len(INSTALLS)
    incoming_df = make_sources(spark, [REDELIVERED_INSTALL, NEW_USER_INSTALL])[
        EVENTS.name
    ]
    upserts.merge_first_touch(warehouse, incoming_df, scratch)
    assert_matches_full_build(
        warehouse,
        [*INSTALLS, REDELIVERED_INSTALL, NEW_USER_INSTALL],
        "events_clean",
        "first_touch",
    )


def test_recompute_after_upsert_does_not_preaggregate_low_volume_users(
    spark, warehouse, scratch, rows_given_to
):
    aggregate_models = ["events_daily", "revenue_daily"]
    build_models(
        warehouse, make_sources(spark, INSTALLS), upstream_of(aggregate_models)
    )
    incoming_rows = [
        NEW_USER_INSTALL,
        transaction("t", "newcomer", "charge", 5, "04-21 12:00", load=2),
    ]
    for feed in (EVENTS, BILLING):
        upserts.upsert_feed(
            warehouse, feed, make_sources(spark, incoming_rows)[feed.name], scratch
        )
    preaggregated_counts = rows_given_to(attribution, "_per_user")
    recompute_changed_days(warehouse)
    assert preaggregated_counts == [0]
    assert_matches_full_build(warehouse, [*INSTALLS, *incoming_rows], *aggregate_models)


def test_aggregate_rebuild_does_not_preaggregate_low_volume_users(
    spark, warehouse, rows_given_to
):
    rows = [
        *INSTALLS,
        *(transaction(txn_id, "u3", "charge", 5, "04-21 12:00") for txn_id in "st"),
    ]
    aggregate_models = ["events_daily", "revenue_daily"]
    build_models(warehouse, make_sources(spark, rows), upstream_of(aggregate_models))
    preaggregated_counts = rows_given_to(attribution, "_per_user")
    rebuild(warehouse, make_sources(spark, []), aggregate_models)
    assert preaggregated_counts == [0]
    assert_matches_full_build(warehouse, rows, *aggregate_models)


@pytest.mark.parametrize(
    ("name", "spent"),
    [
        (
            "meta_spend_clean",
            lambda date, key, amount, load: meta(
                date, "m", key, "x", amount, load=load
            ),
        ),
        (
            "google_spend_clean",
            lambda date, key, amount, load: google(
                date, "g", key, "x", amount, load=load
            ),
        ),
        (
            "platform_totals_clean",
            lambda date, key, amount, load: platform_total(
                date, "meta", amount, key, load=load
            ),
        ),
    ],
)
def test_build_ranks_only_restated_spend(spark, warehouse, rows_given_to, name, spent):
    initial_rows = [spent("04-20", str(n), 5, 1) for n in range(20)]
    rows = [*initial_rows, spent("04-20", "0", 3, 2), *[spent(None, None, 7, 1)] * 2]
    ranked_counts = rows_given_to(Precedence, "winners", 1)
    build_models(warehouse, make_sources(spark, rows), [name])
    assert ranked_counts == [4]
    assert_matches_full_build(warehouse, rows, name)


def test_id_counts_limit_input_split_size_to_fit_in_memory(spark, warehouse, scratch):
    def record_split_size(target, _df) -> bool:
        split_sizes[target.path] = spark.conf.get("spark.sql.files.maxPartitionBytes")
        return True

    models = make_models(spark, INSTALLS)
    split_sizes = {}
    with stopped_at(Scratch, "materialize", when=record_split_size):
        KeyHashFilter.repeated(models[EVENTS.name], ["event_id"], scratch)
    with stopped_at(Table, "overwrite", when=record_split_size):
        checks.finish_run(warehouse, models)
    assert (
        split_sizes[scratch.path]
        == split_sizes[warehouse.table("checks", "data_tests").path]
        == "16m"
    )


def test_stored_install_counts_bypass_attribution_join(spark, warehouse, rows_given_to):
    rows = [
        *INSTALLS,
        event("nameless", None, "install", "04-20 12:00", "a"),
        event("timeless", "organic", "install", None),
        event("trial", "u2", "trial_start", "04-20 13:00"),
        *(
            transaction(f"t{user}", user, "charge", 5, None)
            for user in ("organic", "x", None)
        ),
        transaction("blank", "u3", "charge", None, "04-20 12:00"),
    ]
    aggregate_models = ["events_daily", "revenue_daily"]
    with_installs_counts = rows_given_to(attribution, "_with_installs")
    build_models(warehouse, make_sources(spark, rows), upstream_of(aggregate_models))
    assert with_installs_counts == []
    assert_matches_full_build(warehouse, rows, *aggregate_models)
