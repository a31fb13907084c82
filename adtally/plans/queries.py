"""Dry runs of the warehouse jobs over a folder of Parquet input tables.

Each dry run populates a temporary warehouse, runs the production job on it and returns the output.
This previews the effect of a merge, refresh or erasure without modifying existing data.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from adtally.analytics import sketches
from adtally.concurrency import job_pool
from adtally.models.graph import (
    CLEAN_MODEL_BY_SOURCE,
    INTERMEDIATE,
    MODELS,
    REPORT,
    Models,
    upstream_of,
)
from adtally.operators.stacking import union_with_label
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
from adtally.plans.barring import UserBlocklist
from adtally.plans.build import build_models, rebuild
from adtally.plans.warehouse import Warehouse
from adtally.sources.feeds import (
    ACCOUNT_MAP,
    BILLING,
    EVENTS,
    GOOGLE,
    META,
    USER_FEEDS,
    Feed,
)
from adtally.sources.lines import read_line_table
from adtally.sources.records import read_feed_lines
from adtally.sources.tables import Sources, read_table
from adtally.storage.scratch import Scratch

# Default cutoff (last load date included) for the baseline build that dry runs start from.
LAST_BUILD = date(2026, 2, 20)
# Reference time for freshness checks in the run that ingests the landed files.
NEXT_RUN = datetime(2026, 3, 17, 4, 30, tzinfo=UTC)


def stage_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into seven raw tables and a quarantine; return per-file counts."""
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_lines(warehouse, read_line_table(spark, data_dir), contracts=())
    return warehouse.ingested_files().read()


def daily_run(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Append the landed files to the raw history and return the resulting report."""
    return _create_warehouse_after_daily_run(spark, data_dir, as_of)[REPORT]


def daily_run_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Run the daily job and return its invalid line, contract, freshness and data test alerts."""
    return checks.alerts(
        _create_warehouse_after_daily_run(spark, data_dir, as_of)
    ).read()


def daily_run_incremental(
    spark: SparkSession,
    data_dir: str,
    last_build: date = LAST_BUILD,
    as_of: datetime = NEXT_RUN,
) -> DataFrame:
    """Update a baseline build in two runs (later loads, then landed files); return the report."""
    sources = Sources.from_parquet(spark, data_dir)
    warehouse = _create_warehouse_with_history(
        spark, sources.loaded_through(last_build)
    )
    daily.run_incremental_update(warehouse, as_of)
    ingest.append_history(warehouse, sources.loaded_after(last_build))
    daily.run_incremental_update(warehouse, as_of)
    ingest.ingest_lines(warehouse, read_line_table(spark, data_dir))
    return daily.run_incremental_update(warehouse, as_of).report


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    feeds: Collection[str] = (EVENTS.name, BILLING.name, META.name),
    start: date = date(2026, 2, 24),
    end: date = date(2026, 2, 25),
) -> DataFrame:
    """Build a warehouse, roll back the given feeds' loads in a date range and return the report."""
    warehouse = _create_warehouse_with_history(
        spark, Sources.from_parquet(spark, data_dir)
    )
    with warehouse.building(in_full=True):
        build_models(warehouse, warehouse.sources())
    rollback.roll_back_loads(warehouse, feeds, start, end)
    return warehouse[REPORT]


def _create_warehouse_with_history(spark: SparkSession, sources: Sources) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.source(ACCOUNT_MAP).overwrite(sources[ACCOUNT_MAP])
    ingest.import_history(warehouse, sources)
    return warehouse


def _create_warehouse_after_daily_run(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> Warehouse:
    warehouse = _create_warehouse_with_history(
        spark, Sources.from_parquet(spark, data_dir)
    )
    ingest.ingest_lines(warehouse, read_line_table(spark, data_dir))
    daily.run_incremental_update(warehouse, as_of)
    return warehouse


def report_range_refresh(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 2, 16),
    end: date = date(2026, 2, 28),
    last_build: date = LAST_BUILD,
) -> DataFrame:
    """Refresh a date range of the baseline report from all loads and return the full report."""
    warehouse = Warehouse.temporary(spark)
    current_models = Models.from_parquet(spark, data_dir)
    warehouse.model(REPORT).overwrite(
        Models(current_models.sources.loaded_through(last_build))[REPORT]
    )
    refresh.refresh_report(warehouse, current_models, start, end)
    return warehouse[REPORT]


def partial_run_on_timeout(
    spark: SparkSession,
    data_dir: str,
    deadline: datetime = datetime(2026, 2, 15, 12, tzinfo=UTC),
) -> DataFrame:
    """Publish the report from the data available at the deadline, flagging incomplete days."""
    sources = Sources.from_parquet(spark, data_dir)
    return refresh.partial_run(Warehouse.temporary(spark), sources, deadline).report


def selective_rebuild(
    spark: SparkSession,
    data_dir: str,
    selection: Collection[str] = (GOOGLE.name,),
    last_build: date = LAST_BUILD,
) -> DataFrame:
    """Rebuild only the selection's downstream models (e.g. after a backfill); return the report."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_parquet(spark, data_dir)
    build_models(warehouse, sources.loaded_through(last_build), upstream_of([REPORT]))
    rebuild(warehouse, sources, selection)
    return warehouse[REPORT]


def write_partitioned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write large models partitioned by date and clustered by key; count rows and keys per date."""
    clustered_layouts = {
        name: model.layout for name, model in MODELS.items() if model.layout.cluster_by
    }
    sources = Sources.from_parquet(spark, data_dir)
    models = build_models(
        Warehouse.temporary(spark), sources, clustered_layouts, clustered=True
    )
    keys_by_model = {
        name: models[name]
        .selectExpr(layout.day, *layout.cluster_by)
        .toDF("partition_date", "key")
        for name, layout in clustered_layouts.items()
    }
    return (
        union_with_label("model", keys_by_model)
        .groupBy("model", "partition_date")
        .agg(
            count("*").alias("row_count"), count_distinct("key").alias("distinct_keys")
        )
    )


def billing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed billing loads and return all transactions with their upsert outcomes."""
    warehouse, changes = _merge_landed(spark, data_dir, BILLING)
    return upserts.with_upsert_outcome(warehouse["billing_clean"], changes, BILLING.key)


def meta_spend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed Meta exports into the daily spend table and return it."""
    warehouse, _ = _merge_landed(spark, data_dir, META)
    return warehouse["meta_spend_clean"]


def _merge_landed(
    spark: SparkSession, data_dir: str, feed: Feed
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_parquet(spark, data_dir)
    with job_pool(spark) as submit:
        submit(
            build_models, warehouse, sources, [CLEAN_MODEL_BY_SOURCE[feed.name].name]
        )
        incoming_df = read_feed_lines(read_line_table(spark, data_dir), feed)
    return warehouse, upserts.upsert_feed(
        warehouse, feed, incoming_df, Scratch(spark, "merge")
    )


def first_touch_merge(
    spark: SparkSession, data_dir: str, last_build: date = LAST_BUILD
) -> DataFrame:
    """Merge new events into a baseline first-touch table and return the reattributed users."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_parquet(spark, data_dir)
    build_models(
        warehouse, sources.loaded_through(last_build), upstream_of(["first_touch"])
    )
    new_events = sources.loaded_after(last_build)[EVENTS.name]
    return upserts.get_reattributed_users(
        upserts.merge_first_touch(warehouse, new_events, Scratch(spark, "merge"))
    )


def erase_users(
    spark: SparkSession, data_dir: str, keep_since: date = date(2025, 11, 15)
) -> DataFrame:
    """Apply the deletion requests and the retention limit to the stored feeds; return the audit."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_parquet(spark, data_dir)
    ingest.import_history(warehouse, sources, USER_FEEDS)
    return erasure.erase_from_feeds(warehouse, sources["erasure_requests"], keep_since)


def lasting_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users, ingest new files containing the same users and return per-file row counts."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_parquet(spark, data_dir)
    history = ingest.import_history(warehouse, sources, USER_FEEDS)
    build_models(warehouse, history, erasure.USER_LEVEL_MODELS)
    checks.mark_files_processed(warehouse)
    erasure.erase_users(warehouse, sources["erasure_requests"])
    ingest.ingest_lines(warehouse, read_line_table(spark, data_dir), USER_FEEDS)
    daily.merge_new_loads(warehouse)
    return erasure.audit_later_loads(warehouse)


def erasure_report_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate deletion requests to the models and return the impact on report metrics."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_parquet(spark, data_dir)
    build_models(warehouse, sources, upstream_of(["events_daily", "revenue_daily"]))
    retained_sources = UserBlocklist.requested(
        sources["erasure_requests"]
    ).removed_from(sources)
    return erasure.erase_from_models(warehouse, retained_sources)


def account_map_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Store the manually maintained account map and return its validation errors."""
    account_map = read_table(spark, data_dir, ACCOUNT_MAP)
    return dictionaries.load_account_map(
        Warehouse.temporary(spark), account_map, strict=strict
    )


def account_map_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history derived from the account map snapshots."""
    snapshots = read_table(spark, data_dir, "account_map_snapshots")
    return dictionaries.apply_map_snapshots(Warehouse.temporary(spark), snapshots)


def campaign_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each campaign's channel, platform and name."""
    spend = Models.from_parquet(spark, data_dir)["spend_daily"]
    return dictionaries.store_campaign_history(Warehouse.temporary(spark), spend)


def approx_campaign_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct users per campaign by week, month and overall."""
    table = Warehouse.temporary(spark).table(INTERMEDIATE, "daily_user_sketches")
    table.overwrite(
        sketches.daily_user_sketches(
            Models.from_parquet(spark, data_dir)["events_clean"]
        )
    )
    return sketches.estimate_users_per_period(table.read())
