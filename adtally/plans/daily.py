"""The daily run: ingest new files, update the models and run data quality checks."""

from datetime import datetime

from pyspark.sql.functions import col

from adtally.concurrency import run_concurrently
from adtally.models.graph import CLEAN_MODEL_BY_SOURCE, MODELS, REPORT
from adtally.plans.build import RunResult, build_models
from adtally.plans.checks import finish_run, record_freshness, get_unprocessed_files
from adtally.plans.ingest import ingest_landing_zone
from adtally.plans.rollback import finish_pending_rollback
from adtally.plans.upkeep import recompute_changed_days
from adtally.plans.upserts import upsert_feed
from adtally.plans.warehouse import Warehouse
from adtally.sources.feeds import FEEDS, Feed, group_independent_feeds
from adtally.storage.scratch import Scratch


def daily_run(warehouse: Warehouse, landing_root: str, as_of: datetime) -> RunResult:
    """Ingest new files from the landing zone, then call :func:`run_incremental_update`."""
    finish_pending_rollback(warehouse)
    ingest_landing_zone(warehouse, landing_root)
    return run_incremental_update(warehouse, as_of)


def run_incremental_update(warehouse: Warehouse, as_of: datetime) -> RunResult:
    """Update the materialized models and check results to reflect the full raw history.

    Only new loads are merged, and only the affected date partitions are recomputed, regardless of
    their age. Falls back to a full build on the first run, after a settings change or after an
    interrupted build.
    """
    record_freshness(warehouse, as_of)
    if warehouse.is_fully_built():
        merge_new_loads(warehouse)
        models = {
            name: model.publish(warehouse[name]) for name, model in MODELS.items()
        }
    else:
        with warehouse.building(in_full=True):
            models = build_models(warehouse, warehouse.sources())
    return RunResult(
        models[REPORT], finish_run(warehouse, warehouse.sources().replacing(models))
    )


def merge_new_loads(warehouse: Warehouse) -> None:
    """Merge files not yet processed by a completed run into the materialized models."""

    def upsert_feeds(feeds: list[Feed]) -> None:
        for feed in feeds:
            raw_table = warehouse.source(feed.name)
            if load_dates := raw_table.days_of(
                new_files.where(col("feed") == feed.name)
            ):
                upsert_feed(warehouse, feed, raw_table.read(load_dates), scratch)

    materialized_feeds = [
        feed
        for feed in FEEDS
        if warehouse.model(CLEAN_MODEL_BY_SOURCE[feed.name].name).exists()
    ]
    with Scratch(warehouse.spark, "merge") as scratch:
        new_files = scratch.materialize(
            get_unprocessed_files(warehouse, warehouse.ingested_files().read())
        )
        run_concurrently(
            warehouse.spark, upsert_feeds, group_independent_feeds(materialized_feeds)
        )
    recompute_changed_days(warehouse)
