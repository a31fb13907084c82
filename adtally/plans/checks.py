"""Run end-of-run data quality checks, store their results and summarize problems as alerts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adtally.concurrency import job_pool
from adtally.models.graph import ModelLookup
from adtally.operators.assertions import require_empty
from adtally.operators.stacking import union_by_name, union_with_label
from adtally.plans.warehouse import CHECKS, Warehouse
from adtally.quality.data_tests import run_data_tests
from adtally.quality.freshness import source_freshness
from adtally.quality.gates import breaches
from adtally.quality.model_contracts import count_model_violations
from adtally.sources.feeds import FEEDS
from adtally.sources.landing import extract_feed_name
from adtally.sources.records import MALFORMED, MISTYPED
from adtally.storage.folders import reading_in_small_splits
from adtally.storage.table import Table

log = logging.getLogger(__name__)

_MESSAGES = {
    "load": "feed {subject} had {occurrences} {problem} lines",
    "feed_contract": "feed {subject} broke its contract {occurrences} times ({problem})",
    "model_contract": "model {subject} broke its contract {occurrences} times ({problem})",
    "freshness": "feed {subject} is stale ({problem})",
    "test": "test {subject} failed {occurrences} times",
}


def alerts(warehouse: Warehouse) -> Table:
    """Return the last run's alerts: ``kind``, ``subject``, ``problem`` and ``occurrences``."""
    return warehouse.table(CHECKS, "alerts")


def require_no_problems(warehouse: Warehouse) -> None:
    """Raise ``CheckFailed`` if the last run had any alert other than a freshness warning."""
    require_empty(
        alerts(warehouse).read().where("kind != 'freshness' OR problem != 'warn'"),
        "run",
    )


def record_freshness(warehouse: Warehouse, as_of: datetime) -> None:
    """Check the freshness of each feed's raw history and store the results."""
    freshness_df = source_freshness(warehouse.sources(), as_of)
    warehouse.table(CHECKS, "source_freshness").overwrite(freshness_df)


def finish_run(warehouse: Warehouse, tables: ModelLookup) -> list[str]:
    """Validate the models, store the check results and alerts, and return one message per alert.

    File-level alerts cover only this run's files. A run with no new files repeats the previous
    run's file-level alerts.
    """
    check_results = {
        "reconciliation_breaches": breaches(tables["spend_reconciliation"]),
        "data_tests": run_data_tests(tables),
        "model_contracts": count_model_violations(tables),
    }
    # Use small input splits to limit memory: each data test task holds counts per user ID it reads.
    with reading_in_small_splits(warehouse.spark), job_pool(warehouse.spark) as submit:
        for name, df in check_results.items():
            submit(warehouse.table(CHECKS, name).overwrite, df)
    alerts(warehouse).overwrite(_summarize_problems(warehouse))
    mark_files_processed(warehouse)
    # Safe to collect: the row count is bounded by the number of feeds, models, tests and rules.
    alert_rows = alerts(warehouse).read().collect()
    messages = sorted(
        _MESSAGES[alert.kind].format(**alert.asDict()) for alert in alert_rows
    )
    for message in messages:
        log.warning(message)
    return messages


def get_unprocessed_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the files that have not been processed by a completed run."""
    if not warehouse.modelled_files().exists():
        return files
    return files.join(warehouse.modelled_files().read(), "data_source", "left_anti")


def mark_files_processed(warehouse: Warehouse) -> None:
    """Record that the stored models and alerts reflect all ingested and ignored files."""
    warehouse.modelled_files().overwrite(_get_files_by_run(warehouse))


def _get_files_by_run(warehouse: Warehouse) -> DataFrame:
    """Return each known file with its run number, assigning unprocessed files to this run."""
    manifests = [warehouse.ingested_files(), warehouse.ignored_files()]
    files = union_by_name(
        table.read().select("data_source") for table in manifests if table.exists()
    )
    if not warehouse.modelled_files().exists():
        return files.withColumn("run", lit(1))
    processed_files = warehouse.modelled_files().read()
    current_run = processed_files.selectExpr("coalesce(max(run), 0) + 1").first()[0]
    return union_by_name(
        [
            processed_files,
            get_unprocessed_files(warehouse, files).withColumn("run", lit(current_run)),
        ]
    )


def _summarize_problems(warehouse: Warehouse) -> DataFrame:
    files = _get_files_by_run(warehouse)
    latest_run_files = files.where(col("run") == files.agg(F.max("run")).scalar())

    def read_latest_run(table: Table) -> DataFrame:
        return table.read().join(latest_run_files, "data_source", "left_semi")

    def read_check_results(name: str) -> DataFrame:
        return warehouse.table(CHECKS, name).read()

    loads = read_latest_run(warehouse.ingested_files())
    stale_feeds = read_check_results("source_freshness").where("status != 'pass'")
    problems_by_kind = {
        "load": loads.unpivot("feed", [MALFORMED, MISTYPED], "problem", "lines"),
        "model_contract": read_check_results("model_contracts").select(
            "model", "rule", "violations"
        ),
        "freshness": stale_feeds.select("feed", "status", lit(1)),
        "test": read_check_results("data_tests").select(
            "test_name", "status", "failures"
        ),
    }
    if warehouse.feed_violations().exists():
        tables = [warehouse.feed_violations(), warehouse.ignored_files()]
        violations = union_by_name(map(read_latest_run, tables)).where(
            col("rule") != MALFORMED
        )
        feed_col = extract_feed_name(col("data_source"), FEEDS)
        problems_by_kind["feed_contract"] = violations.select(
            feed_col, "rule", "violations"
        )
    normalized_dfs = {
        kind: df.toDF("subject", "problem", "count")
        for kind, df in problems_by_kind.items()
    }
    return (
        union_with_label("kind", normalized_dfs)
        .groupBy("kind", "subject", "problem")
        .agg(F.sum("count").alias("occurrences"))
        .where("occurrences > 0")
    )
