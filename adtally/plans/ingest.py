"""Ingest feed files into the warehouse's raw history exactly once."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, regexp_replace

from adtally.concurrency import job_pool, run_concurrently
from adtally.operators.joins import lookup_join
from adtally.operators.stacking import create_empty_df, union_by_name, union_with_label
from adtally.plans.barring import UserBlocklist
from adtally.plans.warehouse import Warehouse
from adtally.quality.feed_contracts import (
    FEED_CONTRACTS,
    FeedContract,
    find_record_violations,
    find_unknown_versions,
)
from adtally.sources.feeds import (
    FEEDS,
    INTEGER,
    LOAD_COLUMNS,
    TEXT,
    USER_FEEDS,
    Feed,
    struct_of,
)
from adtally.sources.landing import (
    list_day_folders,
    is_in_version_folder,
    list_files,
    load_columns,
    load_date_of,
)
from adtally.sources.lines import read_lines
from adtally.sources.records import (
    ACCEPTED,
    MALFORMED,
    MISTYPED,
    get_accepted_records,
    summarize_files,
    validate_lines,
    get_rejected_lines,
)
from adtally.sources.tables import Sources
from adtally.storage.scratch import Scratch
from adtally.storage.table import Table

# Maximum number of date folders listed and ingested per batch, regardless of backlog size.
FOLDERS_PER_BATCH = 200

_APPEND_MARKER = "appending.json"


def import_history(
    warehouse: Warehouse, sources: Sources, feeds: Sequence[Feed] = FEEDS
) -> Sources:
    """Overwrite the raw history with full feed tables and return the stored sources.

    Erased users and rolled-back files are excluded.
    """
    if blocklist := UserBlocklist.of(warehouse):
        sources = blocklist.removed_from(sources)
    withdrawn_table = warehouse.withdrawn_files()
    withdrawn_dfs = (
        [withdrawn_table.read().distinct()] if withdrawn_table.exists() else []
    )
    with job_pool(warehouse.spark) as submit:
        for feed in feeds:
            submit(
                warehouse.source(feed.name).overwrite,
                _find_unregistered_records(sources[feed.name], feed, withdrawn_table),
            )
    stored_sources = warehouse.sources()
    manifest_df = _build_file_manifest(
        {feed: stored_sources[feed.name] for feed in feeds}
    )
    warehouse.ingested_files().overwrite(union_by_name([manifest_df, *withdrawn_dfs]))
    return stored_sources


def append_history(
    warehouse: Warehouse, sources: Sources, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Append already parsed records from complete files, skipping previously ingested files."""
    _roll_back_interrupted_run(warehouse)
    manifest = warehouse.ingested_files()
    records_by_feed = {
        feed: _find_unregistered_records(sources[feed.name], feed, manifest)
        for feed in feeds
    }
    _append_files(warehouse, records_by_feed, {}, _build_file_manifest(records_by_feed))


def _find_unregistered_records(
    records: DataFrame, feed: Feed, manifest: Table
) -> DataFrame:
    if not manifest.exists():
        return records
    return lookup_join(
        records, manifest.read(), "data_source", "left_anti", spread_by=feed.key
    )


def _build_file_manifest(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    load_metadata = {
        feed.name: df.select(*LOAD_COLUMNS) for feed, df in records_by_feed.items()
    }
    return (
        union_with_label("feed", load_metadata)
        .groupBy("data_source", "feed", "load_date", "load_epoch")
        .agg(count("*").alias(ACCEPTED))
        .withColumns(
            {status: lit(0).cast("bigint") for status in (MALFORMED, MISTYPED)}
        )
    )


def ingest_landing_zone(
    warehouse: Warehouse, landing_root: str, since: date | None = None
) -> None:
    """Ingest files that have landed since the last run, reading only their load folders.

    Frequent runs can set ``since`` to list only load dates on or after that date. Late-arriving
    files in older folders are picked up by the next run without this limit.
    """
    folders = list_day_folders(warehouse.spark, landing_root, FEEDS)
    folders = [folder for folder in folders if load_date_of(folder) >= str(since or "")]
    for offset in range(0, len(folders), FOLDERS_PER_BATCH):
        with Scratch(warehouse.spark, "landed") as scratch:
            files = list_files(
                warehouse.spark, folders[offset : offset + FOLDERS_PER_BATCH]
            )
            files = _exclude_ingested_files(warehouse, files, spread_by="file_path")
            files = scratch.materialize(_exclude_ignored_files(warehouse, files))
            if not files.isEmpty():
                ingest_lines(warehouse, _read_file_lines(files, landing_root, scratch))


def _read_file_lines(
    files: DataFrame, landing_root: str, scratch: Scratch
) -> DataFrame:
    """Read the files' load folders, adding a blank line per file to track unread or empty files."""
    placeholder_lines = files.selectExpr(
        "file_path", "'' AS line_text", "false AS is_first"
    )
    known_version_files = files.where(is_in_version_folder(col("file_path"), FEEDS))
    folder_rows = (
        known_version_files.select(regexp_replace("file_path", "/[^/]*$", ""))
        .distinct()
        .collect()
    )
    folders = [f"{landing_root}/{row[0]}" for row in folder_rows]
    return (
        union_by_name(
            [read_lines(files.sparkSession, folders, scratch), placeholder_lines]
        )
        if folder_rows
        else placeholder_lines
    )


def ingest_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    contracts: Sequence[FeedContract] = FEED_CONTRACTS,
) -> None:
    """Append records from complete files to the raw tables and quarantine invalid lines.

    Violations of ``contracts`` are recorded but do not reject records. Erased users are excluded.
    A file is committed once it appears in ``ingested_files``, which is written last. Committed
    files are skipped, and uncommitted rows left by an interrupted run are removed first.
    """
    _roll_back_interrupted_run(warehouse)
    with Scratch(warehouse.spark, "ingest") as scratch:
        new_lines = _exclude_ingested_files(warehouse, lines, spread_by="line_text")
        validated_lines = validate_lines(new_lines, feeds, scratch)
        landed_feeds = {
            row.feed for row in validated_lines.select("feed").distinct().collect()
        }
        records_by_feed = {
            feed: get_accepted_records(validated_lines, feed)
            for feed in feeds
            if feed.name in landed_feeds or not warehouse.source(feed.name).exists()
        }
        rejected_lines = get_rejected_lines(validated_lines)
        if blocklist := UserBlocklist.of(warehouse):
            rejected_lines = blocklist.unnamed_in(rejected_lines)
        check_results = {warehouse.quarantine(): rejected_lines}
        if contracts:
            violations = find_record_violations(
                validated_lines.where("verdict IS NOT NULL"), contracts
            )
            check_results[warehouse.feed_violations()] = _with_load_columns(violations)
            unknown_version_files = _exclude_ignored_files(
                warehouse, find_unknown_versions(lines, feeds)
            )
            check_results[warehouse.ignored_files()] = _with_load_columns(
                unknown_version_files
            )
        _append_files(
            warehouse, records_by_feed, check_results, summarize_files(validated_lines)
        )


def _with_load_columns(violations: DataFrame) -> DataFrame:
    return violations.select(
        *load_columns(col("file_path")), "column_name", "rule", "violations"
    )


def _append_files(
    warehouse: Warehouse,
    records_by_feed: Mapping[Feed, DataFrame],
    check_results: Mapping[Table, DataFrame],
    manifest_df: DataFrame,
) -> None:
    records_by_table = {
        warehouse.source(feed.name): df for feed, df in records_by_feed.items()
    }
    if blocklist := UserBlocklist.of(warehouse):
        blocked_counts = []
        for feed, table in zip(records_by_feed, list(records_by_table)):
            if feed in USER_FEEDS:
                blocked_counts.append(
                    blocklist.rows_in(records_by_feed[feed], feed)
                    .groupBy(*LOAD_COLUMNS)
                    .count()
                )
                records_by_table[table] = blocklist.rows_outside(
                    records_by_feed[feed], feed
                )
        if blocked_counts:
            records_by_table[warehouse.blocked_records()] = union_by_name(
                blocked_counts
            )
    warehouse.folder.write_note(_APPEND_MARKER, True)
    with job_pool(warehouse.spark) as submit:
        for table, df in (records_by_table | check_results).items():
            submit(table.append, df)
    warehouse.ingested_files().append(manifest_df)
    warehouse.folder.write_note(_APPEND_MARKER, False)


def _exclude_ignored_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    if not warehouse.ignored_files().exists():
        return files
    ignored_paths = (
        warehouse.ignored_files().read().selectExpr("data_source AS file_path")
    )
    return files.join(ignored_paths, "file_path", "left_anti")


def _exclude_ingested_files(
    warehouse: Warehouse, df: DataFrame, spread_by: str
) -> DataFrame:
    if not warehouse.ingested_files().exists():
        return df
    ingested_paths = (
        warehouse.ingested_files().read().selectExpr("data_source AS file_path")
    )
    return lookup_join(
        df, ingested_paths, "file_path", "left_anti", spread_by=[spread_by]
    )


def _roll_back_interrupted_run(warehouse: Warehouse) -> None:
    if not warehouse.folder.read_note(_APPEND_MARKER):
        return
    manifest = warehouse.ingested_files()
    manifest.settle_appends()
    warehouse.ignored_files().settle_appends()

    def delete_uncommitted_rows(table: Table) -> None:
        table.settle_appends()
        df = table.read().withColumnRenamed("data_source", "file_path")
        files = df.select("load_date", "file_path").distinct()
        uncommitted_files = _exclude_ingested_files(
            warehouse, files, spread_by="file_path"
        )
        committed_df = lookup_join(
            df, uncommitted_files, "file_path", "left_anti", spread_by=df.columns
        )
        committed_df = committed_df.withColumnRenamed("file_path", "data_source")
        if table.layout.partition_by:
            table.replace_days(committed_df, table.days_of(uncommitted_files))
        elif not uncommitted_files.isEmpty():
            table.overwrite(committed_df)

    tables = [
        warehouse.quarantine(),
        warehouse.feed_violations(),
        warehouse.blocked_records(),
    ]
    tables += [warehouse.source(feed.name) for feed in FEEDS]
    run_concurrently(
        warehouse.spark,
        delete_uncommitted_rows,
        [table for table in tables if table.exists()],
    )


def count_rows_by_load(warehouse: Warehouse) -> DataFrame:
    """Count raw table rows and quarantined lines per feed and load."""
    schema = struct_of(
        feed=TEXT, load_epoch=INTEGER, accepted=INTEGER, rejected=INTEGER
    )
    dfs = [create_empty_df(warehouse.spark, schema)]
    for feed in FEEDS:
        if warehouse.source(feed.name).exists():
            columns = [f"'{feed.name}' AS feed", "load_epoch", "1 AS accepted"]
            dfs.append(warehouse[feed.name].selectExpr(*columns))
    if warehouse.quarantine().exists():
        rejected_lines = warehouse.quarantine().read()
        dfs.append(rejected_lines.selectExpr("feed", "load_epoch", "1 AS rejected"))
    count_exprs = [count(name).alias(name) for name in ("accepted", "rejected")]
    return union_by_name(dfs).groupBy("feed", "load_epoch").agg(*count_exprs)
