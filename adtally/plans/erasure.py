"""Apply user deletion requests and the retention limit across the warehouse.

Erased users are added to a blocklist so later loads cannot reintroduce them. Audit counts are
persisted before any data is rewritten, and an interrupted erasure resumes from those counts.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from adtally.concurrency import run_concurrently
from adtally.models.attribution import COUNTS
from adtally.models.graph import CLEAN_MODEL_BY_SOURCE
from adtally.models.metrics import sum_measures
from adtally.operators.joins import null_safe_anti_join
from adtally.operators.stacking import union_by_name, union_with_label
from adtally.plans.barring import DIGEST, UserBlocklist, with_digest
from adtally.plans.build import rebuild
from adtally.plans.upkeep import adopt, recompute_changed_days
from adtally.plans.upserts import ATTRIBUTED_MODEL_SOURCES, roll_back_clean_rows
from adtally.plans.warehouse import CHECKS, Warehouse
from adtally.sources.feeds import EVENTS, USER_FEEDS, Feed
from adtally.sources.landing import extract_feed_name
from adtally.sources.tables import Sources
from adtally.storage.scratch import Scratch

USER_LEVEL_MODELS = ("events_clean", "billing_clean", "first_touch")
IMPACT_METRICS = (*COUNTS, "net_revenue")

_ERASURE_MARKER = "erasing.json"
_FILE_AUDIT_TABLE = "erasure_by_file"
_FILE_COUNTS = ("rows_before", "rows_after_erasure", "rows_after_load", "rows_blocked")


def erase_users(
    warehouse: Warehouse, requests: DataFrame, keep_since: date | None = None
) -> None:
    """Erase users from the raw history, quarantine, materialized models and live tables.

    Streams writing to live tables must be stopped first. The landing zone is not modified.
    """
    with _erasure_context(warehouse) as journal:
        blocklist = UserBlocklist.requested(requests).remembered_in(warehouse)
        counts_before = journal.as_first_found(
            "files", _count_rows_by_file(warehouse, "rows_before")
        )
        _erase_from_feeds(warehouse, blocklist, keep_since, journal)
        if (quarantine := warehouse.quarantine()).exists():
            quarantine.overwrite(
                blocklist.unnamed_in(quarantine.read().where(~_is_expired(keep_since)))
            )
        _erase_from_models(warehouse, warehouse.sources(), journal)
        for state in warehouse.live_states():
            _erase_from_live_table(
                state, warehouse, blocklist.remembered_in(state), keep_since
            )
        counts = [counts_before, _count_rows_by_file(warehouse, "rows_after_erasure")]
        warehouse.table(CHECKS, _FILE_AUDIT_TABLE).overwrite(
            _sum_by_key(counts, "table_name", "data_source")
        )


def erase_from_feeds(
    warehouse: Warehouse, requests: DataFrame, keep_since: date | None = None
) -> DataFrame:
    """Delete the requested users and all loads before ``keep_since`` from the user-level feeds.

    Only load date partitions with deleted rows are rewritten. Returns one audit row per feed and
    load date, with ``rows_after`` counted from the rewritten table.
    """
    with _erasure_context(warehouse) as journal:
        blocklist = UserBlocklist.requested(requests).remembered_in(warehouse)
        return _erase_from_feeds(warehouse, blocklist, keep_since, journal)


def erase_from_models(
    warehouse: Warehouse, retained_sources: Sources
) -> DataFrame | None:
    """Rebuild the materialized models from the retained rows and return the metric losses per
    campaign and day, or ``None`` if the daily totals are not materialized.

    Filtering the models is not enough: erasing a redelivered record can expose an older version
    that belongs to another user. For the same reason, a loss can be negative.
    """
    with _erasure_context(warehouse) as journal:
        return _erase_from_models(warehouse, retained_sources, journal)


def audit_later_loads(warehouse: Warehouse) -> DataFrame:
    """Store and return per-file row counts: before and after the last erasure, current, blocked."""
    counts = [
        warehouse.table(CHECKS, _FILE_AUDIT_TABLE).read(),
        _count_rows_by_file(warehouse, "rows_after_load"),
    ]
    counts[0] = counts[0].withColumn("rows_blocked", lit(0))
    if warehouse.blocked_records().exists():
        feed_col = extract_feed_name(col("data_source"), USER_FEEDS).alias("table_name")
        blocked_counts = (
            warehouse.blocked_records()
            .read()
            .withColumnRenamed("count", "rows_blocked")
        )
        counts.append(blocked_counts.select(feed_col, "data_source", "rows_blocked"))
    audit_table = warehouse.table(CHECKS, "lasting_erasure_audit")
    key_cols = ("table_name", "data_source")
    audit_table.overwrite(
        _sum_by_key(counts, *key_cols).select(*key_cols, *_FILE_COUNTS)
    )
    return audit_table.read()


class _ErasureJournal:
    """Audit baselines captured before an erasure modifies data and preserved across retries."""

    def __init__(self, warehouse: Warehouse, erasure_id: str):
        self._warehouse, self._id = warehouse, erasure_id

    def as_first_found(
        self, name: str, df: DataFrame, key_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Insert rows whose keys no previous attempt recorded, and return the full baseline."""
        table = self._warehouse.table(CHECKS, f"erasure_journal_{name}")
        df = df.withColumn("erasure", lit(self._id))
        key_cols = ["erasure", *key_cols]
        if table.exists():
            existing_df = table.read().where(col("erasure") == self._id)
            df = union_by_name(
                [
                    existing_df,
                    null_safe_anti_join(
                        df, existing_df.select(*key_cols).distinct(), key_cols
                    ),
                ]
            )
        table.overwrite(df)
        return table.read().drop("erasure")


@contextmanager
def _erasure_context(warehouse: Warehouse) -> Iterator[_ErasureJournal]:
    if not (erasure_id := warehouse.folder.read_note(_ERASURE_MARKER)):
        warehouse.folder.write_note(_ERASURE_MARKER, erasure_id := uuid4().hex)
    yield _ErasureJournal(warehouse, erasure_id)
    warehouse.folder.write_note(_ERASURE_MARKER, None)


def _is_expired(keep_since: date | None) -> Column:
    return col("load_date") < keep_since if keep_since else lit(False)


def _erase_from_feeds(
    warehouse: Warehouse,
    blocklist: UserBlocklist,
    keep_since: date | None,
    journal: _ErasureJournal,
) -> DataFrame:
    def erase_from_feed(feed: Feed) -> DataFrame:
        table = warehouse.source(feed.name)
        raw_df = table.read()
        # Count per user so that a retry with additional requests adds only the new users' rows.
        erased_by_user = with_digest(blocklist.rows_in(raw_df, feed)).groupBy(
            "load_date", DIGEST
        )
        baseline = [
            raw_df.groupBy("load_date").agg(count("*").alias("rows_before")),
            erased_by_user.agg(count("*").alias("rows_erased")),
        ]
        baseline = journal.as_first_found(
            feed.name, union_by_name(baseline), ["load_date", DIGEST]
        ).drop(DIGEST)
        expired_count = when(_is_expired(keep_since), expr("rows_before - rows_erased"))
        counts = _sum_by_key([baseline], "load_date").withColumn(
            "rows_expired", expired_count
        )

        retained_df = blocklist.rows_outside(
            raw_df.where(~_is_expired(keep_since)), feed
        )
        if table.has_leftovers():
            table.overwrite(retained_df)
        else:
            affected_partitions = counts.where("rows_erased > 0 OR rows_expired > 0")
            table.replace_days(retained_df, table.days_of(affected_partitions))
        rows_after = table.read().selectExpr("load_date", "1 AS rows_after")
        return union_by_name([counts, rows_after]).withColumn("feed", lit(feed.name))

    audit_table = warehouse.table(CHECKS, "erasure_audit")
    audit_table.overwrite(
        _sum_by_key(
            run_concurrently(warehouse.spark, erase_from_feed, USER_FEEDS),
            "feed",
            "load_date",
        )
    )
    return audit_table.read()


def _erase_from_models(
    warehouse: Warehouse, retained_sources: Sources, journal: _ErasureJournal
) -> DataFrame | None:
    feed_names = [feed.name for feed in USER_FEEDS]
    if not all(warehouse.model(name).exists() for name in ATTRIBUTED_MODEL_SOURCES):
        rebuild(warehouse, retained_sources, feed_names)
        return None
    totals_before = journal.as_first_found("totals", _read_daily_totals(warehouse))
    rebuild(warehouse, retained_sources, feed_names)
    negated_totals_after = _read_daily_totals(warehouse).withColumns(
        {name: -col(name) for name in IMPACT_METRICS}
    )
    losses = (
        union_by_name([totals_before, negated_totals_after])
        .groupBy("date", "campaign_id")
        .agg(*sum_measures(IMPACT_METRICS))
    )
    losses = losses.where(" OR ".join(f"{name} != 0" for name in IMPACT_METRICS))
    impact_table = warehouse.table(CHECKS, "erasure_impact")
    impact_table.overwrite(
        losses.withColumnsRenamed({name: f"{name}_lost" for name in IMPACT_METRICS})
    )
    return impact_table.read()


def _erase_from_live_table(
    state: Warehouse,
    warehouse: Warehouse,
    blocklist: UserBlocklist,
    keep_since: date | None,
) -> None:
    clean_tables = {
        feed: state.model(CLEAN_MODEL_BY_SOURCE[feed.name].name) for feed in USER_FEEDS
    }
    streamed_feeds = [feed for feed, table in clean_tables.items() if table.exists()]
    if not streamed_feeds:
        return
    with Scratch(state.spark, "erasure") as scratch:
        for feed in streamed_feeds:
            clean_df, is_expired = clean_tables[feed].read(), _is_expired(keep_since)
            rows_to_delete = union_by_name(
                [
                    clean_df.where(is_expired),
                    blocklist.rows_in(clean_df.where(~is_expired), feed),
                ]
            )
            roll_back_clean_rows(
                state, feed, rows_to_delete, warehouse[feed.name], scratch
            )
        if EVENTS not in streamed_feeds:
            retained_df = scratch.materialize(
                blocklist.rows_outside(state["first_touch"])
            )
            adopt(state, "first_touch", retained_df)
    for table in map(state.model, USER_LEVEL_MODELS):
        if table.exists() and table.has_leftovers():
            table.overwrite(table.read())
    recompute_changed_days(state)


def _count_rows_by_file(warehouse: Warehouse, count_col: str) -> DataFrame:
    tables = [*(feed.name for feed in USER_FEEDS), *USER_LEVEL_MODELS]
    existing_tables = [table for table in tables if warehouse.table_of(table).exists()]
    lineage_df = union_with_label(
        "table_name", {t: warehouse[t].select("data_source") for t in existing_tables}
    )
    return lineage_df.groupBy("table_name", "data_source").agg(
        count("*").alias(count_col)
    )


def _sum_by_key(dfs: Sequence[DataFrame], *key_cols: str) -> DataFrame:
    """Union the DataFrames and sum each non-key column by key, replacing null sums with 0."""
    combined_df = union_by_name(dfs)
    count_cols = [name for name in combined_df.columns if name not in key_cols]
    return combined_df.groupBy(*key_cols).agg(
        *[coalesce(F.sum(c), lit(0)).alias(c) for c in count_cols]
    )


def _read_daily_totals(warehouse: Warehouse) -> DataFrame:
    funnel = warehouse["events_daily"].selectExpr(
        "event_date AS date", "campaign_id", *COUNTS
    )
    revenue = warehouse["revenue_daily"].withColumnRenamed("transaction_date", "date")
    return union_by_name([funnel, revenue.select("date", "campaign_id", "net_revenue")])
