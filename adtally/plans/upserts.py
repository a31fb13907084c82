"""Upsert into the clean feed and first-touch tables, rewriting only the changed date partitions.

Each write first marks its days as changed so that :mod:`adtally.plans.upkeep` can refresh the
downstream models.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adtally.models.graph import CLEAN_MODEL_BY_SOURCE, RANKING_COLUMNS
from adtally.models.touches import (
    get_user_cohorts,
    all_touches,
    compute_first_touch_changes,
)
from adtally.operators.changes import (
    ADDED,
    SIGN,
    added,
    compute_changes,
    get_retracted_rows,
    with_sign,
    compute_upsert_changes,
)
from adtally.operators.diff import diff_rows, outcome
from adtally.operators.joins import (
    fits_broadcast,
    null_safe_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from adtally.operators.shortlist import KeyHashFilter
from adtally.operators.stacking import union_by_name
from adtally.plans.warehouse import Warehouse
from adtally.sources.feeds import EVENTS, INSTALL, USER_FEEDS, Feed
from adtally.storage.scratch import Scratch
from adtally.storage.table import Days, Table

# Returns a superset of the date partitions where a table's column contains any of the given values.
PartitionLocator = Callable[[Table, str, DataFrame], Days]

# Maps each daily aggregate to the clean feed whose rows it attributes by first touch.
ATTRIBUTED_MODEL_SOURCES = {
    "events_daily": "events_clean",
    "revenue_daily": "billing_clean",
}

_OUTCOMES = {"added": "inserted", "removed": "deleted", "changed": "updated"}


def upsert_feed(
    warehouse: Warehouse,
    feed: Feed,
    raw_df: DataFrame,
    scratch: Scratch,
    locator: PartitionLocator = Table.days_with,
) -> DataFrame:
    """Upsert raw rows into the feed's clean table and return the signed changes.

    The feed's precedence rule resolves key conflicts, so upserts are order-independent and
    idempotent. Upserting events also updates the first-touch table if it exists. ``raw_df`` should
    be materialized because it is read several times, including by the returned DataFrame.
    """
    changes = _compute_feed_changes(warehouse, feed, raw_df, scratch, locator)
    _apply_feed_changes(warehouse, feed, changes, scratch, locator)
    return changes


def merge_first_touch(
    warehouse: Warehouse, raw_events: DataFrame, scratch: Scratch
) -> DataFrame:
    """Upsert raw events into the events and first-touch tables; return the first-touch changes."""
    changes = _compute_feed_changes(
        warehouse, EVENTS, raw_events, scratch, Table.days_with
    )
    return _apply_feed_changes(warehouse, EVENTS, changes, scratch, Table.days_with)


def roll_back_clean_rows(
    warehouse: Warehouse,
    feed: Feed,
    retracted: DataFrame,
    remaining: DataFrame,
    scratch: Scratch,
) -> None:
    """Replace each retracted clean row with the top-ranked ``remaining`` raw row for its key."""
    model = CLEAN_MODEL_BY_SOURCE[feed.name]
    retracted = scratch.materialize(retracted)
    if model.choice and not fits_broadcast(remaining):
        remaining = KeyHashFilter.of(retracted, model.choice.key, scratch).listed(
            remaining
        )
    deduplicated = model.compute([remaining], warehouse.settings)
    changes = compute_changes(
        retracted, null_safe_semi_join(deduplicated, retracted, model.precedence.key)
    )
    _apply_feed_changes(
        warehouse, feed, scratch.materialize(changes), scratch, Table.days_with
    )


def mark_reattributed_days(
    warehouse: Warehouse,
    touch_changes: DataFrame,
    locator: PartitionLocator = Table.days_with,
) -> None:
    """Mark the daily aggregates as changed on days with activity from users who changed cohort."""
    cohorts = get_user_cohorts(touch_changes, SIGN)
    cohort_changes = compute_changes(get_retracted_rows(cohorts), added(cohorts))
    for totals_name, source_name in ATTRIBUTED_MODEL_SOURCES.items():
        if warehouse.model(totals_name).exists():
            active_days = locator(
                warehouse.model(source_name), "user_id", cohort_changes
            )
            warehouse.note_changed_days(totals_name, active_days)
    install_days = warehouse.model("first_touch").days_of(touch_changes)
    warehouse.note_changed_days("events_daily", install_days)


def _compute_feed_changes(
    warehouse: Warehouse,
    feed: Feed,
    raw_df: DataFrame,
    scratch: Scratch,
    locator: PartitionLocator,
) -> DataFrame:
    model = CLEAN_MODEL_BY_SOURCE[feed.name]
    table = warehouse.model(model.name)
    settings = warehouse.settings

    def read_candidate_partitions(df: DataFrame) -> DataFrame:
        # Only events and transactions can move between partitions; all other keys include the date.
        days = (
            locator(table, *feed.key, df) if feed in USER_FEEDS else table.days_of(df)
        )
        return table.read(days)

    if not model.choice or fits_broadcast(raw_df):
        incoming = scratch.materialize(model.compute([raw_df], settings))
        return scratch.materialize(
            compute_upsert_changes(
                read_candidate_partitions(incoming), incoming, model.precedence
            )
        )
    if feed in USER_FEEDS:
        existing, duplicate_filter = _read_matching_partitions(
            table, *feed.key, raw_df, scratch, locator
        )
    else:
        existing = read_candidate_partitions(model.versions(raw_df, settings))
        duplicate_filter = KeyHashFilter.repeated(
            raw_df, model.choice.key, scratch, existing
        )
    incoming = scratch.materialize(
        model.compute([duplicate_filter.listed(raw_df)], settings)
    )
    changes = compute_upsert_changes(
        duplicate_filter.listed(existing), incoming, model.precedence
    )
    inserts = model.versions(duplicate_filter.unlisted(raw_df), settings)
    # Only the changes that depend on the table must be materialized before it is modified.
    return union_by_name(
        [with_sign(inserts, ADDED), scratch.materialize(table.layout.by_day(changes))]
    )


def _read_matching_partitions(
    table: Table,
    column: str,
    values: DataFrame,
    scratch: Scratch,
    locator: PartitionLocator,
) -> tuple[DataFrame, KeyHashFilter]:
    """Return the rows of partitions containing any of the values, and a duplicate-key filter."""
    if locator is not Table.days_with or fits_broadcast(values):
        existing = table.read(locator(table, column, values))
        return existing, KeyHashFilter.repeated(values, [column], scratch, existing)
    # Locating the partitions first would shuffle the same hashes twice, so derive the partitions
    # from the duplicate hashes instead.
    existing = table.read()
    duplicate_filter = KeyHashFilter.repeated(values, [column], scratch, existing)
    if duplicate_filter.hashes is None:
        return table.read(locator(table, column, values)), duplicate_filter
    return (
        table.read(table.days_of(duplicate_filter.listed(existing))),
        duplicate_filter,
    )


def _apply_feed_changes(
    warehouse: Warehouse,
    feed: Feed,
    changes: DataFrame,
    scratch: Scratch,
    locator: PartitionLocator,
) -> DataFrame | None:
    """Apply changes to a clean feed and return any resulting changes to the first-touch table."""
    model = CLEAN_MODEL_BY_SOURCE[feed.name]
    touches = warehouse.model("first_touch")
    touch_changes = None
    if feed is EVENTS and touches.exists():
        touch_changes = _derive_first_touch_changes(
            warehouse, changes, scratch, locator
        )
        mark_reattributed_days(warehouse, touch_changes, locator)
        touches.apply(touch_changes, ["user_id"])
    # Write the feed last so that a run interrupted before this point detects the same changes.
    table = warehouse.model(model.name)
    warehouse.note_changed_days(model.name, table.days_of(changes))
    table.apply(changes, model.precedence.key)
    return touch_changes


def _derive_first_touch_changes(
    warehouse: Warehouse,
    event_changes: DataFrame,
    scratch: Scratch,
    locator: PartitionLocator,
) -> DataFrame:
    events = warehouse.model("events_clean")
    touches = warehouse.model("first_touch")
    changed_events = event_changes.withColumnRenamed("event_id", "install_event_id")
    new_installs = added(event_changes).where(col("event_type") == INSTALL)

    def find_matching_touches(
        column: str, values: DataFrame
    ) -> tuple[DataFrame, KeyHashFilter]:
        existing, key_filter = _read_matching_partitions(
            touches, column, values, scratch, locator
        )
        matched = null_safe_semi_join(
            key_filter.listed(existing), key_filter.listed(values), [column]
        )
        return scratch.materialize(matched), key_filter

    stale_touches, _ = find_matching_touches("install_event_id", changed_events)
    existing_touches, duplicate_filter = find_matching_touches("user_id", new_installs)
    valid_touches = null_safe_anti_join(existing_touches, stale_touches, ["user_id"])
    candidates = events.read(
        _get_candidate_install_days(touches.days_of(stale_touches), events.days())
    )
    if not fits_broadcast(candidates):
        candidates = KeyHashFilter.of(stale_touches, ["user_id"]).listed(candidates)
    candidates = null_safe_anti_join(
        candidates, get_retracted_rows(event_changes), EVENTS.key
    )
    changes = compute_first_touch_changes(
        valid_touches, stale_touches, duplicate_filter.listed(new_installs), candidates
    )
    if duplicate_filter.hashes is not None:
        new_user_touches = with_sign(
            all_touches(duplicate_filter.unlisted(new_installs)), ADDED
        )
        changes = union_by_name([new_user_touches, touches.layout.by_day(changes)])
    return scratch.materialize(changes)


def _get_candidate_install_days(install_days: Days, stored_days: Days) -> Days:
    """Return the stored days that may contain an install later than one on ``install_days``."""
    if not install_days or None in install_days:
        return stored_days if install_days else []
    # When DST ends at midnight, a later timestamp can fall on the previous local date.
    earliest_day = str(date.fromisoformat(min(install_days)) - timedelta(1))
    return [day for day in stored_days if day and day >= earliest_day]


def with_upsert_outcome(
    df: DataFrame, changes: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Add an ``outcome`` column showing whether each row was inserted, updated or unchanged."""
    values = changes.drop("data_source", *RANKING_COLUMNS)
    outcomes = diff_rows(get_retracted_rows(values), added(values), key).select(
        *key, outcome(**_OUTCOMES).alias("outcome")
    )
    return null_safe_join(df, outcomes, key, "left").fillna({"outcome": "unchanged"})


def get_reattributed_users(changes: DataFrame) -> DataFrame:
    """Return the users whose first-touch campaign or install time changed."""
    touches = changes.selectExpr(
        "user_id",
        "first_touch_campaign_id AS campaign_id",
        "first_install_at_utc AS install_at_utc",
        "sign",
    )
    return diff_rows(get_retracted_rows(touches), added(touches), ["user_id"]).select(
        "user_id",
        outcome(**_OUTCOMES).alias("outcome"),
        col("before.campaign_id").alias("old_campaign_id"),
        col("after.campaign_id").alias("new_campaign_id"),
        col("before.install_at_utc").alias("old_install_at_utc"),
        col("after.install_at_utc").alias("new_install_at_utc"),
    )
