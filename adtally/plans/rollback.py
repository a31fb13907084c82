"""Roll back bad loads and restore the rows they superseded."""

from collections.abc import Collection
from datetime import date

from pyspark.sql.functions import col

from adtally.concurrency import run_concurrently
from adtally.models.graph import CLEAN_MODEL_BY_SOURCE
from adtally.plans.upkeep import recompute_changed_days
from adtally.plans.upserts import roll_back_clean_rows
from adtally.plans.warehouse import Warehouse
from adtally.sources.feeds import FEEDS_BY_NAME, Feed, group_independent_feeds
from adtally.storage.scratch import Scratch

_ROLLBACK_MARKER = "withdrawing.json"


def roll_back_loads(
    warehouse: Warehouse, feeds: Collection[str], start: date, end: date
) -> None:
    """Remove the feeds' loads dated ``start`` through ``end`` from the raw history and models.

    Only keys whose current row came from those loads are re-ranked, and only changed partitions
    are rewritten. The files are recorded so that no later run or build re-ingests them. The rows
    are also removed from live tables, which reflect the change the next time they start.
    """
    if start is None or end is None or start > end:
        raise ValueError(f"not a range of load dates: {start} to {end}")
    if unknown := set(feeds) - FEEDS_BY_NAME.keys():
        raise ValueError(f"no such feed: {', '.join(sorted(unknown))}")
    finish_pending_rollback(warehouse)
    request = {"feeds": sorted(set(feeds)), "start": str(start), "end": str(end)}
    warehouse.folder.write_note(_ROLLBACK_MARKER, request)
    finish_pending_rollback(warehouse)


def finish_pending_rollback(warehouse: Warehouse) -> None:
    """Run the most recently requested rollback if it has not completed yet."""
    if not (request := warehouse.folder.read_note(_ROLLBACK_MARKER)):
        return
    start, end = request["start"], request["end"]
    is_in_range = col("load_date").between(
        date.fromisoformat(start), date.fromisoformat(end)
    )
    files = warehouse.ingested_files().read()
    warehouse.withdrawn_files().append(
        files.where(is_in_range & files.feed.isin(request["feeds"]))
    )

    def roll_back_feeds(feeds: list[Feed]) -> None:
        for feed in feeds:
            history = warehouse.source(feed.name)
            days = [day for day in history.days() if day and start <= day <= end]
            history.replace_days(history.read([]), days)
            for target in (warehouse, *warehouse.live_states()):
                clean_table = target.model(CLEAN_MODEL_BY_SOURCE[feed.name].name)
                if clean_table.exists():
                    retracted = clean_table.read().where(is_in_range)
                    roll_back_clean_rows(
                        target, feed, retracted, history.read(), scratch
                    )

    with Scratch(warehouse.spark, "rollback") as scratch:
        feeds = [FEEDS_BY_NAME[name] for name in request["feeds"]]
        run_concurrently(
            warehouse.spark, roll_back_feeds, group_independent_feeds(feeds)
        )
    recompute_changed_days(warehouse)
    warehouse.folder.write_note(_ROLLBACK_MARKER, None)
