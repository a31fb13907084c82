"""Incrementally recompute the model partitions affected by recorded changes.

Each date partition of a derived model depends on the same date in its inputs and on three undated
tables: first touch, the account map and the campaign map. A change to one of those tables marks
the affected days as changed.
"""

from collections.abc import Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame

from adtally.concurrency import job_pool
from adtally.models.attribution import TOTALS_SELECTOR_BY_MODEL, daily_totals
from adtally.models.graph import MODELS, RANKING_COLUMNS, REPORT, Model
from adtally.operators.changes import ADDED, compute_changes, with_sign
from adtally.operators.joins import estimate_size_bytes, null_safe_semi_join
from adtally.plans.upserts import ATTRIBUTED_MODEL_SOURCES, mark_reattributed_days
from adtally.plans.warehouse import ALL_DAYS, Warehouse
from adtally.sources.feeds import ACCOUNT_MAP
from adtally.storage.scratch import Scratch
from adtally.storage.table import Days

_CAMPAIGN_MAP = "campaign_channel_map"
_UNDATED_TABLES = ("first_touch", ACCOUNT_MAP, _CAMPAIGN_MAP)


def adopt(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Store an externally maintained model or account map and mark the affected days as changed."""
    table = warehouse.table_of(name)
    with Scratch(warehouse.spark, "adopt") as scratch:
        df = scratch.materialize(df)
        changes = with_sign(df, ADDED)
        if table.exists():
            changes = scratch.materialize(compute_changes(table.read(), df))
        if name == ACCOUNT_MAP:
            warehouse.note_changed_days(
                "spend_daily", [] if changes.isEmpty() else [ALL_DAYS]
            )
            table.overwrite(df)
            return
        if name == "first_touch":
            mark_reattributed_days(warehouse, changes)
        days = table.days_of(changes)
        warehouse.note_changed_days(name, days)
        table.recompute(df, days)


def recompute_changed_days(
    warehouse: Warehouse, extra_models: Sequence[Model] = ()
) -> None:
    """Refresh the stored models whose inputs are also stored, plus any ``extra_models``.

    The change markers are cleared only at the end, so the next run retries an interrupted one.
    """
    derived_models = [
        model
        for model in MODELS.values()
        if not model.precedence
        and model.name != "first_touch"
        and all(
            warehouse.table_of(name).exists() for name in (model.name, *model.inputs)
        )
    ]
    futures: dict[str, Future] = {}

    def recompute(model: Model) -> None:
        for name in futures.keys() & model.inputs:
            futures[name].result()
        if not (days := _get_affected_days(warehouse, model)):
            return
        if model.name == _CAMPAIGN_MAP:
            _refresh_campaign_map(warehouse, scratch)
            return
        if (
            model.name in ATTRIBUTED_MODEL_SOURCES
            and totals_future.result() is not None
        ):
            df = TOTALS_SELECTOR_BY_MODEL[model.name](totals_future.result())
        else:
            df = _compute_model(warehouse, model, _to_day_filter(days))
        warehouse.table(model.layer, model.name, model.layout).recompute(
            df, _to_day_filter(days)
        )

    with Scratch(warehouse.spark, "upkeep") as scratch, job_pool(
        warehouse.spark
    ) as submit:
        totals_future = submit(
            _compute_combined_totals, warehouse, derived_models, scratch
        )
        for model in (*derived_models, *extra_models):
            futures[model.name] = submit(recompute, model)
    warehouse.forget_changed_days()


def _get_affected_days(warehouse: Warehouse, model: Model) -> set[str | None]:
    dated_inputs = [
        MODELS[name]
        for name in model.inputs
        if name in MODELS and name not in _UNDATED_TABLES
    ]
    upstream_days = [
        _get_affected_days(warehouse, upstream) for upstream in dated_inputs
    ]
    return warehouse.changed_days(model.name).union(*upstream_days)


def _to_day_filter(days: set[str | None]) -> Days | None:
    return None if ALL_DAYS in days else days


def _compute_model(warehouse: Warehouse, model: Model, days: Days | None) -> DataFrame:
    inputs = [_get_input_rows(warehouse, name, days) for name in model.inputs]
    return model.compute(inputs, warehouse.settings)


def _get_input_rows(warehouse: Warehouse, name: str, days: Days | None) -> DataFrame:
    """Return an input's rows for the given days, computing them if the input is not stored."""
    if name in _UNDATED_TABLES:
        return warehouse[name]
    if warehouse.model(name).exists():
        return warehouse.model(name).read(days).drop(*RANKING_COLUMNS)
    return _compute_model(warehouse, MODELS[name], days)


def _compute_combined_totals(
    warehouse: Warehouse, models: Sequence[Model], scratch: Scratch
) -> DataFrame | None:
    """Compute funnel and revenue totals with a single first-touch join, only if both are stale."""
    stale_days = [
        _get_affected_days(warehouse, model)
        for model in models
        if model.name in ATTRIBUTED_MODEL_SOURCES
    ]
    if len(stale_days) < len(ATTRIBUTED_MODEL_SOURCES) or not all(stale_days):
        return None
    days = _to_day_filter(set().union(*stale_days))
    events, billing = (
        _get_input_rows(warehouse, name, days)
        for name in ATTRIBUTED_MODEL_SOURCES.values()
    )
    touches = warehouse["first_touch"]
    # Pre-filtering to active users is only worth the cost when there are few of them.
    if (
        estimate_size_bytes(events) + estimate_size_bytes(billing)
        < estimate_size_bytes(touches) / 2
    ):
        active_users = (
            events.select("user_id").union(billing.select("user_id")).distinct()
        )
        touches = null_safe_semi_join(
            touches, scratch.materialize(active_users), ["user_id"]
        )
    return scratch.materialize(daily_totals(events, billing, touches, stored=True))


def _refresh_campaign_map(warehouse: Warehouse, scratch: Scratch) -> None:
    """Rebuild the campaign map and mark report days containing a relabelled campaign as changed."""
    table = warehouse.model(_CAMPAIGN_MAP)
    report = warehouse.model(REPORT)
    labels = scratch.materialize(
        _compute_model(warehouse, MODELS[_CAMPAIGN_MAP], days=None)
    )
    changes = scratch.materialize(compute_changes(table.read(), labels))
    if not changes.isEmpty():
        if report.exists():
            warehouse.note_changed_days(
                REPORT, report.days_with("campaign_id", changes)
            )
        table.overwrite(labels)
