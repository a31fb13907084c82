"""Build and publish all models from the landing zone, or rebuild a selected subset."""

from collections.abc import Collection
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame

from adtally.concurrency import job_pool
from adtally.models.attribution import TOTALS_SELECTOR_BY_MODEL, daily_totals
from adtally.models.graph import MODELS, RANKING_COLUMNS, REPORT, Model, downstream_of
from adtally.operators.shortlist import KeyHashFilter
from adtally.plans.checks import finish_run, record_freshness
from adtally.plans.ingest import import_history
from adtally.plans.warehouse import Warehouse
from adtally.sources.feeds import ACCOUNT_MAP, FEEDS_BY_NAME
from adtally.sources.landing import scan_account_map, scan_feed
from adtally.sources.tables import Sources
from adtally.storage.scratch import Scratch

_COMBINED_TOTALS = "daily_totals"


@dataclass(frozen=True)
class RunResult:
    """The published report and one message per non-blocking problem."""

    report: DataFrame
    problems: list[str]


def build_from_landing(
    warehouse: Warehouse,
    landing_root: str,
    account_map_path: str,
    as_of: datetime,
    multi_line: Collection[str] = (),
) -> RunResult:
    """Run a full build: import raw history, check freshness, build all models and run data tests.

    Files are parsed in strict mode. If the landing zone has malformed files, use the daily run,
    which quarantines invalid lines and does a full build when the warehouse is empty.
    ``multi_line`` lists the CSV feeds whose fields may contain line breaks.
    """
    spark = warehouse.spark
    warehouse.source(ACCOUNT_MAP).overwrite(scan_account_map(spark, account_map_path))

    def read_feed(name: str) -> DataFrame:
        return scan_feed(
            spark, landing_root, FEEDS_BY_NAME[name], multi_line=name in multi_line
        )

    with warehouse.building(in_full=True):
        sources = import_history(warehouse, Sources(read_feed))
        record_freshness(warehouse, as_of)
        models = build_models(warehouse, sources)
    return RunResult(models[REPORT], finish_run(warehouse, sources.replacing(models)))


def build_models(
    warehouse: Warehouse,
    sources: Sources,
    names: Collection[str] = tuple(MODELS),
    *,
    clustered: bool = False,
) -> dict[str, DataFrame]:
    """Materialize and publish the named models, and return them as read back from storage.

    Each model starts as soon as its inputs are materialized and reads them from storage, so feeds
    are deduplicated only once. An input not in ``names`` is read from its existing table, or
    computed on the fly if it has none.

    For the large feeds and installs, only rows with duplicate keys are shuffled and ranked, so a
    date partition may contain several separately sorted files. Set ``clustered`` to shuffle all
    rows and sort each partition as a whole.
    """
    futures: dict[str, Future] = {}

    @cache
    def resolve(name: str) -> DataFrame:
        if name in names:
            return futures[name].result()
        if name not in MODELS:
            return sources[name]
        if warehouse.model(name).exists():
            return warehouse[name]
        return compute(MODELS[name]).drop(*RANKING_COLUMNS)

    def compute(model: Model) -> DataFrame:
        return model.compute(
            [resolve(name) for name in model.inputs], warehouse.settings
        )

    def deduplicate(model: Model) -> DataFrame:
        input_df = resolve(*model.inputs)
        settings = warehouse.settings
        duplicate_keys = KeyHashFilter.repeated(
            model.versions(input_df, settings), model.choice.key, scratch
        )
        deduped_df = model.compute([duplicate_keys.listed(input_df)], settings)
        return model.layout.in_place(
            model.versions(duplicate_keys.unlisted(input_df), settings), deduped_df
        )

    def flatten_and_deduplicate(model: Model) -> DataFrame:
        versions = model.flatten(resolve(*model.inputs))
        duplicate_keys = KeyHashFilter.repeated(versions, model.precedence.key, scratch)
        deduped_df = model.precedence.winners(duplicate_keys.listed(versions))
        return model.layout.in_place(duplicate_keys.unlisted(versions), deduped_df)

    def is_materialized(name: str) -> bool:
        return name in names or name not in MODELS or warehouse.model(name).exists()

    def build_combined_totals() -> DataFrame:
        activity_models = ("events_clean", "billing_clean")
        totals = daily_totals(
            *map(resolve, (*activity_models, "first_touch")),
            stored=all(map(is_materialized, activity_models)),
            stored_touches=is_materialized("first_touch"),
        )
        return scratch.materialize(totals)

    def build_model(model: Model) -> DataFrame:
        table = warehouse.model(model.name)
        if model.choice and not clustered and is_materialized(*model.inputs):
            table.recompute(deduplicate(model), arranged=True)
        elif model.flatten and not clustered:
            table.recompute(flatten_and_deduplicate(model), arranged=True)
        elif model.name in TOTALS_SELECTOR_BY_MODEL and _COMBINED_TOTALS in futures:
            table.recompute(
                TOTALS_SELECTOR_BY_MODEL[model.name](futures[_COMBINED_TOTALS].result())
            )
        else:
            table.recompute(compute(model))
        return model.publish(table.read())

    needs_combined_totals = all(name in names for name in TOTALS_SELECTOR_BY_MODEL)
    with Scratch(warehouse.spark, "build") as scratch, job_pool(
        warehouse.spark
    ) as submit:
        for model in MODELS.values():
            if (
                needs_combined_totals
                and model.name in TOTALS_SELECTOR_BY_MODEL
                and _COMBINED_TOTALS not in futures
            ):
                futures[_COMBINED_TOTALS] = submit(build_combined_totals)
            if model.name in names:
                futures[model.name] = submit(build_model, model)
    return {name: futures[name].result() for name in MODELS if name in names}


def rebuild(
    warehouse: Warehouse, sources: Sources, selection: Collection[str]
) -> dict[str, DataFrame]:
    """Rebuild the materialized models downstream of the selected sources, models or layers."""
    names = [
        name for name in downstream_of(selection) if warehouse.model(name).exists()
    ]
    with warehouse.building(in_full=False):
        return build_models(warehouse, sources, names)
