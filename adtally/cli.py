"""Command-line interface with one subcommand per job, for manual or orchestrated runs.

A failed check prints the number of findings, shows the first rows, writes all findings to
``--output`` if given, and exits with status 1.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from adtally.models.graph import REPORT, Models
from adtally.operators.assertions import CheckFailed, require_empty
from adtally.plans import (
    build,
    checks,
    daily,
    dictionaries,
    erasure,
    ingest,
    refresh,
    rollback,
)
from adtally.plans.warehouse import LIVE, Warehouse
from adtally.quality import (
    data_tests,
    feed_contracts,
    freshness,
    gates,
    integrity,
    model_contracts,
)
from adtally.session import get_or_create_session
from adtally.settings import Settings
from adtally.sources.feeds import FEEDS_BY_NAME
from adtally.sources.landing import scan_account_map
from adtally.sources.lines import read_lines
from adtally.storage.scratch import Scratch, materialize
from adtally.streaming import attribution, spend
from adtally.streaming.landing import start_ingest
from adtally.streaming.runner import DRAIN, Pace

QUERY_PACKAGES = ("models", "sources", "quality", "analytics", "predictions", "plans")
LIVE_TABLES = {
    "events": attribution.LiveEvents,
    "first-touch": attribution.LiveFirstTouch,
    "revenue": attribution.LiveRevenue,
    "report": attribution.LiveReport,
    "pacing": spend.LivePacing,
    "alerts": spend.LiveAlerts,
}
MAX_DISPLAY_ROWS = 50
RUN_OPTIONS = ("--zone", "--currency", "--as-of")

ARGUMENTS = {
    "landing": {"help": "root folder of the landing zone"},
    "warehouse": {"help": "root folder of the stored tables"},
    "account_map": {"help": "CSV file with account_id, channel and platform"},
    "requests": {"help": "Parquet table with the user_id of each deletion request"},
    "selection": {"nargs": "+", "help": "sources, models or layers"},
    "tests": {
        "nargs": "*",
        "default": data_tests.DATA_TESTS,
        "help": "test names (default: all)",
    },
    "table": {"choices": LIVE_TABLES},
    "query": {"help": "name of a function in one of the queries modules"},
    "data_dir": {"help": "folder with one <table>.parquet per input table"},
    "feeds": {"nargs": "+", "choices": FEEDS_BY_NAME},
    "--output": {"help": "new folder to write the whole result, or all findings, to"},
    "--zone": {
        "help": "time zone of the reporting days (default: as last built, or New York)"
    },
    "--currency": {"help": "currency of the rates (default: as last built, or USD)"},
    "--multi-line": {
        "nargs": "+",
        "default": (),
        "choices": FEEDS_BY_NAME,
        "help": "CSV feeds whose text may hold line breaks",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "first load date to look at (default: all)",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time of the check (default: now)",
    },
    "--deadline": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "last load time",
    },
    "--start": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day of the range",
    },
    "--end": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last day of the range",
    },
    "--keep-since": {"type": date.fromisoformat, "help": "first load date to retain"},
    "--tolerance": {
        "type": Decimal,
        "default": gates.TOLERANCE,
        "help": "as a fraction",
    },
    "--strict": {
        "action": "store_true",
        "help": "also fail spend that has no platform total",
    },
    "--every": {
        "type": int,
        "help": "seconds between batches (default: drain and stop)",
    },
    "--files-per-batch": {"type": int, "default": DRAIN.files_per_batch},
}

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that accepts the named ``ARGUMENTS``."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("build", "landing", "account_map", "warehouse", *RUN_OPTIONS, "--multi-line")
def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the raw history, all models and their checks from a clean landing zone."""
    build.build_from_landing(
        _open_warehouse_with_settings(spark, args),
        args.landing,
        args.account_map,
        _resolve_as_of(args),
        args.multi_line,
    )


@command("daily-run", "landing", "warehouse", *RUN_OPTIONS, "--output")
def _daily_run(spark: SparkSession, args: Namespace) -> None:
    """Ingest newly landed files, update the models, then fail if any problem was found."""
    warehouse = _open_warehouse_with_settings(spark, args)
    daily.daily_run(warehouse, args.landing, _resolve_as_of(args))
    checks.require_no_problems(warehouse)


@command("stage", "landing", "warehouse", "--since")
def _stage(spark: SparkSession, args: Namespace) -> None:
    """Append newly landed files to the raw tables and the quarantine without updating models."""
    ingest.ingest_landing_zone(
        Warehouse(spark, args.warehouse), args.landing, args.since
    )


@command("roll-back", "warehouse", "feeds", "--start", "--end")
def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back the feeds' loads in a load date range, restoring earlier row versions."""
    rollback.roll_back_loads(
        Warehouse(spark, args.warehouse), args.feeds, args.start, args.end
    )


@command("load-map", "account_map", "warehouse", "--output")
def _load_map(spark: SparkSession, args: Namespace) -> None:
    """Load the account map, and fail if it violates a validation rule."""
    account_map = scan_account_map(spark, args.account_map)
    dictionaries.load_account_map(Warehouse(spark, args.warehouse), account_map)


@command("rebuild", "warehouse", "selection")
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stored models that depend on the selection."""
    warehouse = Warehouse(spark, args.warehouse)
    build.rebuild(warehouse, warehouse.sources(), args.selection)


@command("refresh", "warehouse", "--start", "--end")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute the report for a date range and its lookback window from the raw history."""
    warehouse = Warehouse(spark, args.warehouse)
    models = Models(warehouse.sources().without_lineage(), warehouse.settings)
    refresh.refresh_report(warehouse, models, args.start, args.end)


@command("partial-run", "warehouse", "--deadline")
def _partial_run(spark: SparkSession, args: Namespace) -> None:
    """Publish a flagged partial report from data loaded by the deadline, and list late feeds."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.partial_run(warehouse, warehouse.sources(), args.deadline)


@command("erase", "warehouse", "requests", "--keep-since")
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Apply deletion requests and the retention limit to the raw history and the models."""
    requests = spark.read.parquet(args.requests)
    erasure.erase_users(Warehouse(spark, args.warehouse), requests, args.keep_since)


@command("freshness", "warehouse", "--as-of", "--output")
def _freshness(spark: SparkSession, args: Namespace) -> None:
    """Fail if any feed is stale."""
    sources = _open_warehouse_for_reading(spark, args).sources()
    freshness.require_fresh(freshness.source_freshness(sources, _resolve_as_of(args)))


@command("test", "warehouse", "tests", "--output")
def _test(spark: SparkSession, args: Namespace) -> None:
    """Run the data tests on the stored models, and fail if any test fails."""
    warehouse = _open_warehouse_for_reading(spark, args)
    data_tests.require_passed(data_tests.run_data_tests(warehouse, args.tests))


@command("gate", "warehouse", "--tolerance", "--strict", "--output")
def _gate(spark: SparkSession, args: Namespace) -> None:
    """Fail if modelled spend differs from a platform's daily total by more than the tolerance."""
    find_breaches = gates.strict_breaches if args.strict else gates.breaches
    reconciliation = _open_warehouse_for_reading(spark, args)["spend_reconciliation"]
    require_empty(find_breaches(reconciliation, args.tolerance), "spend reconciliation")


@command("check-totals", "warehouse", "--output")
def _check_totals(spark: SparkSession, args: Namespace) -> None:
    """Fail if the report's totals differ from those of its inputs."""
    warehouse = _open_warehouse_for_reading(spark, args)
    tables = [
        warehouse[name]
        for name in (REPORT, "spend_daily", "events_daily", "revenue_daily")
    ]
    data_tests.require_passed(integrity.compare_totals(*tables), "report totals")


@command("check-models", "warehouse", "--output")
def _check_models(spark: SparkSession, args: Namespace) -> None:
    """Fail if a stored model violates its contract."""
    violation_counts = model_contracts.count_model_violations(
        _open_warehouse_for_reading(spark, args)
    )
    require_empty(violation_counts.where("violations > 0"), "model contracts")


@command("check-files", "landing", "--output")
def _check_files(spark: SparkSession, args: Namespace) -> None:
    """Fail if a landed file violates the contract for its feed and version."""
    scratch = Scratch(spark, "feed-check")
    lines = read_lines(spark, [args.landing], scratch)
    require_empty(
        feed_contracts.find_contract_violations(lines, scratch), "feed contracts"
    )


@command("watch", "landing", "warehouse", "--every", "--files-per-batch")
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest files continuously as they land."""
    start_ingest(
        Warehouse(spark, args.warehouse), args.landing, _build_trigger_config(args)
    ).awaitTermination()


@command("live", "table", "warehouse", "--every", "--files-per-batch")
def _live(spark: SparkSession, args: Namespace) -> None:
    """Stream updates to a live table from the raw tables of an existing warehouse."""
    warehouse = _open_warehouse_for_reading(spark, args)
    state_dir = f"{warehouse.folder.path}/{LIVE}/{args.table}"
    table = LIVE_TABLES[args.table](spark, state_dir, warehouse, warehouse.settings)
    source_paths = {feed.name: warehouse.source(feed.name).path for feed in table.feeds}
    table.start(source_paths, _build_trigger_config(args)).awaitTermination()
    table.read().show(MAX_DISPLAY_ROWS)


@command("query", "query", "data_dir", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet input tables."""
    queries = discover_queries()
    if args.query not in queries:
        raise SystemExit(
            f"no query {args.query!r}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[args.query](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = [
        import_module(f"adtally.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse_with_settings(spark: SparkSession, args: Namespace) -> Warehouse:
    saved_settings = Warehouse(spark, args.warehouse).settings
    settings = Settings(
        args.zone or saved_settings.zone, args.currency or saved_settings.currency
    )
    return Warehouse(spark, args.warehouse, settings)


def _open_warehouse_for_reading(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, recover=False)


def _resolve_as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)


def _build_trigger_config(args: Namespace) -> Pace:
    return Pace(
        args.files_per_batch, timedelta(seconds=args.every) if args.every else None
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="adtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    try:
        args.run(get_or_create_session(), args)
    except CheckFailed as error:
        findings = materialize(error.findings)
        print(f"{error} with {findings.count()} findings")
        findings.show(MAX_DISPLAY_ROWS, truncate=False)
        if args.output:
            findings.write.parquet(args.output)
        return 1
    return 0
