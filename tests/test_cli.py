"""Test CLI commands by running them in sequence against a small landing zone."""

import pytest

from adtally.cli import main
from adtally.models.graph import MODELS, REPORT
from adtally.models.queries import forex_rates_clean
from adtally.plans.warehouse import CHECKS, Warehouse
from adtally.settings import Settings
from adtally.sources.feeds import EVENTS, FOREX
from tests import small_case
from tests.builders import make_file_path, make_df, landed, make_models, write_files
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("built")
    landing_dir = write_files(
        base_dir / "landing", small_case.to_landed_lines(small_case.ROWS)
    )
    account_map_path = small_case.write_account_map(
        base_dir / "accounts.csv", small_case.ROWS
    )
    assert (
        main(["build", landing_dir, account_map_path, str(base_dir / "warehouse")]) == 0
    )
    return Warehouse(spark, str(base_dir / "warehouse"))


def test_build_publishes_all_models_despite_failed_checks(built):
    assert all(built.model(name).exists() for name in MODELS)
    assert collect_sorted_rows(built[REPORT]) == small_case.REPORT_ROWS
    assert (
        built.table(CHECKS, "data_tests").read().where("status = 'fail'").count() == 3
    )
    assert built.table(CHECKS, "source_freshness").read().count() == 7


@pytest.mark.parametrize(
    ("words", "status"),
    [
        ("freshness --as-of 2026-04-21T05:00:00Z", 0),
        ("freshness --as-of 2026-05-01", 1),
        ("test map_account_unique", 0),
        ("test", 1),
        ("gate", 1),
        ("gate --tolerance 1", 0),
        ("gate --tolerance 1 --strict", 1),
        ("check-totals", 0),
        ("check-models", 0),
        ("roll-back forex_rates --start 2026-01-01 --end 2026-01-31", 0),
        ("rebuild mart", 0),
        ("refresh --start 2026-04-21 --end 2026-04-21", 0),
        ("partial-run --deadline 2026-04-22T12:00:00Z", 0),
    ],
)
def test_commands_return_expected_exit_code_and_leave_report_unchanged(
    built, words, status
):
    command, *options = words.split()
    assert main([command, built.folder.path, *options]) == status
    assert collect_sorted_rows(built[REPORT]) == small_case.REPORT_ROWS


def test_refresh_requires_both_start_and_end():
    with pytest.raises(SystemExit):
        main(["refresh", "anywhere", "--start", "2026-04-21"])


def test_check_files_and_load_map_exit_nonzero_on_invalid_input(
    warehouse, tmp_path, capsys
):
    landing_dir = write_files(
        tmp_path / "landing", landed(make_file_path(FOREX), "date", "2026-04-20")
    )
    assert (
        main(["check-files", landing_dir, "--output", str(tmp_path / "findings")]) == 1
    )
    assert "failed with 2 findings" in capsys.readouterr().out
    findings_df = warehouse.spark.read.parquet(str(tmp_path / "findings"))
    assert collect_sorted_rows(findings_df, "rule") == [("missing_column",)] * 2
    duplicate_map_path = small_case.write_account_map(
        tmp_path / "accounts.csv", small_case.ROWS * 2
    )
    assert main(["load-map", duplicate_map_path, warehouse.folder.path]) == 1


def test_daily_run_applies_time_zone_and_publishes_before_failing(
    spark, warehouse, tmp_path
):
    # The event record is intentionally truncated.
    rows = small_case.to_landed_lines(small_case.ROWS) + landed(
        make_file_path(EVENTS, 2), "event_id", '"1'
    )
    rows += landed(make_file_path(FOREX).replace("v=1", "v=2"), "x")
    landing_dir = write_files(tmp_path / "landing", rows)
    warehouse_dir = warehouse.folder.path
    problems_path = str(tmp_path / "problems")
    main(
        [
            "load-map",
            small_case.write_account_map(tmp_path / "map.csv", small_case.ROWS),
            warehouse_dir,
        ]
    )
    assert (
        main(
            [
                "daily-run",
                landing_dir,
                warehouse_dir,
                "--zone",
                "Asia/Tokyo",
                "--output",
                problems_path,
            ]
        )
        == 1
    )
    assert collect_sorted_rows(
        spark.read.parquet(problems_path).where("kind IN ('load', 'feed_contract')")
    ) == [
        ("feed_contract", FOREX.name, "unknown_version", 1),
        ("load", EVENTS.name, "malformed", 1),
    ]
    tokyo_models = make_models(spark, small_case.ROWS, Settings(zone="Asia/Tokyo"))
    assert_same_rows(warehouse[REPORT], tokyo_models[REPORT])


def test_erase_succeeds_before_models_are_built(spark, warehouse, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", small_case.to_landed_lines(small_case.ROWS)
    )
    make_df(spark, "user_id string", [("u1",)]).write.parquet(
        str(tmp_path / "requests")
    )
    assert main(["stage", landing_dir, warehouse.folder.path]) == 0
    assert main(["erase", warehouse.folder.path, str(tmp_path / "requests")]) == 0
    assert warehouse[EVENTS.name].where("user_id = 'u1'").isEmpty()


def test_query_command_writes_result_to_parquet(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "forex_rates_clean", sample_dir, "--output", output_path]) == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path), forex_rates_clean(spark, sample_dir)
    )
