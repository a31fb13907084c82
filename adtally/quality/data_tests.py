"""Data quality tests, each guarding against one kind of silent error in the report.

Every test except the reconciliation is based on value counts. A single aggregation counts each
value in every tested column, and each test is evaluated as a sum over those counts.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from adtally.models.graph import ModelLookup
from adtally.operators.assertions import (
    find_null_rows,
    find_duplicate_keys,
    require_empty,
    find_unaccepted_rows,
)
from adtally.operators.stacking import union_by_name, union_with_label
from adtally.quality.gates import breaches
from adtally.sources.feeds import ACCOUNT_MAP, AD_PLATFORMS


@dataclass(frozen=True)
class ValueTest:
    """A constraint on the values of string columns.

    Attributes:
        columns: The columns to test, each as ``table.column``.
        failures: SQL expression for the failure count of a single ``value``. The placeholders
            ``{0}``, ``{1}``, etc. are that value's row counts in the corresponding columns.
    """

    columns: tuple[str, ...]
    failures: str


def not_null(column: str) -> ValueTest:
    """Build a test that counts rows with a null value."""
    return ValueTest((column,), "if(value IS NULL, {0}, 0)")


def unique(column: str) -> ValueTest:
    """Build a test that counts distinct non-null values with duplicates."""
    return ValueTest((column,), "if(value IS NOT NULL AND {0} > 1, 1, 0)")


def accepted(column: str, values: Collection[str]) -> ValueTest:
    """Build a test that counts rows whose non-null value is not in ``values``."""
    return ValueTest(
        (column,), f"if(value NOT IN ({', '.join(map(repr, values))}), {{0}}, 0)"
    )


def foreign_key(column: str, parent_column: str) -> ValueTest:
    """Build a test that counts rows whose non-null value is missing from the parent column."""
    return ValueTest(
        (column, parent_column), "if(value IS NOT NULL AND {1} = 0, {0}, 0)"
    )


VALUE_TESTS = {
    "first_touch_user_not_null": not_null("first_touch.user_id"),
    "first_touch_user_unique": unique("first_touch.user_id"),
    "events_user_known": foreign_key("events_clean.user_id", "first_touch.user_id"),
    "billing_user_known": foreign_key("billing_clean.user_id", "first_touch.user_id"),
    "spend_channel_not_null": not_null("spend_daily.channel"),
    "map_account_not_null": not_null(f"{ACCOUNT_MAP}.account_id"),
    "map_account_unique": unique(f"{ACCOUNT_MAP}.account_id"),
    "map_channel_not_null": not_null(f"{ACCOUNT_MAP}.channel"),
    "map_platform_not_null": not_null(f"{ACCOUNT_MAP}.platform"),
    "map_platform_accepted": accepted(f"{ACCOUNT_MAP}.platform", AD_PLATFORMS),
}
RECONCILIATION_TEST = "spend_reconciles"
DATA_TESTS = (*VALUE_TESTS, RECONCILIATION_TEST)


def run_data_tests(
    tables: ModelLookup, test_names: Collection[str] = DATA_TESTS
) -> DataFrame:
    """Return one result row per named test. Every test runs even if others fail."""
    if unknown := set(test_names) - set(DATA_TESTS):
        raise ValueError(f"no such data test: {', '.join(sorted(unknown))}")
    results = []
    if value_tests := {
        name: test for name, test in VALUE_TESTS.items() if name in test_names
    }:
        results.append(_run_value_tests(tables, value_tests))
    if RECONCILIATION_TEST in test_names:
        violations = breaches(tables["spend_reconciliation"])
        results.append(
            violations.selectExpr(
                f"'{RECONCILIATION_TEST}' AS test_name", "count(*) AS failures"
            )
        )
    return union_by_name(results).withColumn(
        "status", F.expr("if(failures = 0, 'pass', 'fail')")
    )


def _run_value_tests(tables: ModelLookup, tests: dict[str, ValueTest]) -> DataFrame:
    def select_values(column: str) -> DataFrame:
        table_name, column_name = column.split(".")
        return tables[table_name].selectExpr(f"{column_name} AS value")

    columns = sorted({column for test in tests.values() for column in test.columns})
    value_counts = (
        union_with_label(
            "column", {column: select_values(column) for column in columns}
        )
        .groupBy("value")
        .agg(
            *[
                F.expr(f"count_if(column = '{column}') AS `{column}`")
                for column in columns
            ]
        )
    )
    failure_exprs = {
        name: test.failures.format(*[f"`{column}`" for column in test.columns])
        for name, test in tests.items()
    }
    sum_exprs = [
        f"coalesce(sum({expr}), 0) AS {name}" for name, expr in failure_exprs.items()
    ]
    return value_counts.selectExpr(*sum_exprs).unpivot(
        [], list(tests), "test_name", "failures"
    )


def require_passed(results: DataFrame, check_name: str = "data tests") -> None:
    """Raise ``CheckFailed`` if any result has a ``status`` of 'fail'."""
    require_empty(results.where("status = 'fail'"), check_name)


def validate_account_map(account_map: DataFrame) -> DataFrame:
    """Return one row per violated rule and invalid value in the manually maintained account map."""
    duplicates = find_duplicate_keys(account_map, ["account_id"])
    violations_by_rule = {
        "account_null": find_null_rows(account_map, "account_id").select("account_id"),
        "channel_null": find_null_rows(account_map, "channel").select("account_id"),
        "platform_null": find_null_rows(account_map, "platform").select("account_id"),
        "account_repeated": account_map.select("account_id").join(
            duplicates, "account_id", "semi"
        ),
        "platform_unknown": find_unaccepted_rows(
            account_map.select("platform"), "platform", AD_PLATFORMS
        ),
    }
    invalid_values = {
        rule: df.toDF("bad_value") for rule, df in violations_by_rule.items()
    }
    violations = union_with_label("rule", invalid_values)
    return violations.groupBy("rule", "bad_value").agg(count("*").alias("bad_rows"))
