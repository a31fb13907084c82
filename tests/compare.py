"""Helpers for comparing results as multisets of plain Python rows."""

from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from adtally import sql_definitions
from adtally.sources.tables import SCHEMAS


def _normalize_value(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_key(row: tuple) -> list:
    rounded = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [(0,) if value is None else (1, value) for value in rounded]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, with nulls first and timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    values = [map(_normalize_value, column.to_pylist()) for column in result.columns]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a floating-point tolerance."""
    approx_rows = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in collect_sorted_rows(expected)
    ]
    assert collect_sorted_rows(actual) == approx_rows


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB on the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(sql_definitions.build_sql_query(name)).to_arrow_table()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as its SQL definition."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("tz=")[0]) for field in table.schema
        ]

    actual = result.toArrow()
    expected = run_sql(name, data_dir)
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
