"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull

from adtally.operators.joins import with_salt


class CheckFailed(Exception):
    """Raised when a data quality check fails. ``findings`` holds the offending rows."""

    def __init__(self, check: str, findings: DataFrame):
        super().__init__(f"{check} failed")
        self.check = check
        self.findings = findings


def require_empty(findings: DataFrame, check: str) -> None:
    """Raise :class:`CheckFailed` if there are any findings."""
    if not findings.isEmpty():
        raise CheckFailed(check, findings)


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.where(isnull(column))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``, ignoring keys containing nulls."""
    key_counts = (
        df.dropna(subset=list(key)).groupBy(*key).agg(count("*").alias("copies"))
    )
    return key_counts.where("copies > 1")


def find_unaccepted_rows(
    df: DataFrame, column: str, accepted_values: Collection[str]
) -> DataFrame:
    """Return the rows where ``column`` is neither null nor in ``accepted_values``."""
    return df.where(~col(column).isin(*accepted_values))


def find_orphan_rows(
    children: DataFrame, parents: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Return child rows whose non-null key has no parent. Hot keys are salted by ``row_id_col``."""
    salted = with_salt(children.where(isnotnull(key)), [row_id_col])
    orphan_keys = salted.select(key, "_salt").distinct().join(parents, key, "left_anti")
    return salted.join(orphan_keys, [key, "_salt"], "left_semi").select(
        *children.columns
    )
