"""Row-level diffs between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, isnotnull, isnull, struct, when

from adtally.operators.joins import null_safe_join


def diff_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per added, removed or changed key, using null-safe comparison.

    Non-key columns are returned in the structs ``before`` and ``after``, which are null where the
    key is absent from that side.
    """
    values = struct(*[name for name in after.columns if name not in key])
    joined = null_safe_join(
        before.select(*key, values.alias("before")),
        after.select(*key, values.alias("after")),
        key,
        "full",
    )
    return joined.where("NOT before <=> after")


def outcome(*, added: str, removed: str, changed: str) -> Column:
    """Return the change type label for a row of :func:`diff_rows`."""
    return (
        when(isnull("before"), added).when(isnull("after"), removed).otherwise(changed)
    )


def changed_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of changed columns, or null for an added or removed row."""
    names = [
        when(expr(f"NOT before.`{name}` <=> after.`{name}`"), name) for name in columns
    ]
    return when(isnotnull("before") & isnotnull("after"), concat_ws(",", *names))
