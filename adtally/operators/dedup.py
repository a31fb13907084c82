"""Deduplication to one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def row_number_by_key(key: Sequence[str], order_by: Sequence[str]) -> Column:
    """Number the rows of each key from 1. ``order_by`` takes SQL sort terms like ``x DESC``."""
    return expr(
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    )


def keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key in the given order. Null is treated as a regular key value.

    Spark applies the limit in every task before the shuffle, so even a heavily skewed key shuffles
    only one row per task.
    """
    return (
        df.withColumn("_place", row_number_by_key(key, order_by))
        .where("_place = 1")
        .drop("_place")
    )


@dataclass(frozen=True)
class Precedence:
    """Deduplication rule that determines which version of a record to keep.

    The row with the greatest ``recency`` is kept. Ties are broken by the remaining columns from
    left to right, descending with nulls last, so the result is deterministic regardless of row
    order or task retries.
    """

    key: tuple[str, ...]
    recency: tuple[str, ...]

    def order(self, columns: Sequence[str]) -> list[str]:
        """Return the SQL sort terms that put the highest-precedence version first."""
        tiebreakers = [name for name in columns if name not in self.key + self.recency]
        return [f"`{name}` DESC" for name in (*self.recency, *tiebreakers)]

    def winners(self, versions: DataFrame) -> DataFrame:
        """Deduplicate to the highest-precedence version of each key."""
        return keep_first(versions, self.key, self.order(versions.columns))
