"""Changelogs for keyed tables, represented as signed rows.

A ``sign`` of 1 is an insert and -1 is a retraction; an update is one of each. A retraction carries
the full old row, so downstream consumers can reverse its contribution.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from adtally.operators.dedup import Precedence, row_number_by_key
from adtally.operators.joins import null_safe_semi_join, null_safe_anti_join

SIGN = "sign"
ADDED, RETRACTED = 1, -1


def with_sign(df: DataFrame, sign: int) -> DataFrame:
    """Mark every row as a change with the given sign."""
    return df.withColumn(SIGN, lit(sign))


def added(changes: DataFrame) -> DataFrame:
    """Return the inserted rows, without the sign column."""
    return changes.where(f"{SIGN} = {ADDED}").drop(SIGN)


def get_retracted_rows(changes: DataFrame) -> DataFrame:
    """Return the retracted rows, without the sign column."""
    return changes.where(f"{SIGN} = {RETRACTED}").drop(SIGN)


def compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the changes that turn ``old`` into ``new``. Each must contain distinct rows."""
    signed = with_sign(new, ADDED).unionByName(with_sign(old, RETRACTED))
    return (
        signed.groupBy(*new.columns)
        .agg(F.sum(SIGN).cast("int").alias(SIGN))
        .where(f"{SIGN} != 0")
    )


def compute_upsert_changes(
    existing: DataFrame, incoming: DataFrame, precedence: Precedence
) -> DataFrame:
    """Compute the changes from upserting ``incoming`` into ``existing``, each unique per key.

    New keys are inserted. An existing row is replaced only by a version with higher precedence, so
    stale loads and replays are no-ops.
    """
    matched = null_safe_semi_join(existing, incoming, precedence.key)
    row_number = row_number_by_key(
        precedence.key, [*precedence.order(incoming.columns), SIGN]
    )
    return (
        with_sign(incoming, ADDED)
        .unionByName(with_sign(matched, RETRACTED))
        .withColumn("_wins", row_number == 1)
        .where(f"_wins = ({SIGN} = {ADDED})")
        .drop("_wins")
    )


def apply_changes(
    existing: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``existing`` with the changes applied."""
    return null_safe_anti_join(existing, changes, key).unionByName(added(changes))
