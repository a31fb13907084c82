"""Null-safe joins and skew-resistant joins."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr

from adtally.operators.stacking import with_shuffle_reuse

SALT_BUCKETS = 2**12
# Hot key detection counts rows per hash bucket. A bucket with at most FEW_ROWS rows is never hot.
_KEY_GROUPS, FEW_ROWS = 2**12, 2**10

LookupJoinType = Literal["inner", "left", "left_semi", "left_anti"]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows' expected size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Key columns appear only once."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def null_safe_semi_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, treating nulls as equal."""
    return null_safe_join(df, keys_df.select(*key), key, "left_semi")


def null_safe_anti_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, treating nulls as equal."""
    return null_safe_join(df, keys_df.select(*key), key, "left_anti")


def with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add ``_salt`` to split a key's rows into buckets. Salts are stable across task retries."""
    return df.withColumn("_salt", F.hash(*spread_by).bitwiseAND(SALT_BUCKETS - 1))


def build_hot_key_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every hot key, with a few false positives.

    All rows are counted, bucketed by key hash. A bucket is hot if it exceeds both ``FEW_ROWS`` and
    twice the mean bucket size, so no key outside those buckets can overload a task.
    """
    bucket_expr = f"pmod(xxhash64(`{key}`), {_KEY_GROUPS})"
    # Safe to collect: the result is bounded by the number of buckets.
    bucket_sizes = df.groupBy(expr(bucket_expr)).count().collect()
    threshold = max(FEW_ROWS, 2 * sum(size for _, size in bucket_sizes) / _KEY_GROUPS)
    hot_buckets = ", ".join(
        str(bucket) for bucket, size in bucket_sizes if size > threshold
    )
    return expr(f"{bucket_expr} IN ({hot_buckets})" if hot_buckets else "false")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: LookupJoinType,
    *,
    spread_by: Sequence[str],
    share_facts: bool = False,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key, avoiding skew from hot keys.

    A lookup that is known to be small is broadcast. Otherwise the facts are salted by the
    ``spread_by`` columns, and each lookup row is replicated only for the salts present in its
    facts: a typical key needs a row or two, and a hot key is split into up to ``SALT_BUCKETS``
    buckets. This reads the facts twice; if they come from shuffles rather than files, set
    ``share_facts`` to run those shuffles only once.
    """
    is_filter = how in ("left_semi", "left_anti")
    if is_filter:
        lookup = lookup.select(key)
    columns = facts.columns + [name for name in lookup.columns if name != key]
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how).select(*columns)

    facts = (
        with_shuffle_reuse(with_salt(facts, spread_by))
        if share_facts
        else with_salt(facts, spread_by)
    )
    salted_keys = facts.select(key, "_salt").distinct()
    salted_lookup = salted_keys.join(
        lookup.distinct() if is_filter else lookup, key, "inner"
    )
    return facts.join(salted_lookup, [key, "_salt"], how).select(*columns)
