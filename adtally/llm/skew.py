"""Joins for skewed data, where a single join key may account for most of the rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from adtally.llm.corpus import unique_column_name
from adtally.operators.joins import fits_broadcast, null_safe_semi_join

ROWS_PER_PART = 2**16
# Limit the hot key list to N keys because it is broadcast. An omitted key has under 1/N of the rows.
MOST_SPLIT_KEYS = 2**14
# Key counts are estimated from a 1-in-N sample. This affects partitioning, never the join result.
COUNTED_ONE_IN = 2**8


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Compute ``df.join(lookup_df, key, how)``, spreading each hot key across multiple tasks.

    ``lookup_df`` is broadcast if it is known to be small. Otherwise, rows with a hot key are salted
    by a hash of their ``spread_by`` columns, and the matching lookup rows are replicated for each
    salt value. Other keys cost the same as in a plain join. ``df`` is read twice, so it should be
    materialized.
    """
    key = list(key)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)

    salt_expr = xxhash64(*spread_by)
    sample = df.where(pmod(F.hash(salt_expr), lit(COUNTED_ONE_IN)) == 0)
    return _salted_join(
        df, lookup_df, key, how, _find_hot_keys(sample, key, COUNTED_ONE_IN), salt_expr
    )


def skew_join_documents(
    docs: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join like :func:`skew_join`, on a ``key`` column derived from ``doc_id`` and the text.

    Such a key is hot only when rows are duplicated, so rows are salted by their input partition.
    Hot keys are detected from the IDs first: detection reads no text unless an ID, or null, is hot.
    """
    if fits_broadcast(lookup_df):
        return docs.join(broadcast(lookup_df), key, how)

    hot_ids = broadcast(_find_hot_keys(docs, ["doc_id"]))
    hot_keys = _find_hot_keys(
        null_safe_semi_join(docs.select("doc_id", key), hot_ids, ["doc_id"]), [key]
    )
    return _salted_join(docs, lookup_df, [key], how, hot_keys, spark_partition_id())


def _find_hot_keys(df: DataFrame, key: list[str], sample_weight: int = 1) -> DataFrame:
    """Return the hot keys and their salt counts, counting each row as ``sample_weight`` rows."""
    n_salts_col = unique_column_name(df, "_parts")
    return (
        df.groupBy(*key)
        .agg(ceil(count("*") * sample_weight / ROWS_PER_PART).alias(n_salts_col))
        .where(col(n_salts_col) > 1)
        .orderBy(desc(n_salts_col), *key)
        .limit(MOST_SPLIT_KEYS)
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    how: str,
    hot_keys: DataFrame,
    salt_expr: Column,
) -> DataFrame:
    plain_join = df.join(lookup_df, key, how)
    n_salts_col = unique_column_name(plain_join, "_parts")
    salt_col = unique_column_name(plain_join, "_part")
    hot_keys = broadcast(hot_keys.toDF(*key, n_salts_col))
    n_salts = coalesce(n_salts_col, lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        salt_col, pmod(salt_expr, n_salts)
    )
    replicated = lookup_df.join(hot_keys, key, "left")
    replicated = replicated.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
    return (
        salted.drop(n_salts_col)
        .join(replicated.drop(n_salts_col), [*key, salt_col], how)
        .drop(salt_col)
    )
