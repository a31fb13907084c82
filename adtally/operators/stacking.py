"""Helpers for unioning DataFrames and reusing shuffles across branches of a query plan."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_by_name`, with each DataFrame's name in a leading ``label_col`` column."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that branches of one plan share the DataFrame's shuffles.

    Spark reuses a shuffle only if it is identical in every branch, which per-branch predicate
    pushdown and column pruning prevent. Neither is pushed through a generator. Rows are unchanged.
    """
    return df.selectExpr("inline(array(struct(*)))")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.range(0).select(inline(array(lit(None).cast(schema)))).limit(0)
