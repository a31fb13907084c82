"""Distributed connected components for graphs too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from adtally.llm.skew import skew_join
from adtally.storage.scratch import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of non-null nodes. In each iteration a node picks its smallest
    lower neighbour as parent, moves its other edges to that parent, and shortcuts to its
    grandparent (Liu and Tarjan, 2019). Each iteration halves path lengths without adding edges or
    building adjacency lists.
    """
    edges = scratch.materialize(_orient_edges(input_edges, *input_edges.columns))
    while True:
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("root"), (F.min("low") < F.max("low")).alias("forked")
        )
        parents = scratch.materialize(parents)
        high_parents = parents.select(
            col("node").alias("high"), col("root").alias("parent"), "forked"
        )
        low_parents = parents.select(
            col("node").alias("low"), col("root").alias("ahead")
        )
        next_edges = skew_join(edges, low_parents, ["low"], "left", spread_by=["high"])
        next_edges = (
            skew_join(next_edges, high_parents, ["high"], spread_by=["low"])
            .select(
                when(col("low") == col("parent"), col("high")).otherwise(col("parent")),
                coalesce("ahead", "low"),
                col("forked") | col("ahead").isNotNull(),
            )
            .toDF("one", "other", "moved")
        )
        edges = scratch.materialize(_orient_edges(next_edges, "one", "other", "moved"))
        if not edges.where("moved").count():
            return parents.drop("forked")


def _orient_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return edges.select(*endpoints, *extra_cols).where("high != low")
