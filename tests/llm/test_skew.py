"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from adtally.llm import skew
from adtally.llm.corpus import document_key
from adtally.llm.skew import skew_join_documents, skew_join
from tests.compare import collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third with key 0, a sixth with key 1, and some null or unmatched keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 WHEN id % 100 != 2 THEN id END AS key"
    return spark.range(3000).selectExpr("id", key_expr, "'mine' AS _part")


@pytest.fixture
def groups(spark):
    return spark.range(2500).selectExpr("id AS key", "-id AS _parts")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most_split_keys", [1, 10])
def test_skew_join_matches_plain_join(
    rows, groups, split_joins, monkeypatch, how, most_split_keys
):
    monkeypatch.setattr(skew, "MOST_SPLIT_KEYS", most_split_keys)
    joined_df = skew_join(rows, groups, ["key"], how, spread_by=["id"])
    expected_df = rows.join(groups, "key", how)
    assert joined_df.columns == expected_df.columns
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)


def test_hot_key_is_distributed_across_partitions(rows, groups, split_joins, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 20)
    joined_df = skew_join(rows, groups, ["key"], "left", spread_by=["id"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 300


def test_rows_with_same_id_and_text_are_distributed_across_partitions(
    spark, split_joins, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 20)
    columns = (
        "if(id % 3 = 2, id, NULL) AS doc_id",
        "if(id % 3 = 0, NULL, string(id)) AS text",
    )
    docs = (
        spark.range(0, 3000, 1, 60)
        .selectExpr(*columns)
        .withColumn("key", document_key())
    )
    counts_df = docs.groupBy("key").count()
    joined_df = skew_join_documents(docs, counts_df, "key", "left")
    assert collect_sorted_rows(joined_df.drop("key")) == collect_sorted_rows(
        docs.join(counts_df, "key").drop("key")
    )
    partition_sizes = (
        joined_df.groupBy(spark_partition_id()).agg(count("count")).collect()
    )
    assert max(size for _, size in partition_sizes) < 400
