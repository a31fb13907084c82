"""Tests for query plan properties that affect performance at scale but not query results."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id

from adtally.cli import discover_queries
from adtally.models.graph import MODELS, REPORT
from adtally.operators.joins import lookup_join
from adtally.sources.feeds import FOREX
from adtally.sources.landing import scan_feed
from adtally.storage.table import Layout, Table
from tests.builders import make_file_path, landed, write_files

# Each of these queries uses the largest feeds in multiple branches of its plan.
BRANCHING_QUERIES = [
    "marketing_performance_daily",
    "report_totals_integrity",
    "data_test_suite",
    "model_contract_check",
    "orphan_conversions",
    "cohort_roas",
    "cohort_payback",
    "cohort_funnel",
    "tiktok_hourly_performance",
    "refund_matching",
    "purchase_charge_matching",
    "last_touch_comparison",
]


@pytest.fixture
def as_if_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)


def get_max_partition_share(df: DataFrame, partition_col) -> float:
    row_counts = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("name", BRANCHING_QUERIES)
def test_large_feeds_are_scanned_once_with_no_forced_broadcast(
    spark, sample_dir, as_if_large, capsys, name
):
    discover_queries()[name](spark, sample_dir).explain()
    plan = capsys.readouterr().out
    scan_counts = Counter(
        re.findall(r"FileScan parquet \[(event_id|transaction_id|stat_hour_utc)", plan)
    )
    assert set(scan_counts.values()) == {1}
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_lookup_join_distributes_skewed_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(80_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(80_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(facts_df, lookup_df, "key", "left", spread_by=["id"])
    assert get_max_partition_share(joined_df, spark_partition_id()) < 0.15


def test_skewed_key_in_one_date_partition_is_split_across_files(
    spark, as_if_large, tmp_path
):
    table = Table(spark, str(tmp_path / "table"), Layout("day", cluster_by=("key",)))
    table.overwrite(
        spark.range(80_000).selectExpr("id", "'hot' AS key", "DATE '2026-04-20' AS day")
    )
    assert get_max_partition_share(table.read(), input_file_name()) < 0.25


@pytest.mark.parametrize("name", ["meta_spend_clean", REPORT])
def test_large_campaign_table_partition_is_written_by_multiple_tasks(
    spark, warehouse, configure, name
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k")
    date_expr = f"date_add(DATE '2026-04-20', int(id = 0)) AS {MODELS[name].layout.partition_by}"
    df = spark.range(0, 80_000, 1, 8).selectExpr(
        "md5(string(id)) AS campaign_id", date_expr
    )
    warehouse.model(name).recompute(df)
    assert get_max_partition_share(warehouse[name], input_file_name()) < 0.4


def test_large_csv_file_is_read_by_multiple_tasks(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    lines = landed(
        make_file_path(FOREX), "date,currency,usd_rate", *["2026-04-20,EUR,1.1"] * 4000
    )
    scanned_df = scan_feed(spark, write_files(tmp_path, lines), FOREX)
    assert (
        scanned_df.count() == 4000
        and get_max_partition_share(scanned_df, spark_partition_id()) < 0.2
    )


def test_users_are_filtered_to_tiktok_before_hourly_activity_join(
    spark, sample_dir, as_if_large, capsys
):
    discover_queries()["tiktok_hourly_performance"](spark, sample_dir).explain()
    plan = capsys.readouterr().out
    join_keys = re.findall(
        r"Join \[(user_id|first_touch_campaign_id|campaign_id)", plan
    )
    assert len(join_keys) == 2 and join_keys[0] == "user_id"
