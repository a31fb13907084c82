"""Tests that queries expressible in SQL return the same results as their SQL definitions."""

import pytest

from adtally import sql_definitions
from adtally.cli import discover_queries
from adtally.models.graph import MODELS
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL_DEFINITIONS = sorted(QUERIES.keys() & sql_definitions.names())


@pytest.mark.parametrize("name", MODELS)
def test_model_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


def test_metric_anomalies_are_nonempty_and_match_sql(spark, sample_dir):
    anomalies_df = QUERIES["metric_anomalies"](spark, sample_dir)
    assert not anomalies_df.isEmpty()
    assert_matches_sql(anomalies_df, "metric_anomalies", sample_dir)
