"""Fixtures for the corpus operators."""

import pytest

from adtally.llm import recipe, skew
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return recipe.tokenizer_path()


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def split_joins(configure, monkeypatch):
    """Force skew joins on small tables by disabling broadcasts and lowering the hot-key threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "ROWS_PER_PART", 6)
    monkeypatch.setattr(skew, "COUNTED_ONE_IN", 2)
