"""Tests for hierarchical token budget allocation and mixture sampling."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import array, length, lit, posexplode, xxhash64

from adtally.llm.mixing import (
    MixtureLevel,
    Mixture,
    allocate_leaf_budgets,
    sample_mixture,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
)

LEVELS = [
    MixtureLevel("lang", {"en": 3, "xx": 0}),
    MixtureLevel("source", {"b": 2, "fr/b": 1}),
]
SUPPLIES = {
    "en/a": 100,
    "en/b": 1000,
    "en/c": 1000,
    "fr/a": 5000,
    "fr/b": 5000,
    "xx/a": 50,
}


@pytest.mark.parametrize(
    ("budget", "max_epochs", "expected"),
    [
        (400, 1, [75, 150, 75, 50, 50, 0]),
        # The en/a shortfall is reallocated to its siblings, not to French.
        (1600, 1, [100, 733, 366, 200, 200, 0]),
        # French exceeds its 25% share only once English is exhausted.
        (4000, 1, [100, 1000, 1000, 950, 950, 0]),
        (4000, 3, [300, 1800, 900, 500, 500, 0]),
        (10**6, 1, [100, 1000, 1000, 5000, 5000, 0]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, budget, max_epochs, expected
):
    leaves = [(path.split("/"), supply) for path, supply in SUPPLIES.items()]
    supply_df = make_df(spark, "leaf array<string>, supply long", leaves)
    budgets_df = allocate_leaf_budgets(
        supply_df, Mixture(LEVELS, budget, max_epochs=max_epochs)
    )
    assert [
        leaf_budget
        for _, leaf_budget in collect_sorted_rows(budgets_df, "leaf", "budget")
    ] == expected


def test_samples_full_epochs_then_partial_epoch_per_leaf(spark, either_join):
    rng = Random(1)
    sources = ["hot"] * 9000 + ["scarce"] * 400 + [None] * 1500
    rows = [
        (doc_id, "text", "en", source, rng.randrange(50))
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    sort_keys = [
        xxhash64(lit(7), lit(epoch), xxhash64("doc_id", "text")) for epoch in range(3)
    ]
    candidates_df = docs.select(
        "source", "doc_id", "n_chars", posexplode(array(*sort_keys))
    )
    cumulative_tokens, expected = Counter(), []
    for source, doc_id, n_tokens, epoch, _ in sorted(
        candidates_df.collect(), key=lambda row: row[3:]
    ):
        cumulative_tokens[source] += n_tokens
        if (
            cumulative_tokens[source] <= 25_000
            or cumulative_tokens[source] - n_tokens / 2 < 25_000
        ):
            expected.append((doc_id, epoch))
    sampled_df = sample_mixture(
        docs, Mixture([MixtureLevel("source")], 75_000, max_epochs=3, seed=7), "n_chars"
    )
    assert collect_sorted_rows(sampled_df, "doc_id", "epoch") == sorted(expected)


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs, either_join):
    two_epoch_mixture = Mixture(LEVELS, share=2.0, max_epochs=2)
    rows = sample_mixture(
        odd_docs.withColumn("epoch", lit("old")), two_epoch_mixture, length("text")
    ).collect()
    assert_conflicting_columns_preserved(rows)
    expected = [(*row, epoch) for row in make_edge_case_rows() for epoch in (0, 1)]
    assert Counter((row.doc_id, row.text, row.epoch) for row in rows) == Counter(
        expected
    )
    assert sample_mixture(no_docs, two_epoch_mixture, "n_chars").collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
