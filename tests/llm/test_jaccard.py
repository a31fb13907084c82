"""Tests for the similarity join and connected components against a brute-force reference."""

from hashlib import sha256
from random import Random

import pytest

from adtally.llm import jaccard, shingle_sets
from adtally.llm.components import connected_components
from adtally.llm.jaccard import SimilarityConfig
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
)


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the block size limits so small corpora span many blocks, buckets and tiles."""
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 7)
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 10_000)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate distinct texts by chaining random edits, so many pairs fall near any threshold."""
    rng = Random(seed)
    texts = [generate_text(rng, size) for size in (3, 6, 12, 40, 40, 90, 200)]
    while len(texts) < 400:
        words = rng.choice(texts).split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = generate_text(
            rng, rng.randrange(3)
        ).split()
        if words and " ".join(words) not in texts:
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def get_expected_pairs(
    texts: list[str], similarity: SimilarityConfig
) -> dict[tuple[int, int], int]:
    doc_shingles = [brute_force.shingles(text, similarity.width) for text in texts]
    return brute_force.similar_pairs(doc_shingles, similarity.percent)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=1, percent=50)]
)
def test_finds_each_similar_pair_exactly_once(spark, small_blocks, similarity):
    texts = generate_near_duplicates(seed=1)
    pairs, members = jaccard.find_similar_pairs(
        documents(spark, enumerate(texts * 2)), similarity
    )
    digests = [sha256(text.encode()).hexdigest() for text in texts]
    overlaps = get_expected_pairs(texts, similarity)
    expected = sorted(
        (*sorted([digests[a], digests[b]]), overlap)
        for (a, b), overlap in overlaps.items()
    )
    assert collect_sorted_rows(pairs, "left_text", "right_text", "overlap") == expected
    assert collect_sorted_rows(members) == list(enumerate(digests * 2))


def test_similarity_components_match_brute_force(spark, small_blocks, split_joins):
    texts = generate_near_duplicates(seed=2)
    boundary_texts = ["a b c d e f g", "A B\tC d e f g h", "a b c d e f g h i j"]
    texts += [texts[0]] * 200 + boundary_texts
    roots = brute_force.find_connected_components(
        range(len(texts)), get_expected_pairs(texts, SimilarityConfig())
    )
    assert [roots[600], roots[601], roots[602]] == [600, 600, 602]
    result = jaccard.find_similarity_components(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result) == [
        (
            doc_id,
            len(brute_force.shingles(text, 5)),
            roots[doc_id],
            list(roots.values()).count(roots[doc_id]),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_one_row_per_component_and_all_rows_without_words(odd_docs):
    rows = jaccard.drop_near_duplicates(odd_docs).collect()
    assert sorted(str(row.doc_id) for row in rows) == [*"0123467899", "None", "None"]
    assert_conflicting_columns_preserved(rows)


def test_dissimilar_texts_are_pruned_before_join(spark, small_blocks, monkeypatch):
    joined_texts = []

    def spy_ordered_sets(texts_df, *args):
        joined_texts.extend(row.text for row in texts_df.collect())
        return shingle_sets.ordered_sets(texts_df, *args)

    monkeypatch.setattr(jaccard, "ordered_sets", spy_ordered_sets)
    rng = Random(4)
    texts = [generate_text(rng, 304) for _ in range(60)]
    # This text shares 75% of its shingles with the first, which just meets the threshold.
    texts.append(f"{texts[0]} {generate_text(rng, 100)}")
    deduplicated_df = jaccard.drop_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(texts[:-1])
    )
    assert sorted(joined_texts) == [texts[0], texts[-1]]


def test_deduplicates_heavily_repeated_rows(spark, split_joins):
    rows = [(None, None), (None, "alone"), (1, "a b"), (2, "A B")] * 20 + [(3, "once")]
    deduplicated_df = jaccard.drop_near_duplicates(documents(spark, rows))
    expected = [(None, None)] * 20 + [(None, "alone"), (1, "a b"), (3, "once")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_connected_components_handles_long_paths_stars_and_cycles(
    spark, scratch, split_joins
):
    rng = Random(3)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 300)), (7, 7)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(make_df(spark, "a long, b long", edges), scratch)
    assert collect_sorted_rows(result) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
