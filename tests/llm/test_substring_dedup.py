"""Tests for suffix arrays and substring deduplication against a brute-force reference."""

from collections import defaultdict
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from adtally.llm.anchors import iter_anchored_runs
from adtally.llm.arrays import PackedBytes
from adtally.llm.substring_dedup import SHARD_BYTES, remove_repeated_substrings
from adtally.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.examples import slow_test_settings

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab" * 7, b"\xff"])
).map(b"".join)


@slow_test_settings
@given(REPETITIVE_BYTES, st.integers(1, 50))
def test_suffix_and_lcp_arrays_match_brute_force(text, max_lcp):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        min(len(commonprefix(pair)), max_lcp)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, max_lcp).tolist() == expected_lcp


@slow_test_settings
@given(st.lists(REPETITIVE_BYTES), st.integers(1, 30))
def test_each_window_has_one_content_defined_anchor(texts, length):
    anchors_by_window, covered = defaultdict(set), []
    for runs in iter_anchored_runs(
        PackedBytes.of(pa.array(texts, pa.binary())), length
    ):
        for text_index, start, count, anchor, may_repeat in zip(*runs):
            windows = {
                texts[text_index][pos : pos + length]
                for pos in range(start, start + count)
            }
            assert may_repeat or len(windows) == count
            covered += [(text_index, pos) for pos in range(start, start + count)]
            for window in windows:
                anchors_by_window[window].add(anchor)
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())
    assert covered == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]


def deduplicate_and_verify(docs, length: int, shard_bytes: int = SHARD_BYTES) -> list:
    rows = remove_repeated_substrings(docs, length, shard_bytes).collect()
    for row, (spans, kept_bytes) in zip(
        rows, brute_force.remove_duplicate_substrings([r.text for r in rows], length)
    ):
        assert (list(map(tuple, row.removed)), row.kept_bytes) == (spans, kept_bytes)
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(kept_bytes)
        )
    return rows


def test_matches_require_min_length_and_never_span_document_boundaries(spark):
    texts = [
        "<abcdef>",
        "[abcdef]",
        "(uvwxy)",
        "{uvwxy}",
        "123",
        "456",
        "123456",
        "zzzzzzz",
    ]
    rows = sorted(
        deduplicate_and_verify(
            documents(spark, enumerate([*texts, "éaébé", "éaébè"])), length=6
        )
    )
    assert [row.n_removed for row in rows] == [6, 6, 0, 0, 0, 0, 0, 7, 7, 7]
    assert [row.kept_bytes for row in (rows[0], rows[8])] == [b"<>", b"\xa9"]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(200, SHARD_BYTES), (200, 3000), (12, 400)]
)
def test_finds_duplicate_substrings_within_and_across_shards(
    spark, split_joins, length, shard_bytes
):
    rng = Random(length)
    passage = generate_text(rng, length // 2)

    def generate_excerpt() -> str:
        start = rng.randrange(length)
        return (
            generate_text(rng, 3)
            + passage[start : start + rng.randrange(2 * length)]
            + generate_text(rng, 3)
        )

    texts = [generate_excerpt() for _ in range(150)] + [
        generate_text(rng, 60) for _ in range(20)
    ]
    texts += texts[:9] + ["spam " * rng.randrange(1, 900) + "eggs" for _ in range(4)]
    assert len(
        deduplicate_and_verify(documents(spark, enumerate(texts)), length, shard_bytes)
    ) == len(texts)


def test_identical_rows_count_as_duplicates(spark, split_joins):
    rows = [(None, None), (None, "the same again")] * 20 + [(1, "quite different")]
    result = deduplicate_and_verify(documents(spark, rows), length=6)
    assert sorted(row.n_removed for row in result) == [0] * 21 + [14] * 20


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs):
    rows = deduplicate_and_verify(
        odd_docs.union(odd_docs.where("doc_id = 9")), length=200
    )
    assert len(rows) == len(make_edge_case_rows()) + 3
    assert_conflicting_columns_preserved(rows)
    assert deduplicate_and_verify(no_docs, length=200) == []
