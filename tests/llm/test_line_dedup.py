"""Tests for content-defined line chunking and chunk deduplication."""

import re
from collections import Counter
from itertools import chain
from random import Random

import pytest
from pyspark.sql import functions as F

from adtally.llm import line_dedup
from adtally.llm.line_dedup import (
    MAX_CHUNK_LINES,
    split_line_chunks,
    remove_repeated_chunks,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)


def lines(rng: Random, count: int) -> list[str]:
    return [generate_text(rng, 6) for _ in range(count)]


def collect_chunks(spark, texts: list[str]) -> list[list[tuple[str, ...]]]:
    rows = collect_sorted_rows(
        documents(spark, enumerate(texts)).select("doc_id", split_line_chunks("text"))
    )
    return [list(map(tuple, chunks)) for _, chunks in rows]


def test_chunking_is_lossless_and_shift_resistant(spark):
    rng = Random(1)
    passage = lines(rng, 60)
    texts = ["\n".join(lines(rng, shift) + passage) for shift in range(5)]
    texts += ["", "\n", "same\n" * 99, "\n".join(map(str, range(300_000)))]
    doc_chunks = collect_chunks(spark, texts)
    assert ["\n".join(chain(*chunks)) for chunks in doc_chunks] == texts
    assert all(
        len(chunk) <= MAX_CHUNK_LINES for chunks in doc_chunks for chunk in chunks
    )
    assert len(doc_chunks[0]) > 12 and min(map(len, doc_chunks[0])) == 2
    assert all(set(doc_chunks[0][2:]) <= set(chunks) for chunks in doc_chunks[1:5])


@pytest.fixture(params=["distinct digests", "colliding digests"])
def either_digest(request, monkeypatch):
    """Run a test with the real chunk digest, then with one that forces collisions and hot keys."""
    if request.param == "colliding digests":
        request.getfixturevalue("split_joins")
        monkeypatch.setattr(line_dedup, "chunk_digest", F.size)


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_duplicate_chunks_but_keeps_single_lines(
    spark, either_digest, keep_first
):
    rng = Random(2)
    passages = [lines(rng, size) for size in (1, 2, 15, 30)] + [
        ["", " ", ""],
        ["spam"] * 70,
    ]
    texts = [
        "\n".join(lines(rng, i % 4) + rng.choice(passages) + lines(rng, i % 3))
        for i in range(90)
    ]
    doc_chunks = collect_chunks(spark, texts)
    counts = Counter(sum(doc_chunks, []))
    seen = set()
    expected = []
    for doc_id, chunks in enumerate(doc_chunks):
        kept_lines, n_lines = [], sum(map(len, chunks))
        for chunk in chunks:
            is_duplicate = chunk in seen if keep_first else counts[chunk] > 1
            if not is_duplicate or sum(bool(line.strip()) for line in chunk) < 2:
                kept_lines += chunk
            seen.add(chunk)
        expected.append(
            (doc_id, "\n".join(kept_lines), n_lines, n_lines - len(kept_lines))
        )
    result = remove_repeated_chunks(
        documents(spark, enumerate(texts)), keep_first=keep_first
    )
    assert (
        collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_lines_removed")
        == expected
    )
    assert sum(passages[3][15] in text for _, text, _, _ in expected) == keep_first


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs, either_digest):
    rows = remove_repeated_chunks(odd_docs).collect()
    assert_conflicting_columns_preserved(rows)
    duplicate_text = make_edge_case_rows()[9][1]
    expected = [
        (doc_id, "" if text == duplicate_text and doc_id != 9 else text)
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert {(row.n_lines, row.n_lines_removed) for row in rows if row.text is None} == {
        (0, 0)
    }
    assert remove_repeated_chunks(no_docs).collect() == []


def test_full_texts_are_shuffled_only_once(odd_docs, scratch, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = remove_repeated_chunks(scratch.materialize(odd_docs)).select(
        "text"
    )
    deduplicated_df.collect()
    deduplicated_df.explain()
    final_plan = capsys.readouterr().out.partition("\n+- == Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", final_plan)) == 1
    assert re.search(r"ReusedExchange \[[^]]*text#", final_plan)
