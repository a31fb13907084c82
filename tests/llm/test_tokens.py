"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql.functions import lit

from adtally.llm.piece_coding import PieceDecoder, PieceEncoder, decode, encode
from adtally.llm.pieces import PieceModel, resolve_tokenizer_path
from adtally.llm.token_counts import count_tokens, token_count
from tests.builders import make_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
)

EDGE_CASE_STRINGS = [
    " ",
    "   ",
    "\n",
    "\r",
    "\t",
    "\0",
    "▁",
    "😀",
    "𒀀",
    "=",
    "aaa",
    "'s",
]
SPECIAL_TOKENS = ["<s>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def model(tokenizer) -> PieceModel:
    return PieceModel.load(tokenizer)


@pytest.fixture(scope="module")
def jumbles(model) -> list[str]:
    """Generate texts from random pieces and edge-case strings, plus runs that cause BPE merge ties."""
    rng = Random(1)
    pieces = [entry.piece.replace("▁", " ") for entry in model.spec.pieces[259:]]
    pools = [pieces, pieces[:300], EDGE_CASE_STRINGS + SPECIAL_TOKENS]
    random_texts = [
        "".join(rng.choice(rng.choice(pools)) for _ in range(i % 25))
        for i in range(2000)
    ]
    char_runs = [char * size for char in " a=" for size in range(50)]
    return [*random_texts, *char_runs, f"x {'a' * 100_000}😀{'ée' * 200}{' ' * 300}y"]


def variant(model: PieceModel, modify_spec) -> PieceModel:
    spec = type(model.spec).FromString(model.serialized)
    modify_spec(spec)
    return PieceModel(spec.SerializeToString())


def without_bytes_or_extra_spaces(spec) -> None:
    del spec.pieces[3:259]
    spec.trainer_spec.byte_fallback = False
    spec.normalizer_spec.remove_extra_whitespaces = True


@pytest.mark.parametrize("change", [lambda spec: None, without_bytes_or_extra_spaces])
def test_viterbi_matches_bpe_token_ids(model, jumbles, change):
    model = variant(model, change)
    assert PieceEncoder(model)(pa.array(jumbles)).to_pylist() == model.library.encode(
        jumbles
    )


def test_viterbi_finds_optimal_unigram_segmentation(model, jumbles):
    def convert_to_unigram(spec) -> None:
        rng = Random(2)
        spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
        for entry in spec.pieces[259:]:
            entry.score = -rng.randrange(1, 2**12) / 256

    model = variant(model, convert_to_unigram)
    actual = PieceEncoder(model)(pa.array(jumbles)).to_pylist()
    expected = model.library.encode(jumbles)
    assert model.library.decode(actual) == model.library.decode(expected)
    for actual_ids, expected_ids in zip(actual, expected):
        assert sum(map(model.library.get_score, actual_ids)) == sum(
            map(model.library.get_score, expected_ids)
        )


def test_decoder_matches_library_on_random_ids(model):
    rng = Random(3)
    pools = [range(3, 300), range(3, 32000), [0, 28705]]
    sequences = [
        [1, *(rng.choice(rng.choice(pools)) for _ in range(i % 7)), 2]
        for i in range(3000)
    ]
    assert PieceDecoder(model)(pa.array(sequences)).to_pylist() == model.library.decode(
        sequences
    )


def test_rejects_unsupported_models(model, tmp_path):
    cross_word_model = variant(model, lambda spec: spec.pieces.add(piece="of▁the"))
    Path(tmp_path, "spanning.model").write_bytes(cross_word_model.serialized)
    with pytest.raises(ValueError, match="past the end of a word"):
        PieceModel.load(str(tmp_path / "spanning.model"))
    with pytest.raises(ValueError, match="user-defined"):
        PieceEncoder(
            variant(
                model, lambda spec: spec.pieces.add(piece="<x>", type="USER_DEFINED")
            )
        )


def test_round_trip_handles_edge_case_and_empty_inputs(
    odd_docs, no_docs, tokenizer, model
):
    encoded_df = encode(
        odd_docs.withColumn("token_ids", lit("old")), tokenizer, verify=True
    )
    rows = decode(encoded_df.withColumnRenamed("text", "original"), tokenizer).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        original = row.original or ""
        assert row.token_ids == model.library.encode(original)
        assert row.n_tokens == len(row.token_ids)
        assert row.text == original.replace("▁", " ")
        assert row.round_trip == ("▁" not in original)
    assert encode(no_docs, tokenizer).collect() == []


def test_decode_treats_null_arrays_and_null_ids_as_empty(spark, tokenizer):
    df = make_df(spark, "token_ids array<int>", [(None,), ([],), ([None, 272],)])
    assert [row.text for row in decode(df, tokenizer).collect()] == ["", "", "the"]


def test_count_tokens_handles_edge_case_and_empty_inputs(
    odd_docs, no_docs, tokenizer, model
):
    rows = count_tokens(
        odd_docs.withColumn("n_tokens", lit("old")), tokenizer, limit=1
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        n_tokens = len(model.library.encode(row.text or ""))
        expected = len((row.text or "").encode()), n_tokens, n_tokens > 1
        assert (row.n_bytes, row.n_tokens, row.over_limit) == expected
    assert count_tokens(no_docs, tokenizer).collect() == []


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_texts_into_small_batches_preserves_token_counts(
    spark, model, jumbles, name
):
    path = resolve_tokenizer_path(name)
    texts = [*jumbles, "".join(jumbles)]
    if name.endswith(".json"):
        encoded = tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encoded = model.library.encode(texts)
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", token_count("text", path, 2000)
    )
    assert sorted(map(tuple, counts_df.collect())) == list(enumerate(map(len, encoded)))


def test_consecutive_unknown_characters_are_not_split(spark, model, jumbles, tmp_path):
    model = variant(model, without_bytes_or_extra_spaces)
    path = tmp_path / "without_bytes.model"
    path.write_bytes(model.serialized)
    counts_df = documents(spark, enumerate(jumbles)).select(
        "doc_id", token_count("text", str(path))
    )
    expected = map(len, model.library.encode(jumbles))
    assert sorted(map(tuple, counts_df.collect())) == list(enumerate(expected))


def test_text_without_spaces_is_split_into_short_words(model):
    text = "".join(Random(4).choices("日本語の文章は空白がない。0123\n", k=50_000))
    assert np.diff(model.word_offsets(model.spell(pa.array([text])))).max() < 100
    assert PieceEncoder(model)(pa.array([text])).to_pylist() == model.library.encode(
        [text]
    )
