"""Count tokens with the tokenizer's native library. Python workers return only the counts."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from adtally.llm.arrays import PackedBytes, slice_by_size, segment_sums
from adtally.llm.batches import value_lengths, make_text_udf
from adtally.llm.corpus import text_or_empty
from adtally.llm.pieces import PieceModel

BATCH_BYTES = 2**23
_LIBRARY_CALL_BYTES = 2**18


def token_count(
    text: Column | str, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Return the token count of the full text, excluding BOS and EOS tokens, or 0 for null.

    A ``.json`` file is loaded with ``tokenizers`` and any other with ``sentencepiece``. Executors
    do not need a copy of the file. Texts are split into chunks at guaranteed token boundaries.
    Chunks are grouped into batches of ``batch_bytes`` regardless of text length, and each distinct
    chunk is encoded once per batch.
    """
    if tokenizer_path.endswith(".json"):
        counter = _HuggingFaceCounter(Path(tokenizer_path).read_text(encoding="utf-8"))
    else:
        counter = _SentencePieceCounter(PieceModel.load(tokenizer_path))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        packed, chunk_offsets = counter.split(texts)
        chunks = PackedBytes(packed.data, chunk_offsets).to_arrow(pa.large_string())
        token_counts = np.empty(len(chunks), np.int32)
        for batch in slice_by_size(np.diff(chunk_offsets), batch_bytes):
            encoded = chunks[batch].dictionary_encode()
            dictionary_counts = np.empty(len(encoded.dictionary), np.int32)
            for sub_batch in slice_by_size(
                value_lengths(encoded.dictionary), _LIBRARY_CALL_BYTES
            ):
                dictionary_counts[sub_batch] = counter.count(
                    encoded.dictionary[sub_batch].to_pylist()
                )
            token_counts[batch] = dictionary_counts[encoded.indices.to_numpy()]
        return pa.array(
            segment_sums(token_counts, np.searchsorted(chunk_offsets, packed.offsets))
        )

    return make_text_udf(count_batch_tokens, "long", batch_bytes)(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (whether ``n_tokens`` exceeds ``limit``).

    Each row is counted independently, and null text is treated as empty.
    """
    docs_with_counts = docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_tokens": token_count("text", tokenizer_path),
        }
    )
    return docs_with_counts.withColumn("over_limit", col("n_tokens") > limit)


class _SentencePieceCounter:
    """Token counter for SentencePiece models. Normalized text is safe to split before each word."""

    def __init__(self, model: PieceModel):
        self._model = model

    def split(self, texts: pa.Array) -> tuple[PackedBytes, np.ndarray]:
        normalized = self._model.spell(texts)
        return normalized, self._model.word_offsets(normalized)

    def count(self, chunks: list[str]) -> list[int]:
        return list(
            map(len, self._model.library_for_words.encode(chunks, num_threads=1))
        )


class _HuggingFaceCounter:
    """Token counter backed by the Hugging Face ``tokenizers`` library.

    A plain byte-level tokenizer starts a new token at every space that follows a visible ASCII
    character. Other tokenizers have no guaranteed boundaries, so their texts are not split.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        spec = json.loads(tokenizer_json)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        self._cuts_at_spaces = (
            spec["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not any(
                token["rstrip"] or " " in token["content"]
                for token in spec["added_tokens"]
            )
        )

    @cached_property
    def _library(self):
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, texts: pa.Array) -> tuple[PackedBytes, np.ndarray]:
        data, offsets = packed = PackedBytes.of(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_spaces:
            is_boundary[1:-1] = (
                (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
            )
        is_boundary[offsets] = True
        return packed, np.flatnonzero(is_boundary)

    def count(self, chunks: list[str]) -> list[int]:
        return list(
            map(len, self._library.encode_batch_fast(chunks, add_special_tokens=False))
        )
