"""SentencePiece encoding and decoding of a text column, without a shuffle."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_valid_utf8

from adtally.llm.arrays import PackedBytes, sizes_to_offsets, concat_ranges
from adtally.llm.batches import (
    make_batch_udf,
    value_lengths,
    make_struct_array,
    make_text_udf,
)
from adtally.llm.corpus import text_or_empty, with_struct_fields
from adtally.llm.pieces import SPACE_MARK, PieceModel
from adtally.llm.viterbi import (
    NO_PIECE,
    TOO_LONG,
    Lattice,
    MergeLattice,
    hash_code_points,
)
from adtally.llm.words import ByteSpans

# Each distinct word is tokenized once per batch, so larger batches use less CPU but more memory.
ENCODING_BATCH_BYTES = 2**22


def encode(docs: DataFrame, model_path: str, *, verify: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, without BOS or EOS tokens. A null text has no tokens.

    The ids match the ``sentencepiece`` library, except that a unigram model may break ties between
    equally scored paths differently. ``verify`` also decodes them and adds ``round_trip``: whether
    the result equals the input. It is false where normalization is lossy, as it is in every model
    for U+2581, the whitespace marker. Executors need no copy of the model file. Rare spans of
    hundreds of characters with no guaranteed token boundary fall back to the library.
    """
    model = PieceModel.load(model_path)
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return make_struct_array(
            token_ids=ids, round_trip=pc.equal(decoder(ids), texts.fill_null(""))
        )

    if verify:
        schema = "token_ids array<int>, round_trip boolean"
        encoded = with_struct_fields(
            docs, make_text_udf(encode_and_verify, schema, ENCODING_BATCH_BYTES)("text")
        )
        encoded = encoded.withColumn(
            "round_trip", col("round_trip") & is_valid_utf8(text_or_empty())
        )
    else:
        encode_udf = make_text_udf(encoder, "array<int>", ENCODING_BATCH_BYTES)
        encoded = docs.withColumn("token_ids", encode_udf("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, which is empty for a null or empty list.

    Control tokens and null ids are skipped, and each invalid UTF-8 byte becomes U+FFFD. An
    out-of-vocabulary id raises an error.
    """
    decode_udf = make_batch_udf(PieceDecoder(PieceModel.load(model_path)), "string")
    return df.withColumn("text", decode_udf("token_ids"))


def _parse_byte_piece(piece: str) -> int:
    """Parse the value of a byte piece such as ``<0x0A>``."""
    return int(piece[1:-1], 16)


class PieceEncoder:
    """Encodes an Arrow array of texts into an array of token id lists."""

    def __init__(self, model: PieceModel):
        entries = model.spec.pieces
        trainer = model.spec.trainer_spec
        lattice_classes = {trainer.UNIGRAM: Lattice, trainer.BPE: MergeLattice}
        if trainer.model_type not in lattice_classes:
            raise ValueError("only unigram and byte-pair models can be encoded")
        if any(entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in entries):
            raise ValueError(
                "models with user-defined or unused pieces cannot be encoded"
            )
        self._model = model
        self._byte_ids = np.zeros(256, np.int32) if trainer.byte_fallback else None
        piece_to_id = {}
        for piece_id, entry in enumerate(entries):
            if entry.type == entry.NORMAL:
                piece_to_id[entry.piece.replace(SPACE_MARK, " ")] = piece_id
            elif entry.type == entry.UNKNOWN:
                self._unknown = piece_id
            elif entry.type == entry.BYTE:
                self._byte_ids[_parse_byte_piece(entry.piece)] = piece_id
        scores = np.array([entry.score for entry in entries], np.float32)
        self._lattice = lattice_classes[trainer.model_type](
            piece_to_id, scores, self._unknown
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        normalized = self._model.spell(texts)
        offsets = self._model.word_offsets(normalized)
        words = (
            PackedBytes(normalized.data, offsets)
            .to_arrow(pa.large_string())
            .dictionary_encode()
        )
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_by_word.values.to_numpy()
        token_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(offsets, normalized.offsets)
        ]
        if self._byte_ids is None:
            ids, token_offsets = self._one_unknown_per_run(ids, token_offsets)
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = PackedBytes.of(words)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.diff(char_starts, append=len(data))
        char_hashes = hash_code_points(data.tobytes().decode())
        ids_by_end_char = self._lattice.cut(
            char_hashes, np.searchsorted(char_starts, offsets)
        )
        ids_by_byte = np.full(len(data), NO_PIECE, np.int32)
        ids_by_byte[char_starts] = ids_by_end_char
        if self._byte_ids is not None:
            is_unknown = ids_by_end_char == self._unknown
            positions = concat_ranges(char_starts[is_unknown], char_widths[is_unknown])
            ids_by_byte[positions] = self._byte_ids[data[positions]]
        long_spans = ByteSpans.where(
            np.repeat(ids_by_end_char == TOO_LONG, char_widths),
            PackedBytes(data, offsets),
        )
        for start, size in zip(long_spans.starts, long_spans.sizes):
            span = slice(start, start + size)
            ids = self._model.library_for_words.encode(data[span].tobytes().decode())
            ids_by_byte[span] = np.pad(
                ids, (0, size - len(ids)), constant_values=NO_PIECE
            )
        token_positions = np.flatnonzero(ids_by_byte != NO_PIECE)
        token_offsets = np.searchsorted(token_positions, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(token_offsets, ids_by_byte[token_positions])

    def _one_unknown_per_run(
        self, ids: np.ndarray, token_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[token_offsets] = True
        return ids[keep_mask[:-1]], sizes_to_offsets(keep_mask)[token_offsets]


class PieceDecoder:
    """Decodes an Arrow array of token id lists into an array of texts."""

    def __init__(self, model: PieceModel):
        spec = model.spec
        unk_surface = spec.trainer_spec.unk_surface
        self._surfaces = pa.array(
            [_surface_bytes(entry, unk_surface) for entry in spec.pieces], pa.binary()
        )
        normalizer = spec.normalizer_spec
        strip_leading_space = (
            normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
        )
        self._loses_space = np.array(
            [
                strip_leading_space and entry.piece.startswith(SPACE_MARK)
                for entry in spec.pieces
            ]
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        data, piece_offsets = PackedBytes.of(self._surfaces.take(ids))
        offsets = piece_offsets[sizes_to_offsets(value_lengths(id_lists))]
        starts, ends = offsets[:-1].copy(), offsets[1:]
        non_empty = np.flatnonzero(ends > starts)
        leading_pieces = np.searchsorted(piece_offsets, starts[non_empty], "right") - 1
        starts[non_empty] += self._loses_space[ids.take(leading_pieces).to_numpy()]
        text_bytes = (
            PackedBytes(data, offsets).excerpts(starts, ends - starts).to_arrow()
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                map(_decode_utf8_lossy, text_bytes.to_pylist()), pa.string()
            )


def _surface_bytes(entry, unk_surface: str) -> bytes:
    if entry.type == entry.BYTE:
        return bytes([_parse_byte_piece(entry.piece)])
    if entry.type == entry.CONTROL:
        return b""
    text = (
        unk_surface
        if entry.type == entry.UNKNOWN
        else entry.piece.replace(SPACE_MARK, " ")
    )
    return text.encode()


def _decode_utf8_lossy(data: bytes) -> str:
    return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
