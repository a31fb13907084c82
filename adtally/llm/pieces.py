"""SentencePiece model loading, text normalization and pre-tokenization."""

import os
import re
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from adtally.llm.arrays import PackedBytes

SPACE_MARK = "▁"

_CONTINUATION_BYTES = slice(0x80, 0xC0)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class PieceModel:
    """A unigram or byte-pair model. Only the serialized model is sent to executors."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a ``.model`` file, rejecting models whose pieces can cross word boundaries."""
        model = cls(Path(path).read_bytes())
        spans_words = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search
        if any(spans_words(entry.piece) for entry in model.spec.pieces):
            raise ValueError(f"{path} has pieces that go on past the end of a word")
        if not model.spec.normalizer_spec.escape_whitespaces:
            raise ValueError(f"{path} doesn't mark spaces")
        return model

    def __reduce__(self):
        return type(self), (self.serialized,)

    @cached_property
    def spec(self):
        """The parsed model protobuf."""
        return model_format.ModelProto.FromString(self.serialized)

    @cached_property
    def library(self):
        """The ``SentencePieceProcessor`` for this model."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def library_for_words(self):
        """A ``SentencePieceProcessor`` for words already normalized by :meth:`spell`."""
        spec = model_format.ModelProto.FromString(self.serialized)
        spec.normalizer_spec.Clear()
        spec.normalizer_spec.add_dummy_prefix = False
        spec.normalizer_spec.remove_extra_whitespaces = False
        return sentencepiece.SentencePieceProcessor(
            model_proto=spec.SerializeToString()
        )

    def spell(self, texts: pa.Array) -> PackedBytes:
        """Apply the model's normalization, replacing its whitespace marker with a plain space."""
        normalizer = self.spec.normalizer_spec
        texts = texts.cast(pa.string()).fill_null("")
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
            texts = pa.array(
                map(self.library.normalize, texts.to_pylist()), pa.string()
            )
        elif normalizer.add_dummy_prefix:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return PackedBytes.of(pc.replace_substring(texts, SPACE_MARK, " "))

    def word_offsets(self, texts: PackedBytes) -> np.ndarray:
        """Return the start offset of each word in normalized texts, then the final end offset.

        A word boundary falls between two characters that are never adjacent within a piece, so no
        piece crosses one. Boundaries occur before every run of spaces, and also within scripts
        that are written without spaces.
        """
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._always_apart[texts.data[:-1], texts.data[1:]]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    @cached_property
    def _always_apart(self) -> np.ndarray:
        """A 256 x 256 lookup table that is true for byte pairs that never occur within a token."""
        piece_texts = [
            entry.piece.replace(SPACE_MARK, " ")
            for entry in self.spec.pieces
            if entry.type != entry.BYTE
        ]
        data, offsets = pieces = PackedBytes.of(pa.array(piece_texts))
        inner_positions = np.delete(np.arange(len(data)), offsets[:-1])
        is_boundary = np.ones((256, 256), bool)
        is_boundary[data[inner_positions - 1], data[inner_positions]] = False
        is_boundary[:, _CONTINUATION_BYTES] = False
        if not self.spec.trainer_spec.byte_fallback:
            # Consecutive unknown characters are merged into one token.
            unknown_bytes = np.setdiff1d(
                np.arange(256), data[offsets[:-1][pieces.sizes == 1]]
            )
            is_boundary[np.ix_(unknown_bytes, unknown_bytes)] = False
        return is_boundary
