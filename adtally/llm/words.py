"""Whitespace tokenization and word shingling for batches of texts."""

from typing import NamedTuple, Self

import numpy as np

from adtally.llm.arrays import PackedBytes, sizes_to_offsets, concat_ranges
from adtally.llm.hashing import mix64, rolling_hashes, hash_spans


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_upper(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII uppercase bytes."""
    return (data >= ord("A")) & (data <= ord("Z"))


def ascii_lower(texts: PackedBytes) -> PackedBytes:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return PackedBytes(
        texts.data + is_upper(texts.data).view(np.uint8) * 32, texts.offsets
    )


class ByteSpans(NamedTuple):
    """Byte spans in a batch of texts. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray, texts: PackedBytes) -> Self:
        """Find the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        continues_span = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_span[1:-1])
        continues_span[texts.offsets] = False
        starts = np.flatnonzero(mask & ~continues_span[:-1])
        inclusive_ends = np.flatnonzero(mask & ~continues_span[1:])
        return cls(
            starts, inclusive_ends + 1 - starts, np.searchsorted(starts, texts.offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def hashes(self, texts: PackedBytes) -> np.ndarray:
        """Return a hash of each span."""
        return hash_spans(texts.data, self.starts, self.sizes)


def find_word_spans(texts: PackedBytes) -> ByteSpans:
    """Return the spans of whitespace-delimited words."""
    return ByteSpans.where(~is_whitespace(texts.data), texts)


def window_starts(word_counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index of every window within a text, and the window count per text."""
    window_counts = np.maximum(word_counts - width + 1, 0)
    return (
        concat_ranges(sizes_to_offsets(word_counts)[:-1], window_counts),
        window_counts,
    )


def shingle_hashes(texts: PackedBytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle, and the offsets of each text's hashes.

    A text with fewer than ``width`` words yields a single shingle; one with no words yields none.
    """
    word_spans = find_word_spans(texts)
    word_hashes = word_spans.hashes(texts)
    word_counts = word_spans.counts
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    if padding.any():
        word_hashes = np.insert(
            word_hashes, np.repeat(word_spans.offsets[1:], padding), 0
        )
    starts, window_counts = window_starts(word_counts + padding, width)
    return mix64(rolling_hashes(word_hashes, width)[starts]), sizes_to_offsets(
        window_counts
    )
