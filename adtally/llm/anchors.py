"""Anchor hashes that co-locate identical byte windows without emitting one row per window.

A window's anchor is the minimum hash of its n-grams, as in winnowing (Schleimer, Wilkerson and
Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually share one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from adtally.llm.arrays import (
    PackedBytes,
    slice_by_size,
    changes,
    segment_ids,
    concat_ranges,
)
from adtally.llm.hashing import mix64, rolling_hashes

MAX_RUN_LENGTH = 2**12

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_BYTES_PER_STEP = 2**16


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    A run can contain duplicate windows only if ``recurs`` is set, meaning its anchor repeats in it.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def iter_anchored_runs(texts: PackedBytes, length: int) -> Iterator[AnchoredRuns]:
    """Yield all ``length``-byte windows of the texts, in runs of at most ``MAX_RUN_LENGTH``."""
    window_counts = np.maximum(texts.sizes - length + 1, 0)
    chunk_counts = -(-window_counts // MAX_RUN_LENGTH)
    text_ids = segment_ids(chunk_counts)
    starts = concat_ranges(0, chunk_counts) * MAX_RUN_LENGTH
    sizes = np.minimum(window_counts[text_ids] - starts, MAX_RUN_LENGTH) + length - 1
    for batch in slice_by_size(sizes, _BYTES_PER_STEP):
        runs = _find_runs(
            texts.excerpts(
                texts.offsets[text_ids[batch]] + starts[batch], sizes[batch]
            ),
            length,
        )
        yield runs._replace(
            text=text_ids[batch][runs.text], start=starts[batch][runs.text] + runs.start
        )


def _find_runs(chunks: PackedBytes, length: int) -> AnchoredRuns:
    ngram_size = 2 ** max((length // 3).bit_length() - 1, 0)
    ngrams_per_window = length - ngram_size + 1
    ngram_hashes = rolling_hashes(_BYTE_HASHES.take(chunks.data), ngram_size).view(
        np.int64
    )
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)

    is_boundary = np.append(changes(anchors), True)
    past_last_window = chunks.offsets[1:] - length + 1
    is_boundary[chunks.offsets[:-1]] = is_boundary[past_last_window] = True
    bounds = np.flatnonzero(is_boundary)
    is_repeated_anchor = (
        ngram_hashes[ngrams_per_window - 1 :] == anchors
    ) & ~is_boundary[:-1]
    recurs = np.logical_or.reduceat(is_repeated_anchor, bounds[:-1])

    chunk_ids = np.searchsorted(chunks.offsets, bounds[:-1], "right") - 1
    in_chunk = bounds[:-1] < past_last_window[chunk_ids]
    chunk_ids = chunk_ids[in_chunk]
    starts = bounds[:-1][in_chunk]
    return AnchoredRuns(
        chunk_ids,
        starts - chunks.offsets[chunk_ids],
        np.diff(bounds)[in_chunk],
        anchors[starts],
        recurs[in_chunk],
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
