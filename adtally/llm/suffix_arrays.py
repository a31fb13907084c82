"""Suffix array and longest common prefix (LCP) array construction for one shard of bytes."""

import numpy as np

from adtally.llm.arrays import changes, sort_with_indices
from adtally.llm.hashing import sliding_uint64

_INITIAL_DEPTH = 5
_LANE = 32


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes that are tied so far form a group,
    ranked by its first position in the array. Each pass sorts the unresolved groups by the rank of
    the suffix ``depth`` bytes ahead, which doubles the sorted depth.
    """
    size = len(data)
    prefixes = sliding_uint64(data)[:size].byteswap() >> (64 - 8 * _INITIAL_DEPTH)
    keys, suffixes = sort_with_indices(prefixes.view(np.int64))
    ranks = np.empty(size, np.int64)
    positions = np.arange(size)
    unresolved = suffixes
    depth = _INITIAL_DEPTH
    while True:
        is_group_start = changes(keys)
        ranks[unresolved] = np.maximum.accumulate(positions * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(tied):
            return suffixes
        positions = positions[tied]
        unresolved = unresolved[tied]
        # Suffixes that end within the current depth sort before the others, shortest first.
        lookahead = unresolved + depth
        keys = np.where(
            lookahead < size,
            ranks.take(lookahead, mode="clip") + depth,
            size - 1 - unresolved,
        )
        keys += np.cumsum(is_group_start[tied]) * (size + depth)
        keys, order = sort_with_indices(keys)
        suffixes[positions] = unresolved = unresolved[order]
        depth *= 2


def build_lcp_array(
    data: np.ndarray, suffixes: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the array, capped at ``max_length``.

    Based on Kasai et al. (2001): advancing one byte in the text shortens the LCP by at most one.
    The text is split into short lanes that are scanned in lockstep, comparing 8 bytes at a time.
    """
    size = len(data)
    words = sliding_uint64(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    lcp = np.zeros(size, np.int32)
    for step in range(min(_LANE, size)):
        starts = np.arange(step, size, _LANE)
        prev_starts = predecessors[step::_LANE].copy()
        limits = np.minimum(size - np.maximum(starts, prev_starts), max_length)
        match_lengths = np.zeros(len(starts), np.int64)
        if step:
            match_lengths += np.maximum(lcp[starts - 1] - 1, 0)
        active_lanes = np.flatnonzero(match_lengths < limits)
        while len(active_lanes):
            offsets = match_lengths[active_lanes]
            diff_bits = (
                words[starts[active_lanes] + offsets]
                ^ words[prev_starts[active_lanes] + offsets]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            match_lengths[active_lanes] = offsets = offsets + equal_bytes
            active_lanes = active_lanes[
                (equal_bytes == 8) & (offsets < limits[active_lanes])
            ]
        lcp[step::_LANE] = np.minimum(match_lengths, limits)
    return lcp[suffixes]
