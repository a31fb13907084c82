"""Vectorized 64-bit hashing of strings and sliding windows, plus a sorted index for hash lookups."""

import numpy as np
import xxhash

from adtally.llm.arrays import sizes_to_offsets

# The golden ratio as an odd 64-bit integer, and the two multipliers of the SplitMix64 finalizer.
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_MAX_VECTORIZED_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte range of ``data`` defined by ``starts`` and ``sizes``."""
    words = sliding_uint64(data)
    hashes = mix64(words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    hashes += sizes.astype(np.uint64)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_VECTORIZED_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        next_words = (
            words[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_words)
        pending = pending[remaining_bytes > 8]
    for span in pending.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``width`` hashes in about log2(width) passes."""
    window_hashes, window_size = hashes, 1
    for bit in f"{width:b}"[1:]:
        doubled = window_hashes[:-window_size] * pow(HASH_BASE, window_size, 2**64)
        doubled += window_hashes[window_size:]
        window_hashes = doubled
        window_size = 2 * window_size
        if bit == "1":
            window_hashes = window_hashes[:-1] * HASH_BASE + hashes[window_size:]
            window_size = window_size + 1
    return window_hashes


class SortedHashIndex:
    """A sorted array of distinct hashes, with an offset table indexed by their leading bits.

    A lookup scans forward from the first key with the same prefix and rarely needs a second step.
    """

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys)
        prefix_bits = len(keys).bit_length() + 2
        self._shift = 64 - prefix_bits
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        prefixes = (keys >> self._shift).view(np.int64)
        self._directory = sizes_to_offsets(
            np.bincount(prefixes, minlength=2**prefix_bits)
        ).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index in the original, unsorted keys, or -1 if it is not found."""
        probes = hashes.ravel()
        slots = self._directory.take((probes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        slot_keys = self._keys.take(slots)
        pending = np.flatnonzero(slot_keys < probes)
        while len(pending):
            slots[pending] += 1
            slot_keys[pending] = self._keys.take(slots[pending])
            pending = pending[slot_keys[pending] < probes[pending]]
        return np.where(slot_keys == probes, self._places.take(slots), -1).reshape(
            hashes.shape
        )
