"""Binary fuse filters (Graf and Lemire, 2022) over 64-bit digests.

A filter uses about nine bits per digest, with no false negatives and a 1/256 false positive rate.
"""

import math
from itertools import count
from typing import NamedTuple, Self

import numpy as np

from adtally.llm.hashing import HASH_BASE, mix64


class FuseFilter(NamedTuple):
    """An approximate membership filter.

    Each digest maps to one cell in each of three consecutive segments. For a digest in the filter,
    the XOR of those cells equals its fingerprint.
    """

    seed: int
    segment: int
    cells: bytes

    @classmethod
    def build(cls, digests: np.ndarray) -> Self:
        """Build a filter from ``digests``. Duplicates and input order do not affect the result."""
        digests = np.unique(digests)
        size = max(len(digests), 2)
        # Segment length and size factor follow the paper's formulas for 3-wise filters.
        segment_length = 2 ** min(int(math.log(size) / math.log(3.33) + 2.25), 16)
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))
        length = max(math.ceil(size * size_factor / segment_length), 3) * segment_length
        for seed in count():
            slots, fingerprints = cls(seed, segment_length, bytes(length))._locate(
                digests
            )
            if (layers := _peel(slots, length)) is not None:
                break
        cells = np.zeros(length, np.uint8)
        for keys, singleton_cells in reversed(layers):
            cells[singleton_cells] = fingerprints[keys] ^ np.bitwise_xor.reduce(
                cells[slots[:, keys]]
            )
        return cls(seed, segment_length, cells.tobytes())

    def may_hold(self, digests: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for digests that are definitely not in the filter."""
        slots, fingerprints = self._locate(digests)
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[slots])
            == fingerprints
        )

    def _locate(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the digests' cell indices, with shape ``(3, n)``, and their fingerprints."""
        hashes = mix64(digests.view(np.uint64) + self.seed * HASH_BASE % 2**64)
        first = (hashes >> 32) * (len(self.cells) - 2 * self.segment) >> 32
        second = (first + self.segment) ^ (hashes >> 16 & self.segment - 1)
        third = (first + 2 * self.segment) ^ (hashes & self.segment - 1)
        return np.stack([first, second, third]).view(np.int64), mix64(hashes).astype(
            np.uint8
        )


def _peel(slots: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Repeatedly remove the keys that map to a singleton cell, one that no other key uses.

    Return the ``(keys, cells)`` removed in each round, or None if some keys cannot be peeled.
    """
    remaining = slots.shape[1]
    degrees = np.bincount(slots.ravel(), minlength=length)
    key_sums = np.zeros(length, np.int64)
    np.add.at(key_sums, slots.ravel(), np.tile(np.arange(remaining), 3))
    layers = []
    singleton_cells = np.flatnonzero(degrees == 1)
    while len(singleton_cells):
        keys, first_indices = np.unique(key_sums[singleton_cells], return_index=True)
        layers.append((keys, singleton_cells[first_indices]))
        remaining -= len(keys)
        affected_cells = slots[:, keys].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_sums, affected_cells, np.tile(keys, 3))
        singleton_cells = affected_cells[degrees[affected_cells] == 1]
    return None if remaining else layers
