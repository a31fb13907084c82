"""Set similarity join over a few small tiles, using PPJoin+ (Xiao, Wang, Lin and Yu, 2008).

Each set's tokens are sorted by ascending frequency. Tokens unique to one set count toward its size
but are omitted, since they would all sort first and can never match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import (
    PackedBytes,
    slice_by_size,
    changes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    sort_with_indices,
    segment_sums,
)
from adtally.llm.batches import value_lengths

_SUFFIX_PARTS = 32
_PROBES_PER_STEP = 2**19


class TileJoin:
    """Self-joins the sets in each tile on their indexed prefix tokens.

    Rows must be sorted by ``tile`` and ``node``. Each has its set's ``size`` and ``tokens``, the
    positions of the tokens indexed in this tile (``listed``), and a ``root`` shared only by
    connected sets. A pair is skipped if both sets have the same non-zero ``side``, or if it was
    already compared: both have the same ``home_tile``, or one's ``home`` is the other's node.
    """

    def __init__(self, batch: pa.RecordBatch, percent: int):
        self._percent = percent
        self.nodes, self._sizes, self._sides, self._homes, self._home_tiles = (
            batch[name].to_numpy()
            for name in ("node", "size", "side", "home", "home_tile")
        )
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        tile_ids = segment_ids(np.diff(tile_offsets))
        self._place_in_tile = np.arange(len(batch)) - tile_offsets[tile_ids]
        self._seen_offsets = sizes_to_offsets(self._place_in_tile)
        self._seen = np.zeros(self._seen_offsets[-1], bool)
        roots = np.unique(batch["root"].to_numpy(), return_inverse=True)[
            1
        ] + tile_ids * len(batch)
        _, first_rows, components = np.unique(
            roots, return_index=True, return_inverse=True
        )
        self._labels = first_rows[components]

        tokens = PackedBytes.of(batch["tokens"])
        vocabulary, self._ranks = np.unique(
            tokens.data.view(np.int64), return_inverse=True
        )
        self._offsets = tokens.offsets // 8
        self._stride = len(vocabulary)
        self._owner = segment_ids(np.diff(self._offsets))
        self._sorted = self._owner * self._stride + self._ranks

        indexed_positions = np.repeat(
            self._offsets[:-1], value_lengths(batch["listed"])
        )
        indexed_positions += batch["listed"].flatten().to_numpy()
        join_keys = (
            tile_ids[self._owner[indexed_positions]] * self._stride
            + self._ranks[indexed_positions]
        )
        self._grams, order = sort_with_indices(join_keys)
        self._postings = indexed_positions[order]
        self._is_listed = np.zeros(len(self._ranks), bool)
        self._is_listed[indexed_positions] = True

    def links(
        self, skip_connected: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield similar row pairs and their overlaps.

        ``skip_connected`` omits pairs that earlier results have already connected. Each iteration
        compares one pivot per posting list with the other postings and then drops it. The pivot
        comes from the smallest component, so a token whose sets are all similar takes only one
        iteration.
        """
        postings, join_keys = self._postings, self._grams
        while len(postings):
            group_offsets = run_offsets(join_keys)
            group_ids = segment_ids(np.diff(group_offsets))
            labels = self._labels[self._owner[postings]]
            sort_keys = np.bincount(self._labels)[labels] * len(labels) + np.arange(
                len(labels)
            )
            pivots = np.minimum.reduceat(sort_keys, group_offsets[:-1]) % len(labels)
            is_unconnected = labels != labels[pivots][group_ids]

            x, y, overlaps = self._similar(
                postings[pivots][group_ids[is_unconnected]], postings[is_unconnected]
            )
            yield x, y, overlaps
            if skip_connected:
                self._connect(x, y)
            keep_mask = np.logical_or.reduceat(is_unconnected, group_offsets[:-1])[
                group_ids
            ]
            keep_mask[pivots] = False
            postings = postings[keep_mask]
            join_keys = join_keys[keep_mask]

    def connections(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge components linked by similar pairs and return their (old root, new root) rows."""
        initial_labels = self._labels.copy()
        for _ in self.links(skip_connected=True):
            pass
        merged_roots = np.unique(initial_labels[initial_labels != self._labels])
        return merged_roots, self._labels[merged_roots]

    def _connect(self, x: np.ndarray, y: np.ndarray) -> None:
        labels = self._labels
        while (labels[x] != labels[y]).any():
            roots = labels[x], labels[y]
            np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
            while (labels[labels] != labels).any():
                labels[:] = labels[labels]

    def _similar(
        self, pos_x: np.ndarray, pos_y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the similar row pairs and their overlaps, given posting pairs that share a token."""
        pos_x, pos_y = np.minimum(pos_x, pos_y), np.maximum(pos_x, pos_y)
        x, y = self._owner[pos_x], self._owner[pos_y]
        pair_ids = self._seen_offsets[y] + self._place_in_tile[x]
        unseen = np.flatnonzero(~self._seen[pair_ids])
        unseen = unseen[
            self._may_meet(x[unseen], y[unseen])
            & self._long_enough(pos_x[unseen], pos_y[unseen])
        ]
        pair_ids, order = sort_with_indices(pair_ids[unseen])
        self._seen[pair_ids] = True
        unseen = unseen[order[changes(pair_ids)]]
        pos_x, x, y = pos_x[unseen], x[unseen], y[unseen]

        overlaps = np.zeros(len(x), np.int64)
        for chunk in slice_by_size(
            np.diff(self._offsets)[x] + _SUFFIX_PARTS, _PROBES_PER_STEP
        ):
            overlaps[chunk] = self._overlaps(pos_x[chunk], x[chunk], y[chunk])
        is_similar = overlaps >= self._needed(x, y)
        return x[is_similar], y[is_similar], overlaps[is_similar]

    def _may_meet(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        sides_compatible = (self._sides[x] == 0) | (self._sides[x] != self._sides[y])
        is_home_pair = (self._homes[x] == self.nodes[y]) | (
            self._homes[y] == self.nodes[x]
        )
        return (
            sides_compatible
            & ~is_home_pair
            & (self._home_tiles[x] != self._home_tiles[y])
        )

    def _needed(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that meets the Jaccard threshold."""
        return -(
            -self._percent * (self._sizes[x] + self._sizes[y]) // (100 + self._percent)
        )

    def _long_enough(self, pos_x: np.ndarray, pos_y: np.ndarray) -> np.ndarray:
        """Apply the length and positional filters for a first common token at these positions."""
        x, y = self._owner[pos_x], self._owner[pos_y]
        sizes = self._sizes[x], self._sizes[y]
        sizes_compatible = 100 * np.minimum(*sizes) >= self._percent * np.maximum(
            *sizes
        )
        max_overlap = np.minimum(
            self._offsets[x + 1] - pos_x, self._offsets[y + 1] - pos_y
        )
        return sizes_compatible & (max_overlap >= self._needed(x, y))

    def _overlaps(self, pos_x: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the overlaps of row pairs sharing the token at ``pos_x``, or 0 for pruned pairs."""
        sizes = pos_x + 1 - self._offsets[x]
        prefix_positions = concat_ranges(self._offsets[x], sizes)
        matches = np.flatnonzero(self._holds(np.repeat(y, sizes), prefix_positions))
        first_match = prefix_positions[
            matches[np.searchsorted(matches, sizes_to_offsets(sizes)[:-1])]
        ]
        # A pair may occur in several tiles, but only one of them indexes its first common token.
        to_verify = np.flatnonzero(self._is_listed[first_match])
        to_verify = to_verify[
            self._suffix_bound(first_match[to_verify], x[to_verify], y[to_verify])
            >= self._needed(x[to_verify], y[to_verify])
        ]

        sizes = self._offsets[x[to_verify] + 1] - first_match[to_verify]
        is_shared = self._holds(
            np.repeat(y[to_verify], sizes), concat_ranges(first_match[to_verify], sizes)
        )
        overlaps = np.zeros(len(x), np.int64)
        overlaps[to_verify] = segment_sums(is_shared, sizes_to_offsets(sizes))
        return overlaps

    def _suffix_bound(
        self, starts: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> np.ndarray:
        """Return the suffix filter's upper bound on the overlap.

        Both suffixes are split at the same pivots, and each pair of parts overlaps by at most the
        length of the shorter one.
        """
        ends = self._offsets[1:, None]
        splits_x = (
            np.c_[starts]
            + (ends[x] - np.c_[starts]) * np.arange(_SUFFIX_PARTS) // _SUFFIX_PARTS
        )
        splits_y = np.searchsorted(
            self._sorted, np.c_[y] * self._stride + self._ranks[splits_x]
        )
        return np.minimum(
            np.diff(splits_x, append=ends[x]), np.diff(splits_y, append=ends[y])
        ).sum(axis=1)

    def _holds(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return whether each row contains the token stored at the corresponding position."""
        probe_keys = rows * self._stride + self._ranks[positions]
        return (
            self._sorted.take(np.searchsorted(self._sorted, probe_keys), mode="clip")
            == probe_keys
        )
