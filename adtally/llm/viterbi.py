"""Vectorized Viterbi segmentation of words into subword pieces.

In a unigram model, a path's score is the sum of its pieces' log probabilities. Byte-pair encoding
(BPE) uses merge ranks instead, but its output is also a best path: the only one on which every
adjacent pair is compatible, meaning that BPE on the pair's text yields the same two pieces
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A transition therefore scores 0
for a compatible pair and negative infinity otherwise.
"""

from collections.abc import Mapping

import numpy as np

from adtally.llm.arrays import sizes_to_offsets, run_offsets, sort_with_indices
from adtally.llm.hashing import HASH_BASE, SortedHashIndex, mix64

NO_PIECE, TOO_LONG = -1, -2
# Segments are batched by length, and longer ones are too rare to amortize the cost of each step.
MAX_SEGMENT_LENGTH = 2**8

_WORDS_PER_STEP = 2**12
_PAIR_CACHE_BITS = 20
_UNKNOWN_PENALTY = 10


def hash_code_points(text: str) -> np.ndarray:
    """Return a hash of each code point."""
    return mix64(
        np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
    )


def _pair_hashes(char_hashes: np.ndarray) -> np.ndarray:
    return char_hashes[:-1] * HASH_BASE + char_hashes[1:]


class Lattice:
    """Viterbi decoder for a unigram vocabulary. ``vocab`` maps each piece's text to its id."""

    def __init__(self, vocab: Mapping[str, int], scores: np.ndarray, unk_id: int):
        self._unknown = unk_id
        ids = np.fromiter(vocab.values(), np.int64)
        self._scores = np.append(scores, -np.inf).astype(np.float32)
        self._scores[unk_id] = scores[ids].min() - _UNKNOWN_PENALTY

        sizes = np.fromiter(map(len, vocab), np.int64)
        char_hashes = hash_code_points("".join(vocab))
        offsets = sizes_to_offsets(sizes)
        self._longest = int(sizes.max())
        hashes = np.zeros(len(ids), np.uint64)
        for pos in range(self._longest):
            active = sizes > pos
            hashes[active] = (
                hashes[active] + char_hashes[offsets[:-1][active] + pos]
            ) * HASH_BASE
        # Ids with no text get placeholder keys, so that each key's index equals its piece id.
        self._hashes = mix64(~np.arange(len(scores), dtype=np.uint64))
        self._hashes[ids] = hashes
        self._keys = SortedHashIndex(self._hashes)
        inner_pairs = np.delete(_pair_hashes(char_hashes), offsets[1:-1] - 1)
        self._inner_pairs = SortedHashIndex(np.unique(inner_pairs))

    def cut(self, char_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each character of the words, or ``NO_PIECE``.

        Words are split into segments at guaranteed piece boundaries. Characters in a segment
        longer than ``MAX_SEGMENT_LENGTH`` are marked ``TOO_LONG``.
        """
        # A character bigram that occurs in no piece forces a boundary on every path.
        is_boundary = np.ones(len(char_hashes) + 1, bool)
        is_boundary[1:-1] = self._inner_pairs.find(_pair_hashes(char_hashes)) < 0
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        sizes, order = sort_with_indices(np.diff(starts))

        piece_ids = np.full(len(char_hashes), TOO_LONG, np.int32)
        group_offsets = run_offsets(sizes[sizes <= MAX_SEGMENT_LENGTH])
        for group_start, group_end in zip(group_offsets[:-1], group_offsets[1:]):
            for batch_start in range(group_start, group_end, _WORDS_PER_STEP):
                positions = (
                    starts[order[batch_start:group_end][:_WORDS_PER_STEP]]
                    + np.c_[: sizes[group_start]]
                )
                piece_ids[positions] = self._best_paths(char_hashes[positions])
        return piece_ids

    def _best_paths(self, char_hashes: np.ndarray) -> np.ndarray:
        """Run Viterbi over words of equal length, one word per column."""
        word_length, num_words = char_hashes.shape
        word_idx = np.arange(num_words)
        hashes = np.zeros((word_length, num_words), np.uint64)
        best_scores = np.zeros((word_length + 1, num_words), np.float32)
        last_piece = np.full((word_length + 1, num_words), self._unknown, np.int32)
        backpointers = np.zeros((word_length + 1, num_words), np.int64)
        for end in range(1, word_length + 1):
            min_start = max(end - self._longest, 0)
            substring_hashes = hashes[min_start:end]
            substring_hashes += char_hashes[end - 1]
            substring_hashes *= HASH_BASE
            candidate_ids = self._keys.find(substring_hashes)
            candidate_ids[-1, candidate_ids[-1] < 0] = self._unknown
            match_idx = np.flatnonzero(candidate_ids >= 0)
            prev_idx = match_idx + min_start * num_words
            path_scores = np.full(candidate_ids.shape, -np.inf, np.float32)
            step_scores = self._step_scores(
                last_piece.take(prev_idx), candidate_ids.take(match_idx)
            )
            path_scores.put(match_idx, best_scores.take(prev_idx) + step_scores)
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_idx, word_idx],
                candidate_ids[best_idx, word_idx],
            )
            backpointers[end] = min_start + best_idx

        piece_ids = np.full((word_length, num_words), NO_PIECE, np.int32)
        positions = np.full(num_words, word_length)
        while len(word_idx):
            piece_ids[positions - 1, word_idx] = last_piece[positions, word_idx]
            positions = backpointers[positions, word_idx]
            word_idx = word_idx[positions > 0]
            positions = positions[positions > 0]
        return piece_ids

    def _step_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the score of each transition from ``prev_ids`` to ``piece_ids``."""
        return self._scores[piece_ids]


class MergeLattice(Lattice):
    """Viterbi decoder that reproduces BPE: highest-scoring merge first, leftmost on ties."""

    def __init__(self, vocab: Mapping[str, int], scores: np.ndarray, unk_id: int):
        if not set("".join(vocab)) <= vocab.keys():
            raise ValueError("every letter of a piece must be a piece itself")
        merge_scores = {
            text: float(scores[piece_id]) for text, piece_id in vocab.items()
        }
        histories = {text: _merge_history(text, merge_scores) for text in vocab}
        reachable_vocab = {
            text: vocab[text]
            for text, steps in histories.items()
            if steps[-1][0] == text
        }
        super().__init__(reachable_vocab, scores, unk_id)

        steps = [(unk_id, unk_id, -np.inf)]
        self._first_step = np.zeros(len(scores), np.int64)
        self._powers = np.ones(len(scores), np.uint64)
        for text, piece_id in reachable_vocab.items():
            self._first_step[piece_id], self._powers[piece_id] = len(steps), pow(
                HASH_BASE, len(text), 2**64
            )
            steps += [
                (vocab[head], vocab[tail], score)
                for head, tail, score in histories[text]
            ]
        heads, tails, next_merges = zip(*steps)
        self._heads = np.array(heads, np.int32)
        self._tails = np.array(tails, np.int32)
        self._next_merges = np.array(next_merges, np.float32)
        self._remembered: np.ndarray | None = None

    def _step_scores(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        # Direct-mapped cache: each slot holds its latest pair, with compatibility in the low bit.
        if self._remembered is None:
            self._remembered = np.full(2**_PAIR_CACHE_BITS, -1)
        pair_keys = prev_ids.astype(np.int64) * len(self._hashes) + piece_ids
        slots = (pair_keys.view(np.uint64) * HASH_BASE >> (64 - _PAIR_CACHE_BITS)).view(
            np.int64
        )
        entries = self._remembered.take(slots)
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
            prev_ids[misses], piece_ids[misses]
        )
        self._remembered[slots[misses]] = entries[misses]
        return np.array([-np.inf, 0], np.float32).take(entries & 1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of adjacent pieces; return True where none crosses their boundary."""
        compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pair_idx):
            tail, head = self._tails[left], self._heads[right]
            merged_ids = self._keys.find(
                self._hashes[tail] * self._powers[head] + self._hashes[head]
            )
            left_scores = self._next_merges[left]
            right_scores = self._next_merges[right]
            crosses_boundary = (self._scores[merged_ids] > left_scores) & (
                self._scores[merged_ids] >= right_scores
            )
            compatible[pair_idx[crosses_boundary]] = False
            active = ~crosses_boundary & np.isfinite(
                np.maximum(left_scores, right_scores)
            )
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
        return compatible


def _merge_history(
    text: str, merge_scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Run BPE on the text and return (first symbol, last symbol, next merge score) per step."""
    symbols, steps = list(text), []
    while True:
        pair_scores = [
            merge_scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
        ]
        best_score = max(pair_scores, default=-np.inf)
        steps.append((symbols[0], symbols[-1], best_score))
        if best_score == -np.inf:
            return steps
        pos = pair_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
