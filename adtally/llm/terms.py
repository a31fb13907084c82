"""Extract terms (hashes of lowercase words and stems) and select those that predict a label."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, log

from adtally.llm.arrays import (
    PackedBytes,
    sizes_to_offsets,
    segment_ids,
    run_offsets,
    sort_segments,
)
from adtally.llm.batches import (
    Batches,
    make_batch_udf,
    rebatch_by_size,
    value_lengths,
    make_struct_array,
)
from adtally.llm.hashing import SortedHashIndex, sliding_uint64, mix64
from adtally.llm.words import ByteSpans

# A term's kind is the length in bytes of its word prefix, or 0 for the whole word.
WHOLE_WORD = 0
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Term counts are capped per text because additional occurrences add no evidence.
MAX_TERM_COUNT = 3

_MIN_DOC_FREQUENCY = 3
_MIN_COVERAGE_SHARE = 0.01


def _terms_by_kind(strings: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each term kind with the hashes of all its occurrences and their per-text offsets."""
    texts = PackedBytes.of(pc.utf8_lower(strings))
    words = ByteSpans.where(_is_letter(texts.data), texts)
    yield WHOLE_WORD, words.hashes(texts), words.offsets
    prefixes = sliding_uint64(texts.data)[words.starts]
    sizes = words.sizes
    offsets = words.offsets
    for stem_length in STEM_LENGTHS:
        eligible = np.flatnonzero(sizes >= stem_length)
        prefixes = prefixes[eligible]
        sizes = sizes[eligible]
        offsets = np.searchsorted(eligible, offsets)
        yield stem_length, mix64(prefixes << 64 - 8 * stem_length), offsets


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Flag a-z and all non-ASCII bytes, except Latin-1 punctuation and U+2000 to U+2FFF."""
    mask = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte) + np.c_[:width]] = False
    return mask


def hash_word_terms(words: Iterable[str]) -> np.ndarray:
    """Return the whole-word term hashes of ``words``."""
    return next(_terms_by_kind(pa.array([" ".join(words)])))[1]


class TermCountMatrix(NamedTuple):
    """A sparse document-term matrix with ``n_texts`` rows and counts capped at ``MAX_TERM_COUNT``."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    n_texts: int

    @classmethod
    def in_texts(cls, strings: pa.Array, vocabulary: SortedHashIndex) -> Self:
        """Count the vocabulary terms in a batch of texts."""
        cell_ids = []
        for _, hashes, offsets in _terms_by_kind(strings):
            term_indices = vocabulary.find(hashes)
            matched = np.flatnonzero(term_indices >= 0)
            cell_ids.append(
                (np.searchsorted(offsets, matched, "right") - 1) << 32
                | term_indices[matched]
            )
        cell_ids, counts = np.unique(np.concatenate(cell_ids), return_counts=True)
        return cls(
            cell_ids >> 32,
            cell_ids & 0xFFFFFFFF,
            np.minimum(counts, MAX_TERM_COUNT),
            len(strings),
        )

    @classmethod
    def collect(
        cls, sample: DataFrame, vocabulary: SortedHashIndex
    ) -> tuple[Self, np.ndarray]:
        """Collect a bounded sample's term counts and labels to the driver, ordered by ``doc_id``."""

        def count_batch_terms(strings: pa.Array) -> pa.Array:
            matrix = TermCountMatrix.in_texts(strings, vocabulary)
            offsets = np.searchsorted(matrix.text, np.arange(len(strings) + 1)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, make_struct_array(term=matrix.term, times=matrix.times)
            )

        counts_expr = make_batch_udf(
            count_batch_terms, "array<struct<term: long, times: long>>"
        )("text")
        rows = (
            sample.select("doc_id", "label", counts_expr.alias("hits"))
            .toArrow()
            .sort_by("doc_id")
        )
        count_lists = rows["hits"].combine_chunks()
        term_indices, counts = (
            field.to_numpy() for field in count_lists.flatten().flatten()
        )
        matrix = cls(
            segment_ids(value_lengths(count_lists)), term_indices, counts, len(rows)
        )
        return matrix, rows["label"].to_numpy().astype(float)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of term counts for each text."""
        return np.bincount(self.text, self.times * weights[self.term], self.n_texts)


def select_discriminative_terms(
    sample: DataFrame,
    max_terms: int,
    min_precision: float = 0.6,
    min_score: float = 12.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that best predict the sample's ``label`` (0 to 1), and their kinds.

    A term's precision is the share of its occurrences that have the label. Its score (the
    ``surprise`` column) is the number of those occurrences times the log of its lift. The score
    threshold excludes terms that correlate by chance in such a large vocabulary.
    """
    base_rate = sample.agg(avg("label")).first()[0] or 1.0
    schema = "term long, kind long, texts long, times long, evidence double"
    partial_counts = sample.select("text", col("label").cast("double")).mapInArrow(
        _count_terms, schema
    )
    precision = F.sum("evidence") / F.sum("times")
    score = F.round(F.sum("evidence") * log(precision / base_rate), 6)
    top_terms = (
        partial_counts.groupBy("term", "kind")
        .agg(
            precision.alias("precision"),
            score.alias("surprise"),
            F.sum("texts").alias("n"),
        )
        .where(f"n >= {_MIN_DOC_FREQUENCY} AND precision >= {min_precision}")
        .where(f"surprise >= {min_score}")
        .orderBy(desc("surprise"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return top_terms["term"].to_numpy().view(np.uint64), top_terms["kind"].to_numpy()


def _count_terms(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text", 2**23):
        labels = batch["label"].to_numpy()
        for kind, hashes, offsets in _terms_by_kind(batch["text"]):
            sort_segments(hashes, offsets)
            is_group_start = np.zeros(len(hashes) + 1, bool)
            is_group_start[run_offsets(hashes)] = is_group_start[offsets] = True
            group_offsets = np.flatnonzero(is_group_start)
            group_labels = np.repeat(
                labels, np.diff(sizes_to_offsets(is_group_start)[offsets])
            )
            terms, term_indices = np.unique(
                hashes[group_offsets[:-1]], return_inverse=True
            )
            counts = np.minimum(np.diff(group_offsets), MAX_TERM_COUNT)
            yield pa.record_batch(
                {
                    "term": terms.view(np.int64),
                    "kind": np.full(len(terms), kind),
                    "texts": np.bincount(term_indices),
                    "times": np.bincount(term_indices, counts).astype(np.int64),
                    "evidence": np.bincount(term_indices, group_labels * counts).astype(
                        float
                    ),
                }
            )


def select_covering_lexicon(
    matrix: TermCountMatrix, labels: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Return a mask selecting a small set of ``allowed`` terms that covers the texts with label 1.

    Uses greedy set cover. A term that occurs only in texts that are already covered, such as the
    remaining words of a heavily duplicated text, is never selected.
    """
    selected = np.zeros(len(allowed), bool)
    uncovered = MAX_TERM_COUNT * labels
    min_gain = max(MAX_TERM_COUNT, _MIN_COVERAGE_SHARE * uncovered.sum())
    false_positives = np.bincount(
        matrix.term, (1 - labels[matrix.text]) * matrix.times, len(allowed)
    )
    while (allowed & ~selected).any():
        coverage = np.minimum(matrix.times, uncovered[matrix.text])
        gains = np.bincount(matrix.term, coverage, len(allowed)) - false_positives
        best_term = int(np.where(allowed & ~selected, gains, -np.inf).argmax())
        if gains[best_term] < min_gain:
            break
        selected[best_term] = True
        uncovered[matrix.text[matrix.term == best_term]] -= coverage[
            matrix.term == best_term
        ]
    return selected
