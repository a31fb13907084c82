"""Document quality filtering with fixed base rules and a decision list learned from labels."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from adtally.functions.columns import alias_columns
from adtally.llm.arrays import (
    PackedBytes,
    changes,
    sizes_to_offsets,
    segment_ids,
    sort_segments,
    segment_sums,
)
from adtally.llm.batches import make_struct_array, make_text_udf
from adtally.llm.corpus import sample_labelled_documents, unique_column_name
from adtally.llm.decision_lists import Rule, first_matching_rule, learn_rules
from adtally.llm.hashing import SortedHashIndex, mix64, rolling_hashes
from adtally.llm.words import ByteSpans, is_upper, window_starts, find_word_spans

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_COUNTS = (
    *REPORTED_COUNTS,
    "n_lines",
    "n_distinct_words",
    "n_upper",
    "n_digits",
    "n_exclamations",
)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from ``labels`` with ``doc_id`` and ``label`` (0 means low quality).

    At most ``sample_size`` labelled documents are used, and only their statistics are collected to
    the driver. Null labels and documents that already fail the base rules are ignored. Returns no
    rules if there are no low-quality examples.
    """
    sample = sample_labelled_documents(
        docs, labels.where("label IS NOT NULL"), sample_size
    )
    sample_counts = sample.select(
        "doc_id", "label", text_counts("text").alias("counts")
    )
    statistics = _derive_statistics(col("counts"))
    examples = sample_counts.where(~_fails_base_rules(col("counts")))
    examples = (
        examples.select("doc_id", "label", *alias_columns(statistics))
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in statistics}
    return learn_rules(features, examples["label"].to_numpy() == 0)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``REPORTED_COUNTS``, ``base_failed``, ``kept`` and ``rule``, without a shuffle.

    A text fails the base rules if it is null, has under 10 words, or has over 20% of its words in
    repeated 5-word windows. ``rule`` is the first matching learned rule, or null. ``kept`` is true
    if the row passes the base rules and matches no learned rule.
    """
    counts = col(counts_col := unique_column_name(docs, "_counts"))
    matched_rule = first_matching_rule(rules, _derive_statistics(counts))
    output_columns = {
        **{name: counts[name] for name in REPORTED_COUNTS},
        "base_failed": _fails_base_rules(counts),
        "kept": ~_fails_base_rules(counts) & matched_rule.isNull(),
        "rule": matched_rule,
    }
    return (
        docs.withColumn(counts_col, text_counts("text"))
        .withColumns(output_columns)
        .drop(counts_col)
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of word, line and character class counts, all zero for a null text."""
    return make_text_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in _COUNTS)
    )(text)


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | is_repetitive


def _derive_statistics(counts: Column) -> dict[str, Column]:
    """Return the features available to learned rules, keyed by name."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "n_words": counts.n_words.cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "upper_case_share": ratio("n_upper", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
    }


def _compute_text_counts(strings: pa.Array) -> pa.StructArray:
    texts = PackedBytes.of(strings)
    data, words = texts.data, find_word_spans(texts)
    word_hashes = words.hashes(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    lines = ByteSpans.where(data != ord("\n"), texts)
    has_words = (
        np.diff(np.searchsorted(words.starts, np.append(lines.starts, len(data)))) > 0
    )
    n_lines = segment_sums(has_words, lines.offsets)
    return make_struct_array(
        n_words=words.counts,
        word_chars=segment_sums(words.sizes, words.offsets)
        - count_bytes(data & 0xC0 == 0x80),
        n_symbols=count_bytes(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=n_lines
        - _distinct_counts(lines.hashes(texts)[has_words], sizes_to_offsets(n_lines)),
        n_repeat_words=segment_sums(
            _in_repeated_window(word_hashes, words.counts), words.offsets
        ),
        n_lines=n_lines,
        n_distinct_words=_distinct_counts(word_hashes.copy(), words.offsets),
        n_upper=count_bytes(is_upper(data)),
        n_digits=count_bytes((data >= ord("0")) & (data <= ord("9"))),
        n_exclamations=count_bytes(data == ord("!")),
    )


def _distinct_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sort_segments(hashes, offsets)
    is_first = np.append(changes(hashes), True)
    is_first[offsets] = True
    return segment_sums(is_first, offsets)


def _in_repeated_window(word_hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same text."""
    starts, window_counts = window_starts(word_counts, REPEAT_WINDOW)
    window_hashes = rolling_hashes(word_hashes, REPEAT_WINDOW)[starts]
    window_hashes = mix64(
        mix64(window_hashes) + segment_ids(window_counts).view(np.uint64)
    )
    sorted_hashes = np.sort(window_hashes)
    duplicates = sorted_hashes[~changes(sorted_hashes)]
    repeated_starts = starts[
        SortedHashIndex(duplicates[changes(duplicates)]).find(window_hashes) >= 0
    ]
    is_covered = np.zeros(len(word_hashes), bool)
    is_covered[repeated_starts + np.c_[:REPEAT_WINDOW]] = True
    return is_covered
