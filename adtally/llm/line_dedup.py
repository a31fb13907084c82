"""Corpus-wide deduplication of multi-line chunks, using only built-in Spark functions.

Texts are split by content-defined chunking: boundaries fall at the local minima of a rolling hash
over the line hashes. A boundary depends only on nearby lines, so a passage is chunked the same way
at any position, and an inserted line affects only adjacent chunks. Chunks average three lines.

Chunks are first grouped by digest. Only those with a repeated digest are shuffled with their
content and compared byte for byte. A chunk is identified by its span: its first and last line
numbers, packed into the high and low halves of one integer.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adtally.llm.corpus import ScratchSpace, document_key, unique_column_name
from adtally.llm.skew import skew_join_documents, skew_join
from adtally.operators.stacking import with_shuffle_reuse

WINDOW_LINES = 2
MAX_CHUNK_LINES = 16


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    keep_first: bool = True,
    window: int = WINDOW_LINES,
    max_lines: int = MAX_CHUNK_LINES,
) -> DataFrame:
    """Remove chunks from ``text`` that have exact duplicates, within or across documents.

    With ``keep_first``, the first occurrence by id (nulls last) and then position is retained.
    Chunks with fewer than two non-blank lines are always retained. Adds ``n_lines``, the original
    line count, and ``n_lines_removed``. A text with every line removed becomes empty; a null text
    stays null and has zero lines. Rows with the same id and text count as one document and get the
    same result.
    """
    key_col = unique_column_name(docs, "_key")
    spans_col = unique_column_name(docs, "_spans")
    keyed_docs = docs.withColumn(key_col, document_key())

    def join_spans(doc_spans: DataFrame) -> DataFrame:
        # Both calls use the same plan for the documents, so Spark shuffles them only once.
        return with_shuffle_reuse(
            skew_join_documents(
                keyed_docs, doc_spans.toDF(key_col, spans_col), key_col, "left"
            )
        )

    candidates = _find_candidate_chunks(docs, window, max_lines)
    candidate_docs = (
        join_spans(candidates)
        .select(key_col, "text", spans_col)
        .toDF("key", "text", "spans")
    )
    removed_spans = candidates.join(
        _find_retained_chunks(candidate_docs, keep_first), "key", "left"
    ).select("key", coalesce(array_except("spans", "spared"), "spans"))
    removed_line_numbers = flatten(transform(spans_col, _line_numbers))

    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed_line_numbers
        )
        return array_join(_lines_at(lines, line_numbers), "\n")

    deduped_text = when(
        array_size(spans_col) > 0, _let(split("text", "\n"), rebuild_text)
    )
    output_columns = {
        "text": coalesce(deduped_text, "text"),
        "n_lines": _line_count("text"),
        "n_lines_removed": coalesce(array_size(removed_line_numbers), lit(0)).cast(
            "long"
        ),
    }
    return (
        join_spans(removed_spans).withColumns(output_columns).drop(key_col, spans_col)
    )


def split_line_chunks(
    text: Column | str, window: int = WINDOW_LINES, max_lines: int = MAX_CHUNK_LINES
) -> Column:
    """Split a text into an array of line chunks, using a rolling hash over ``window`` lines.

    If the hash yields no boundary, as in a run of equal lines, one is forced after ``max_lines``.
    """
    return _split_chunks(text, window, max_lines)["lines"]


def chunk_digest(lines: Column) -> Column:
    """Return the 64-bit hash used to find candidate duplicates. Collisions are possible."""
    return xxhash64(lines)


def _find_candidate_chunks(docs: DataFrame, window: int, max_lines: int) -> DataFrame:
    """Return the ``spans`` of multi-line chunks with a repeated digest, per document ``key``."""
    # Project the key first: in the same select as the generator, it would rehash the text per chunk.
    texts = docs.select(document_key().alias("key"), "text")
    chunks = texts.select("key", inline(_split_chunks("text", window, max_lines)))
    n_non_blank = size(F.filter("lines", lambda line: btrim(line, lit(" \t\r")) != ""))
    digest = chunk_digest(col("lines")).alias("digest")
    with ScratchSpace(docs.sparkSession, "chunks") as scratch:
        digests = scratch.materialize(
            chunks.where(n_non_blank > 1).select("key", "span", digest)
        )
        duplicate_digests = (
            digests.groupBy("digest").count().where("count > 1").drop("count")
        )
        candidates = skew_join(
            digests,
            scratch.materialize(duplicate_digests),
            ["digest"],
            spread_by=["key", "span"],
        )
        doc_spans = candidates.groupBy("key").agg(collect_set("span").alias("spans"))
        return ScratchSpace(docs.sparkSession, "suspects").materialize(doc_spans)


def _find_retained_chunks(candidate_docs: DataFrame, keep_first: bool) -> DataFrame:
    """Compare candidate chunks by content and return the spans to retain, per document ``key``."""
    chunks = _let(split("text", "\n"), lambda lines: _chunks_at(lines, col("spans")))
    occurrences = candidate_docs.where("spans IS NOT NULL").select(
        "key", inline(chunks)
    )
    position = struct(isnull("key.id").alias("unnamed"), "key", "span")
    # Leading with the digest makes the sort cheap. Partial aggregation deduplicates within each task.
    distinct_chunks = occurrences.groupBy(
        chunk_digest(col("lines")), array_join("lines", "\n")
    ).agg(F.min(position).alias("first"), F.max(position).alias("last"))
    retained = (
        distinct_chunks
        if keep_first
        else distinct_chunks.where(col("first") == col("last"))
    )
    return (
        retained.select("first.*")
        .groupBy("key")
        .agg(collect_list("span").alias("spared"))
    )


def _split_chunks(text: Column | str, window: int, max_lines: int) -> Column:
    def chunk_lines(lines: Column) -> Column:
        window_hashes = _let(
            transform(lines, lambda line: xxhash64(line)), _rolling_hash(window)
        )
        spans = _let(
            _let(window_hashes, _chunk_boundaries),
            lambda bounds: _spans_between(bounds, max_lines),
        )
        return _chunks_at(lines, spans)

    return _let(split(text, "\n"), chunk_lines)


def _chunks_at(lines: Column, spans: Column) -> Column:
    """Return an array with one ``(span, lines)`` struct per span."""

    def build_chunk(span: Column) -> Column:
        return struct(
            span.alias("span"), _lines_at(lines, _line_numbers(span)).alias("lines")
        )

    return transform(spans, build_chunk)


def _line_numbers(span: Column) -> Column:
    return sequence(
        shiftright(span, 32).cast("int"), span.bitwiseAND(2**32 - 1).cast("int")
    )


def _lines_at(lines: Column, line_numbers: Column) -> Column:
    # Spark's slice copies the whole array, which would take quadratic time on a long text.
    return transform(line_numbers, lambda line_number: get(lines, line_number))


def _line_count(text: str) -> Column:
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return coalesce(n_newlines + 1, lit(0)).cast("long")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return get(transform(array_compact(array(value)), body), 0)


def _rolling_hash(window: int) -> Callable[[Column], Column]:
    """Return a function that computes a cyclic polynomial hash over each line's trailing window."""

    def hash_windows(line_hashes: Column) -> Column:
        def hash_window(acc: Column, index: Column) -> Column:
            for lag in range(1, window):
                lagged_hash = coalesce(get(line_hashes, index - lag), lit(0))
                rotated = shiftleft(lagged_hash, lag).bitwiseOR(
                    shiftrightunsigned(lagged_hash, 64 - lag)
                )
                acc = acc.bitwiseXOR(rotated)
            return acc

        return transform(line_hashes, hash_window)

    return hash_windows


def _chunk_boundaries(window_hashes: Column) -> Column:
    """Return each chunk's start line, then the line count. No split creates a one-line chunk."""

    def boundary_after(value: Column, index: Column) -> Column:
        is_local_min = (value < get(window_hashes, index - 1)) & (
            value <= get(window_hashes, index + 1)
        )
        return when(is_local_min & (index + 2 < size(window_hashes)), index + 1)

    boundaries = array_compact(transform(window_hashes, boundary_after))
    return concat(array(lit(0)), boundaries, array(size(window_hashes)))


def _spans_between(bounds: Column, max_lines: int) -> Column:
    def pack_span(start: Column, end: Column) -> Column:
        return shiftleft(start.cast("long"), 32) + least(end, start + max_lines) - 1

    def split_interval(end: Column, index: Column) -> Column:
        starts = sequence(get(bounds, index), end - 1, lit(max_lines))
        return transform(starts, lambda start: pack_span(start, end))

    return flatten(transform(F.slice(bounds, 2, size(bounds)), split_interval))
