"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

1. Each run of windows is keyed by its anchor. A run whose anchor is unique contains no duplicates,
   which prunes most of the corpus before any text is shuffled.
2. The bytes of the remaining runs are sharded by anchor. Each shard's suffix array and longest
   common prefix (LCP) array identify its groups of identical windows.
3. An anchor with too many runs for one shard is split across several. Each of those emits its
   distinct windows in suffix order, and the sorted lists are merged by binary search.

Hashes are used only for partitioning. Window equality is always decided by comparing bytes.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from adtally.llm.anchors import iter_anchored_runs
from adtally.llm.arrays import (
    PackedBytes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    sort_with_indices,
)
from adtally.llm.batches import (
    Batches,
    rebatch_by_size,
    rebatch_by_group,
    value_lengths,
    make_struct_array,
)
from adtally.llm.corpus import (
    ScratchSpace,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from adtally.llm.hashing import mix64, rolling_hashes
from adtally.llm.skew import skew_join_documents, skew_join
from adtally.llm.suffix_arrays import build_lcp_array, build_suffix_array

SHARD_BYTES = 2**19

_WINDOWS_PER_ROW = 2**12
# A shard's windows take many times more space than its bytes, so merging uses many more buckets.
_MERGE_BUCKETS_PER_SHARD = 64
_KEY_SCHEMA = "struct<id: long, hash: long>"
_SPAN_SCHEMA = f"key {_KEY_SCHEMA}, start int, end int"
_SHARD_RESULTS_SCHEMA = (
    f"meeting long, windows binary, spans array<struct<{_SPAN_SCHEMA}>>"
)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including repeats within a document. Matches never cross document
    boundaries. Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal spans, as UTF-8 offsets
    ``start`` and ``end``) and ``kept_bytes``, which is binary because a span may end inside a
    character. Null text is treated as empty, and duplicate rows count as repeats of each other.
    """
    spans = find_repeated_spans(docs, length, shard_bytes)
    key_col = unique_column_name(docs, "_key")
    spans_col = unique_column_name(docs, "_spans")
    spans_by_doc = spans.groupBy(col("key").alias(key_col)).agg(
        collect_set(struct("start", "end")).alias(spans_col)
    )
    spans_by_doc = ScratchSpace(docs.sparkSession, "repeats").materialize(spans_by_doc)
    stats_schema = (
        "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>"
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, f"{stats_schema}, kept_bytes binary"
    ).asNondeterministic()
    joined = skew_join_documents(
        docs.withColumn(key_col, document_key()), spans_by_doc, key_col, "left"
    )
    return with_struct_fields(joined, remove_spans_udf("text", spans_col)).drop(
        key_col, spans_col
    )


def find_repeated_spans(
    docs: DataFrame, length: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return spans (document ``key``, ``start``, ``end``) that together cover all repeated windows."""
    eligible_docs = docs.where(octet_length("text") >= length)
    texts = eligible_docs.select("doc_id", document_key().alias("key"), "text")
    candidates = _find_candidate_runs(texts, length, shard_bytes)
    segments = (
        skew_join_documents(texts, candidates, "key")
        .mapInArrow(
            partial(_segments, length=length),
            f"key {_KEY_SCHEMA}, start int, anchor long, shards int, bytes binary",
        )
        .withColumn("shard", xxhash64("anchor", pmod(F.hash("key", "start"), "shards")))
    )
    shard_results = (
        segments.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_search_shards, length=length, shard_bytes=shard_bytes),
            _SHARD_RESULTS_SCHEMA,
        )
    )
    return shard_results.groupBy("meeting").applyInArrow(
        _merge_shard_results, _SPAN_SCHEMA
    )


def _find_candidate_runs(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return each document's runs with a repeated anchor, along with that anchor's shard count."""

    def extract_runs(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            for runs in iter_anchored_runs(PackedBytes.of(batch["text"]), length):
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(runs.text),
                        "start": runs.start.astype(np.int32),
                        "windows": runs.windows.astype(np.int32),
                        "anchor": runs.anchor,
                        "recurs": runs.recurs,
                    }
                )

    schema = f"key {_KEY_SCHEMA}, start int, windows int, anchor long, recurs boolean"
    with ScratchSpace(texts.sparkSession, "anchors") as scratch:
        runs = scratch.materialize(texts.mapInArrow(extract_runs, schema))
        anchor_stats = runs.groupBy("anchor").agg(
            ceil(F.sum(col("windows") + length - 1) / shard_bytes)
            .cast("int")
            .alias("shards"),
            ((count("*") > 1) | bool_or("recurs")).alias("again"),
        )
        repeated_anchors = scratch.materialize(
            anchor_stats.where("again").drop("again")
        )
        candidates = skew_join(
            runs, repeated_anchors, ["anchor"], spread_by=["key", "start"]
        ).groupBy("key")
        runs_agg = collect_set(struct("start", "windows", "anchor", "shards")).alias(
            "runs"
        )
        return ScratchSpace(texts.sparkSession, "suspects").materialize(
            candidates.agg(runs_agg)
        )


def _segments(batches: Batches, length: int) -> Batches:
    """Extract the bytes of each candidate run.

    Each task keeps at most two copies of a duplicate row, which is enough to detect the repeat.
    """
    key_counts = Counter()
    for batch in rebatch_by_size(batches, "text"):
        keep_mask = []
        for key in batch["key"].to_pylist():
            key_counts[key["id"], key["hash"]] += 1
            keep_mask.append(key_counts[key["id"], key["hash"]] <= 2)
        batch = batch.filter(keep_mask)
        texts, runs = PackedBytes.of(batch["text"]), batch["runs"].flatten()
        row_indices = segment_ids(value_lengths(batch["runs"]))
        starts = texts.offsets[row_indices] + runs.field("start").to_numpy()
        excerpts = texts.excerpts(starts, runs.field("windows").to_numpy() + length - 1)
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                **{name: runs.field(name) for name in ("start", "anchor", "shards")},
                "bytes": excerpts.to_arrow().cast(pa.binary()),
            }
        )


def _search_shards(batches: Batches, length: int, shard_bytes: int) -> Batches:
    for rows in rebatch_by_group(batches, "shard", "bytes", shard_bytes):
        shard = _Shard(rows, length)
        yield shard.repeats()
        yield from shard.windows_to_merge()


class _Shard:
    """An index that groups a shard's identical windows. Duplicate segments are indexed once."""

    def __init__(self, rows: pa.RecordBatch, length: int):
        self._rows, self._length = rows, length
        encoded = rows["bytes"].dictionary_encode()
        self._segment_of_row = encoded.indices.to_numpy()
        self._segments = PackedBytes.of(encoded.dictionary)
        data, offsets = self._segments

        suffixes = build_suffix_array(data)
        group_ids = np.cumsum(build_lcp_array(data, suffixes, length) < length)
        self._segment_at = segment_ids(self._segments.sizes)
        is_full_window = suffixes + length <= offsets[1:][self._segment_at[suffixes]]
        self._windows = suffixes[is_full_window]
        self._groups = run_offsets(group_ids[is_full_window])
        copy_counts = np.bincount(self._segment_of_row)[self._segment_at[self._windows]]
        self._occurrences = np.add.reduceat(copy_counts, self._groups[:-1])

    def repeats(self) -> pa.RecordBatch:
        """Return a single result row with the spans that repeat within this shard."""
        is_repeated = np.zeros(len(self._segments.data) + 2, bool)
        is_repeated[self._windows + 1] = np.repeat(
            self._occurrences > 1, np.diff(self._groups)
        )
        continues_run = is_repeated[1:] & is_repeated[:-1]
        continues_run[self._segments.offsets] = False
        first_windows = np.flatnonzero(is_repeated[1:] & ~continues_run)
        last_windows = np.flatnonzero(is_repeated[:-1] & ~continues_run) - 1

        segment_run_offsets = np.searchsorted(first_windows, self._segments.offsets)
        run_counts = np.diff(segment_run_offsets)[self._segment_of_row]
        run_indices = concat_ranges(
            segment_run_offsets[self._segment_of_row], run_counts
        )
        spans = self._spans(
            segment_ids(run_counts),
            first_windows[run_indices],
            last_windows[run_indices],
        )
        bucket_ids = self._rows["shard"].to_numpy()[:1]
        return _build_results_batch(
            bucket_ids, pa.nulls(1, pa.binary()), spans, np.array([0, len(spans)])
        )

    def windows_to_merge(self) -> Batches:
        """Yield sorted lists of distinct windows for anchors that are split across shards.

        Each window is assigned to a merge bucket (the ``meeting`` column) by its hash. Its span is
        included unless this shard has already reported it as repeated.
        """
        row_by_segment = np.empty(len(self._segments.sizes), np.int64)
        row_by_segment[self._segment_of_row] = np.arange(len(self._rows))
        windows = self._windows[self._groups[:-1]]
        row_indices = row_by_segment[self._segment_at[windows]]
        shard_counts = self._rows["shards"].to_numpy()[row_indices]
        cross_shard = np.flatnonzero(shard_counts > 1)
        if not len(cross_shard):
            return
        data = self._segments.data
        hashes = mix64(
            rolling_hashes(data.astype(np.uint64), self._length)[windows[cross_shard]]
        )
        anchors = (
            self._rows["anchor"].to_numpy()[row_indices[cross_shard]].view(np.uint64)
        )
        bucket_counts = _MERGE_BUCKETS_PER_SHARD * shard_counts[cross_shard].astype(
            np.uint64
        )
        bucket_ids = mix64(anchors + hashes % bucket_counts) >> 24
        bucket_ids, order = sort_with_indices(bucket_ids.view(np.int64))
        for start in range(0, len(order), _WINDOWS_PER_ROW):
            chunk = cross_shard[order[start:][:_WINDOWS_PER_ROW]]
            chunk_bucket_ids = bucket_ids[start:]
            bucket_offsets = run_offsets(chunk_bucket_ids[: len(chunk)])
            window_bytes = sliding_window_view(data, self._length)[
                windows[chunk]
            ].ravel()
            spans = self._spans(row_indices[chunk], windows[chunk], windows[chunk])
            yield _build_results_batch(
                chunk_bucket_ids[bucket_offsets[:-1]],
                PackedBytes(window_bytes, bucket_offsets * self._length)
                .to_arrow()
                .cast(pa.binary()),
                pc.if_else(self._occurrences[chunk] == 1, spans, None),
                bucket_offsets,
            )

    def _spans(
        self,
        row_indices: np.ndarray,
        first_windows: np.ndarray,
        last_windows: np.ndarray,
    ) -> pa.StructArray:
        """Convert inclusive window ranges in the shard to byte spans in the given rows' documents."""
        shift = (
            self._rows["start"].to_numpy()
            - self._segments.offsets[self._segment_of_row]
        )
        return make_struct_array(
            key=self._rows["key"].take(row_indices),
            start=(first_windows + shift[row_indices]).astype(np.int32),
            end=(last_windows + shift[row_indices] + self._length).astype(np.int32),
        )


def _build_results_batch(
    bucket_ids: np.ndarray, windows: pa.Array, spans: pa.Array, offsets: np.ndarray
) -> pa.RecordBatch:
    span_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
    return pa.record_batch(
        {"meeting": bucket_ids, "windows": windows, "spans": span_lists}
    )


class _SortedWindows(NamedTuple):
    """Distinct windows in lexicographic order. Spans are null for windows seen more than once."""

    windows: np.ndarray
    spans: pa.StructArray


def _merge_shard_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass through confirmed spans and merge a bucket's sorted lists to find cross-shard repeats.

    Lists of similar length are merged first.
    """
    stack: list[_SortedWindows] = []

    def merge_last_two() -> pa.RecordBatch:
        merged, repeated_spans = _merge_sorted_windows(stack.pop(), stack.pop())
        stack.append(merged)
        return pa.RecordBatch.from_struct_array(repeated_spans)

    for batch in batches:
        for window_bytes, spans in zip(batch["windows"], batch["spans"]):
            if not window_bytes.is_valid:
                yield pa.RecordBatch.from_struct_array(spans.values)
                continue
            windows = np.frombuffer(
                window_bytes.as_py(), f"S{window_bytes.as_buffer().size // len(spans)}"
            )
            stack.append(_SortedWindows(windows, spans.values))
            while len(stack) > 1 and 2 * len(stack[-1].windows) >= len(
                stack[-2].windows
            ):
                yield merge_last_two()
    while len(stack) > 1:
        yield merge_last_two()


def _merge_sorted_windows(
    new: _SortedWindows, old: _SortedWindows
) -> tuple[_SortedWindows, pa.StructArray]:
    """Merge two sorted lists, returning the result and the spans of windows present in both."""
    positions = np.searchsorted(old.windows, new.windows)
    is_match = old.windows.take(positions, mode="clip") == new.windows
    spans = pa.concat_arrays([old.spans, new.spans])
    is_repeated = np.concatenate([np.zeros(len(old.windows), bool), is_match])
    is_repeated[positions[is_match]] = True

    unmatched = np.flatnonzero(~is_match)
    order = np.insert(
        np.arange(len(old.windows)), positions[unmatched], len(old.windows) + unmatched
    )
    windows = np.concatenate([old.windows, new.windows])[order]
    merged = _SortedWindows(
        windows, spans.take(pa.array(order, mask=is_repeated[order]))
    )
    return merged, spans.filter(is_repeated).drop_null()


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    packed = PackedBytes.of(texts)
    span_counts = value_lengths(spans)
    flat_spans = spans.flatten()
    row_indices = segment_ids(span_counts)
    starts = np.sort(flat_spans.field("start").to_numpy() + packed.offsets[row_indices])
    ends = np.sort(flat_spans.field("end").to_numpy() + packed.offsets[row_indices])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    row_indices = row_indices[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    cumulative_removed = sizes_to_offsets(ends - starts)[span_offsets]
    kept_starts = np.append(0, ends)
    kept_ends = np.append(starts, len(packed.data))
    kept_bytes = packed.excerpts(kept_starts, kept_ends - kept_starts).data
    merged_spans = make_struct_array(
        start=starts - packed.offsets[row_indices],
        end=ends - packed.offsets[row_indices],
    )
    return make_struct_array(
        n_bytes=packed.sizes,
        n_removed=np.diff(cumulative_removed),
        removed=pa.ListArray.from_arrays(span_offsets.astype(np.int32), merged_spans),
        kept_bytes=PackedBytes(kept_bytes, packed.offsets - cumulative_removed)
        .to_arrow()
        .cast(pa.binary()),
    )
