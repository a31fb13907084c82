"""Build the word shingle set of each distinct text, ordered by ascending document frequency.

Texts are hash-partitioned into blocks and shingles into buckets. Each block sends one packed row
of counts per bucket and gets back frequencies only for shingles that occur in multiple texts. This
avoids a row per shingle, and even a shingle present in every text costs only one entry per block.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from adtally.llm.arrays import (
    PackedBytes,
    changes,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    sort_segments,
    sort_with_indices,
)
from adtally.llm.batches import rebatch_by_size
from adtally.llm.corpus import deduplicate_within_partitions
from adtally.llm.hashing import SortedHashIndex, mix64
from adtally.llm.words import ascii_lower, shingle_hashes

BLOCK_BYTES = 2**22

# A token packs a shingle's frequency level (log document frequency) above this many hash bits.
_HASH_BITS = 56
_FREQUENCY_LEVELS_PER_DOUBLING = 3
_MAX_FREQUENCY_LEVEL = 127
_RANKS = 2**10

_SETS_SCHEMA = "digest binary, size long, rank long, tokens binary, prefix array<long>"


def ordered_sets(
    texts: DataFrame, total_bytes: int, width: int, percent: int
) -> DataFrame:
    """Return one row per ``digest`` in ``texts``, with the ``size`` of its text's shingle set.

    ``prefix`` holds the prefix-filter tokens, at least one of which any similar set must contain,
    excluding those unique to this set. If the prefix is non-empty, ``tokens`` holds all shared
    tokens as sorted 64-bit integers. ``rank`` is below 1024 and is lowest for the sets most likely
    to match many others.
    """
    n_partitions = max(math.ceil(total_bytes / BLOCK_BYTES), 1)
    blocks = (
        deduplicate_within_partitions(texts, "digest")
        .withColumn("block", pmod(xxhash64("digest"), lit(n_partitions)))
        .repartition("block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    counts = blocks.applyInArrow(
        lambda rows: _count_block(rows, width, n_partitions),
        "bucket long, block long, residues binary, counts binary",
    )
    shared_shingles = counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts,
        "bucket long, block long, residues binary, commonness binary",
    )
    cogrouped = blocks.cogroup(shared_shingles.groupBy("block"))
    order_fn = partial(_order_block, width=width, buckets=n_partitions, percent=percent)
    return cogrouped.applyInArrow(
        lambda rows, bucket_results: order_fn(rows, bucket_results), _SETS_SCHEMA
    )


def iter_distinct_shingles(
    rows: pa.Table, width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(batch, hashes, offsets)`` with the distinct shingle hashes of each text."""
    for batch in rebatch_by_size(rows.to_batches(), "text"):
        hashes, offsets = shingle_hashes(
            ascii_lower(PackedBytes.of(batch["text"])), width
        )
        sort_segments(hashes, offsets)
        is_first = np.append(changes(hashes), True)
        is_first[offsets] = True
        yield batch, hashes[is_first[:-1]], sizes_to_offsets(is_first)[offsets]


def to_counter_ids(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map hashes to counter IDs, each made of a bucket ID and a 32-bit residue.

    Collisions only cause a shingle's frequency to be slightly overestimated.
    """
    return ((hashes >> 32) * buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)


def pack_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return (
        PackedBytes(values.view(np.uint8), offsets * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def unpack_blobs(blobs: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = PackedBytes.of(blobs.combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize


def _count_block(rows: pa.Table, width: int, buckets: int) -> pa.Table:
    shingle_batches = iter_distinct_shingles(rows, width)
    counter_ids = np.concatenate(
        [to_counter_ids(hashes, buckets) for _, hashes, _ in shingle_batches]
    )
    counter_ids.sort()
    group_offsets = run_offsets(counter_ids)
    counter_ids = counter_ids[group_offsets[:-1]]
    bucket_offsets = run_offsets(counter_ids >> 32)
    return pa.table(
        {
            "bucket": (counter_ids[bucket_offsets[:-1]] >> 32).view(np.int64),
            "block": pa.repeat(rows["block"][0], len(bucket_offsets) - 1),
            "residues": pack_blobs(counter_ids.astype(np.uint32), bucket_offsets),
            "counts": pack_blobs(
                np.diff(group_offsets).astype(np.uint32), bucket_offsets
            ),
        }
    )


def _sum_bucket_counts(rows: pa.Table) -> pa.Table:
    residues, offsets = unpack_blobs(rows["residues"], np.uint32)
    sorted_residues, order = sort_with_indices(residues.astype(np.int64))
    group_offsets = run_offsets(sorted_residues)
    totals = np.add.reduceat(
        unpack_blobs(rows["counts"], np.uint32)[0][order], group_offsets[:-1]
    )
    group_levels = np.minimum(
        _FREQUENCY_LEVELS_PER_DOUBLING * np.log2(totals), _MAX_FREQUENCY_LEVEL
    )
    frequency_levels = np.empty(len(residues), np.uint8)
    frequency_levels[order] = np.repeat(
        group_levels.astype(np.uint8), np.diff(group_offsets)
    )
    shared = np.flatnonzero(frequency_levels)
    offsets = np.searchsorted(shared, offsets)
    columns = {
        "bucket": rows["bucket"],
        "block": rows["block"],
        "residues": pack_blobs(residues[shared], offsets),
        "commonness": pack_blobs(frequency_levels[shared], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _order_block(
    rows: pa.Table, bucket_results: pa.Table, width: int, buckets: int, percent: int
) -> pa.Table:
    residues, offsets = unpack_blobs(bucket_results["residues"], np.uint32)
    bucket_ids = np.repeat(bucket_results["bucket"].to_numpy(), np.diff(offsets)).view(
        np.uint64
    )
    counter_index = SortedHashIndex(mix64(bucket_ids << 32 | residues))
    frequency_levels = unpack_blobs(bucket_results["commonness"], np.uint8)[0].astype(
        np.uint64
    )

    results = []
    for batch, hashes, offsets in iter_distinct_shingles(rows, width):
        sizes = np.diff(offsets)
        positions = counter_index.find(mix64(to_counter_ids(hashes, buckets)))
        shared = np.flatnonzero(positions >= 0)
        tokens = (
            frequency_levels[positions[shared]] << _HASH_BITS
            | hashes[shared] >> 64 - _HASH_BITS
        )
        tokens = tokens.view(np.int64)
        offsets = np.searchsorted(shared, offsets)
        min_overlap = -(-percent * sizes // 100)
        prefix_sizes = np.where(
            sizes > 0, np.maximum(np.diff(offsets) - min_overlap + 1, 0), 0
        )

        counts = np.diff(offsets) * (prefix_sizes > 0)
        tokens = tokens[concat_ranges(offsets[:-1], counts)]
        offsets = sizes_to_offsets(counts)
        sort_segments(tokens, offsets)
        prefix = pa.ListArray.from_arrays(
            sizes_to_offsets(prefix_sizes).astype(np.int32),
            tokens[concat_ranges(offsets[:-1], prefix_sizes)],
        )
        columns = {
            "digest": batch["digest"],
            "size": sizes,
            "rank": _ranks(prefix, sizes - min_overlap + 1),
            "tokens": pack_blobs(tokens, offsets),
            "prefix": prefix,
        }
        results.append(pa.record_batch(columns))
    return pa.Table.from_batches(results)


def _ranks(prefix: pa.ListArray, full_prefix_sizes: np.ndarray) -> np.ndarray:
    """Rank sets by the mean frequency level of their prefix; a higher mean gives a lower rank."""
    level_sums = np.diff(
        sizes_to_offsets(prefix.values.to_numpy() >> _HASH_BITS)[
            prefix.offsets.to_numpy()
        ]
    )
    return (
        _RANKS
        - 1
        - level_sums * (_RANKS - 1) // (_MAX_FREQUENCY_LEVEL * full_prefix_sizes)
    )
