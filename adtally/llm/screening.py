"""Exact pre-filter that identifies texts with no near-duplicates, without shuffling any text.

A text cannot reach the similarity threshold if too many of its shingles occur in no other row.
Most texts have far more unique shingles than that, so counting one hash range is enough to prove
it. Shingles outside the range are assumed to be shared, and any text that cannot be ruled out
proceeds to the similarity join.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, xxhash64

from adtally.llm import shingle_sets
from adtally.llm.arrays import (
    slice_by_size,
    sizes_to_offsets,
    segment_ids,
    run_offsets,
    sort_with_indices,
)
from adtally.llm.batches import Batches, value_lengths
from adtally.llm.shingle_sets import (
    pack_blobs,
    to_counter_ids,
    iter_distinct_shingles,
    unpack_blobs,
)
from adtally.operators.stacking import union_by_name
from adtally.storage.scratch import Scratch

# Extra percentage of shingles to sample, on top of the share that must be proven unique.
_MARGIN_PERCENT = 15
_BLOCKS_PER_BUCKET = 4
# A text's index within its block must fit in 16 bits.
_TEXTS_PER_BLOCK = 2**16

_BUCKET_RESULTS_SCHEMA = "block long, roster binary, places binary"


def screen_texts(
    docs: DataFrame, width: int, percent: int, scratch: Scratch
) -> DataFrame:
    """Return one row per text ``hash`` (``xxhash64``), flagging texts with no near-duplicates.

    ``alone`` is true only where that is proven. Exactly one row then has the hash, ``doc_id``
    identifies it, and ``size`` is the size of its shingle set.
    """
    texts = docs.select("doc_id", xxhash64("text").alias("hash"), "text")
    doc_metadata = texts.select("doc_id", "hash", octet_length("text").alias("bytes"))
    doc_metadata = scratch.materialize(doc_metadata)
    total_bytes = doc_metadata.agg(F.sum("bytes")).first()[0] or 0
    block_bytes = shingle_sets.BLOCK_BYTES
    buckets = max(math.ceil(total_bytes / (_BLOCKS_PER_BUCKET * block_bytes)), 1)
    partition_fn = partial(
        _partition_shingles,
        width=width,
        percent=percent,
        block_bytes=block_bytes,
        buckets=buckets,
    )
    isolated_texts = (
        texts.drop("doc_id")
        .mapInArrow(
            partition_fn, f"{_BUCKET_RESULTS_SCHEMA}, bucket long, residues binary"
        )
        .groupBy("bucket")
        .applyInArrow(_filter_unique_shingles, _BUCKET_RESULTS_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            lambda bucket_results: _find_isolated_texts(bucket_results, percent),
            "hash long, size long",
        )
    )
    results = (
        union_by_name(
            [
                doc_metadata.select("hash", "doc_id", lit(1).alias("rows")),
                isolated_texts,
            ]
        )
        .groupBy("hash")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
            ((count("rows") == 1) & (count("size") == 1)).alias("alone"),
        )
    )
    return scratch.materialize(results)


def _partition_shingles(
    batches: Batches, width: int, percent: int, block_bytes: int, buckets: int
) -> Batches:
    """Split incoming texts into blocks and partition each block's sampled shingles by bucket."""
    min_text_bytes = math.ceil(block_bytes / _TEXTS_PER_BLOCK)
    for batch in batches:
        for block in slice_by_size(
            np.maximum(value_lengths(batch["text"]), min_text_bytes), block_bytes
        ):
            yield _partition_block_shingles(batch[block], width, percent, buckets)


def _partition_block_shingles(
    rows: pa.RecordBatch, width: int, percent: int, buckets: int
) -> pa.RecordBatch:
    """Pack a block's sampled shingles and their text indices into one row per bucket.

    One of the rows also carries the text hashes and shingle set sizes in ``roster``.
    """
    shingle_batches = list(iter_distinct_shingles(pa.Table.from_batches([rows]), width))
    hashes = np.concatenate([hashes for _, hashes, _ in shingle_batches])
    sizes = np.concatenate([np.diff(offsets) for _, _, offsets in shingle_batches])
    sampled = np.flatnonzero(
        (hashes & 0xFFFF) < 2**16 * (100 - percent + _MARGIN_PERCENT) // 100
    )
    counter_ids = to_counter_ids(hashes[sampled], buckets)
    bucket_ids, order = sort_with_indices((counter_ids >> 32).view(np.int64))
    bucket_offsets = run_offsets(bucket_ids)

    metadata = np.concatenate([rows["hash"].to_numpy(), sizes]).tobytes()
    block_id = xxhash.xxh3_64_intdigest(metadata) >> 1
    n_rows = len(bucket_offsets) - 1
    metadata_by_row = [
        metadata if i == block_id % n_rows else None for i in range(n_rows)
    ]
    return pa.record_batch(
        {
            "block": np.full(n_rows, block_id, np.int64),
            "roster": pa.array(metadata_by_row, pa.binary()),
            "places": pack_blobs(
                segment_ids(sizes)[sampled[order]].astype(np.uint16), bucket_offsets
            ),
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "residues": pack_blobs(
                counter_ids[order].astype(np.uint32), bucket_offsets
            ),
        }
    )


def _filter_unique_shingles(rows: pa.Table) -> pa.Table:
    """Filter each row's text indices (``places``) to those of shingles that occur exactly once."""
    residues, offsets = unpack_blobs(rows["residues"], np.uint32)
    sorted_residues, order = sort_with_indices(residues.astype(np.int64))
    group_offsets = run_offsets(sorted_residues)
    is_unique = np.zeros(len(residues), bool)
    is_unique[order[group_offsets[:-1][np.diff(group_offsets) == 1]]] = True
    text_indices = pack_blobs(
        unpack_blobs(rows["places"], np.uint16)[0][is_unique],
        sizes_to_offsets(is_unique)[offsets],
    )
    return pa.table(
        {"block": rows["block"], "roster": rows["roster"], "places": text_indices}
    )


def _find_isolated_texts(bucket_results: pa.Table, percent: int) -> pa.Table:
    """Return the texts in a block with too many unique shingles to reach the threshold."""
    hashes, sizes = np.split(
        unpack_blobs(bucket_results["roster"].drop_null()[:1], np.int64)[0], 2
    )
    text_indices = unpack_blobs(bucket_results["places"], np.uint16)[0]
    unique_counts = np.bincount(text_indices, minlength=len(sizes))[: len(sizes)]
    is_isolated = 100 * (sizes - unique_counts) < percent * sizes
    return pa.table({"hash": hashes[is_isolated], "size": sizes[is_isolated]})
