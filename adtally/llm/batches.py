"""Run vectorized code in Spark tasks on batches bounded by byte size rather than row count."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from adtally.llm.arrays import slice_by_size, run_offsets, segment_sums

SLICE_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each has at most ``limit`` bytes in ``column``, or a single row."""
    for batch in batches:
        for row_slice in slice_by_size(value_lengths(batch[column]), limit):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Batches, key: str, column: str, limit: int = SLICE_BYTES
) -> Batches:
    """Like :func:`rebatch_by_size` for rows sorted by an integer key, but never splits a group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        offsets = run_offsets(combined[key].to_numpy())
        group_slices = slice_by_size(
            segment_sums(value_lengths(combined[column]), offsets), limit
        )
        chunks = [
            combined[offsets[groups.start] : offsets[groups.stop]]
            for groups in group_slices
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of about ``limit`` bytes or elements."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for row_slice in slice_by_size(value_lengths(values), limit):
                yield func(values[row_slice])
                # Python workers are reused and would otherwise retain their peak memory allocation.
                pa.default_memory_pool().release_unused()

    # Mark as nondeterministic, or the optimizer inlines the UDF into filters and runs it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create a text UDF with :func:`make_batch_udf`, replacing invalid UTF-8 input with U+FFFD."""
    batch_udf = make_batch_udf(func, return_type, limit)
    return lambda text: batch_udf(make_valid_utf8(text))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
