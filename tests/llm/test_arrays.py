"""Test the array helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from adtally.llm.arrays import PackedBytes, slice_by_size, sort_with_indices
from adtally.llm.batches import rebatch_by_group
from adtally.llm.hashing import HASH_BASE, SortedHashIndex, rolling_hashes, hash_spans
from adtally.llm.words import shingle_hashes
from tests.llm import brute_force
from tests.llm.examples import slow_test_settings

HASHES = st.lists(st.integers(0, 2**64 - 1))


@slow_test_settings
@given(st.lists(st.none() | st.binary()), st.integers(0, 3))
def test_packed_bytes_round_trips_sliced_array(strings, offset):
    packed = PackedBytes.of(pa.array(strings, pa.binary())[offset:])
    assert packed.to_arrow().to_pylist() == [
        string or b"" for string in strings[offset:]
    ]


@slow_test_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**63 - 1)))
def test_sort_is_stable_for_small_and_large_keys(keys):
    sorted_keys, indices = sort_with_indices(np.array(keys, np.int64))
    assert list(zip(sorted_keys, indices)) == sorted(
        (key, i) for i, key in enumerate(keys)
    )


@slow_test_settings
@given(HASHES, HASHES)
def test_sorted_hash_index_finds_only_indexed_keys(keys, probe_keys):
    keys = list(set(keys))
    indices = SortedHashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@slow_test_settings
@given(HASHES, st.integers(1, 13))
def test_rolling_hash_matches_polynomial_hash_of_window(values, width):
    windows = [values[i : i + width] for i in range(len(values) - width + 1)]
    expected = [
        sum(v * HASH_BASE**k for k, v in enumerate(window[::-1])) % 2**64
        for window in windows
    ]
    assert rolling_hashes(np.array(values, np.uint64), width).tolist() == expected


def test_span_hashes_depend_on_length_and_every_byte():
    strings = [bytes(size) for size in range(50)]
    strings += [bytes(i) + b"x" + bytes(size) for i in range(50) for size in range(50)]
    data, offsets = PackedBytes.of(pa.array(strings * 2))
    hashes = hash_spans(data, offsets[:-1], np.diff(offsets)).reshape(2, -1)
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(strings)


@slow_test_settings
@given(st.lists(st.text("ab \n\x0b\xa0", max_size=24)), st.integers(1, 5))
def test_distinct_hash_counts_match_distinct_shingle_counts(texts, width):
    hashes, offsets = shingle_hashes(
        PackedBytes.of(pa.array(texts, pa.string())), width
    )
    expected = [brute_force.shingles(text, width) for text in texts]
    assert [len(set(hashes[a:b])) for a, b in zip(offsets, offsets[1:])] == list(
        map(len, expected)
    )
    assert len(set(hashes)) == len(set().union(*expected))


def test_slice_by_size_respects_limit_and_isolates_oversized_items():
    parts = slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(part.start, part.stop) for part in parts] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_rebatching_does_not_split_groups():
    batch = pa.record_batch({"key": [1, 1, 1, 2, 3, 3, 4], "text": ["ab"] * 7})
    slices = rebatch_by_group(
        iter([batch[:2], batch[2:5], batch[5:]]), "key", "text", limit=6
    )
    assert [part["key"].to_pylist() for part in slices] == [[1, 1, 1], [2, 3, 3], [4]]
