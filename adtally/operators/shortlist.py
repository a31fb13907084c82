"""Hash prefilters that isolate the few rows needing a join or ranking, to avoid a full shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    collect_set,
    lit,
    pmod,
    size,
    xxhash64,
)

from adtally.operators.joins import fits_broadcast
from adtally.operators.stacking import create_empty_df, union_by_name
from adtally.storage.folders import reading_in_small_splits
from adtally.storage.scratch import Scratch

# Maximum number of keys to broadcast. Packed into arrays, they take about 10 bytes each.
MOST_KEYS = 2**24
_NUM_BUCKETS = 2**18
# Duplicate detection shuffles only these bits, since hashes don't compress. With a billion keys,
# the false positive rate is about 0.1%.
SEARCHED_BITS = 2**40 - 1
_ALL_BITS = -1


@dataclass(frozen=True)
class KeyHashFilter:
    """Approximate membership filter on ``key`` (nulls included), using hashes masked by ``bits``.

    There are no false negatives, but hash collisions cause false positives, and every row matches
    if ``hashes`` is None. Callers must still apply an exact comparison to the matching rows.
    """

    key: Sequence[str]
    hashes: DataFrame | None = None
    bits: int = _ALL_BITS

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], scratch: Scratch | None = None
    ) -> Self:
        """Build a filter from the keys of a materialized DataFrame."""
        return cls.of_hashes(df.select(xxhash64(*key)), key, scratch)

    @classmethod
    def repeated(
        cls, df: DataFrame, key: Sequence[str], scratch: Scratch, *other_dfs: DataFrame
    ) -> Self:
        """Build a filter for the duplicate keys in the union of ``df`` and ``other_dfs``.

        If ``df`` is small enough to broadcast, detection is skipped and every row matches.
        """
        if fits_broadcast(df):
            return cls(key)
        key_hash = _hash_key(key, SEARCHED_BITS).alias("hash")
        hashes = union_by_name(
            input_df.select(key_hash) for input_df in (df, *other_dfs)
        )
        duplicates = hashes.groupBy("hash").count().where("count > 1")
        with reading_in_small_splits(df.sparkSession):
            return replace(
                cls.of_hashes(duplicates.select("hash"), key, scratch),
                bits=SEARCHED_BITS,
            )

    @classmethod
    def of_hashes(
        cls, hashes: DataFrame, key: Sequence[str], scratch: Scratch | None
    ) -> Self:
        """Build a filter from a single ``xxhash64`` column, materialized in ``scratch`` if set."""
        bucket = pmod("hash", lit(_NUM_BUCKETS)).alias("_slot")
        buckets = (
            hashes.toDF("hash")
            .groupBy(bucket)
            .agg(collect_set("hash").alias("_hashes"))
        )
        if scratch:
            buckets = scratch.materialize(buckets)
        num_hashes = buckets.agg(F.sum(size("_hashes"))).first()[0] or 0
        return cls(key, buckets if num_hashes <= MOST_KEYS else None)

    def listed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df if self.hashes is None else self._filter(df, "left_semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        if self.hashes is None:
            return create_empty_df(df.sparkSession, df.schema)
        return self._filter(df, "left_anti")

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        key_hash = _hash_key(self.key, self.bits)
        in_bucket = pmod(key_hash, lit(_NUM_BUCKETS)) == self.hashes["_slot"]
        condition = in_bucket & array_contains(self.hashes["_hashes"], key_hash)
        return df.join(broadcast(self.hashes), condition, how)


def _hash_key(key: Sequence[str], bits: int) -> Column:
    return xxhash64(*key).bitwiseAND(bits)
