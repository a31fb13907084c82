"""Incremental exact deduplication of a corpus that arrives in batches.

Each batch is stored as an immutable snapshot: its distinct texts bucketed by digest, plus binary
fuse filters over those digests. Later batches are prefiltered against these filters. Only the few
digests that pass are joined to the buckets for a byte-for-byte comparison, so a snapshot's texts
are never reshuffled.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from adtally.llm.corpus import (
    ScratchSpace,
    eager_shuffle_cleanup,
    text_or_empty,
    deduplicate_within_partitions,
)
from adtally.llm.fuse import FuseFilter
from adtally.llm.skew import skew_join
from adtally.operators.stacking import union_by_name
from adtally.storage.folders import Folder

DIGESTS_PER_FILTER = 2**18

_LAYOUT_FILE = "_layout.json"
_TEXTS_SCHEMA = "digest long, sha256 binary, text string"
_MEMBERS_SCHEMA = "doc_id long, sha256 binary, row long"
_FILTERS_SCHEMA = "shard long, seed long, segment long, cells binary"


def text_digest(text: Column) -> Column:
    """Return the 64-bit hash used to prefilter and bucket a text. Collisions are possible."""
    return xxhash64(text)


class Snapshot:
    """An immutable batch of documents persisted in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        """Open a fully written snapshot."""
        layout = Folder(spark, path).read_note(_LAYOUT_FILE)
        if layout is None:
            raise FileNotFoundError(f"{path} holds no complete snapshot")
        self._spark, self._path = spark, path
        self._buckets = layout["buckets"]
        self._shards = layout["shards"]

    @classmethod
    def write(cls, docs: DataFrame, path: str, buckets: int | None = None) -> Self:
        """Write a batch to a new directory, with one bucket per shuffle partition by default."""
        spark = docs.sparkSession
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = docs.select(
            col("doc_id").cast("long"),
            text_digest(text_or_empty()).alias("digest"),
            unhex(sha2(text_or_empty(), 256)).alias("sha256"),
            text_or_empty().alias("text"),
        )
        members = rows.select(
            "doc_id", "sha256", monotonically_increasing_id().alias("row")
        )
        members.write.parquet(f"{path}/members")

        texts = deduplicate_within_partitions(
            rows.drop("doc_id"), "sha256"
        ).repartition(buckets, "digest")
        writer = texts.dropDuplicates(["digest", "sha256"]).write.bucketBy(
            buckets, "digest"
        )
        with _temporary_table(spark) as table_name, eager_shuffle_cleanup(spark):
            options = {"path": f"{path}/texts", "compression": "zstd"}
            writer.sortBy("digest").saveAsTable(table_name, "parquet", **options)

        digests = (
            spark.read.schema(_TEXTS_SCHEMA).parquet(f"{path}/texts").select("digest")
        )
        shards = max(buckets, math.ceil(digests.count() / DIGESTS_PER_FILTER))
        filters = _group_by_shard(digests, shards).applyInArrow(
            _build_filter, _FILTERS_SCHEMA
        )
        filters.write.parquet(f"{path}/filters")
        Folder(spark, path).write_note(
            _LAYOUT_FILE, {"buckets": buckets, "shards": shards}
        )
        return cls(spark, path)

    def members(self) -> DataFrame:
        """Return the ``doc_id``, text ``sha256`` and unique ``row`` number of every input row."""
        return self._spark.read.schema(_MEMBERS_SCHEMA).parquet(f"{self._path}/members")

    def texts(self) -> DataFrame:
        """Return the distinct texts with their ``digest`` and ``sha256``.

        The table is bucketed by ``digest``, so joining on that key does not shuffle it.
        """
        with _temporary_table(self._spark) as table_name:
            location = f"{self._path}/texts".replace("'", r"\'")
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_TEXTS_SCHEMA}) USING parquet CLUSTERED BY (digest)"
                f" SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the ``digest`` values that may be in this snapshot.

        There are no false negatives, and the false positive rate is 1/256.
        """
        filters = self._spark.read.schema(_FILTERS_SCHEMA).parquet(
            f"{self._path}/filters"
        )
        cogrouped = _group_by_shard(digests, self._shards).cogroup(
            filters.groupBy("shard")
        )
        return cogrouped.applyInArrow(_probe_filter, "digest long")

    def shared_with(self, earlier: Self) -> DataFrame:
        """Return the ``sha256`` of each text that has a byte-identical match in ``earlier``."""
        candidate_digests = earlier.screen(self.texts().select("digest"))
        candidates = self.texts().join(candidate_digests, "digest", "left_semi")
        earlier_texts = earlier.texts().select("digest", col("text").alias("stored"))
        # An equality predicate would add the text to the join key and shuffle both sides.
        texts_match = col("text").between(col("stored"), col("stored"))
        return (
            candidates.join(earlier_texts, "digest").where(texts_match).select("sha256")
        )


def find_exact_duplicates(batches: Sequence[DataFrame]) -> DataFrame:
    """Run :func:`find_duplicate_groups` on batches, using session-scoped temporary snapshots."""
    scratch_dir = ScratchSpace(batches[0].sparkSession, "snapshots").path
    return find_duplicate_groups(
        [
            Snapshot.write(batch, f"{scratch_dir}/{batch_idx}")
            for batch_idx, batch in enumerate(batches)
        ]
    )


def find_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared byte for byte, with null treated as empty. Each group keeps exactly one row,
    even if entire rows are duplicated: one with the largest id, where null ids sort lowest.
    """
    scratch = ScratchSpace(snapshots[0].members().sparkSession, "duplicates")
    member_dfs = []
    for batch_idx, snapshot in enumerate(snapshots):
        members = snapshot.members().withColumn("batch", lit(batch_idx))
        if batch_idx:
            matches = union_by_name(
                snapshot.shared_with(earlier).withColumn("origin", lit(earlier_idx))
                for earlier_idx, earlier in enumerate(snapshots[:batch_idx])
            )
            origins = scratch.materialize(
                matches.groupBy("sha256").agg(F.min("origin").alias("origin"))
            )
            members = skew_join(members, origins, ["sha256"], "left", spread_by=["row"])
        else:
            members = members.withColumn("origin", lit(0))
        member_dfs.append(members)

    # The group key is the text's hash plus the first snapshot that contains the text.
    rows = scratch.materialize(
        union_by_name(member_dfs).withColumn("origin", coalesce("origin", "batch"))
    )
    sort_key = struct("doc_id", "batch", "row")
    groups = rows.groupBy("sha256", "origin").agg(
        F.max(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    joined = skew_join(
        rows, scratch.materialize(groups), ["sha256", "origin"], spread_by=["row"]
    )
    return joined.select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (sort_key == col("keeper")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for tables registered in its catalog.
    """
    table_name = f"adtally_snapshot_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _group_by_shard(digests: DataFrame, shards: int):
    return digests.select("digest", pmod("digest", lit(shards)).alias("shard")).groupBy(
        "shard"
    )


def _build_filter(rows: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(rows["digest"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": rows["shard"][0].as_py(), **fuse_filter._asdict()}]
    )


def _probe_filter(rows: pa.Table, filters: pa.Table) -> pa.Table:
    digests = rows.select(["digest"])
    if not len(filters):
        return digests[:0]
    (filter_fields,) = filters.drop_columns("shard").to_pylist()
    return digests.filter(
        FuseFilter(**filter_fields).may_hold(digests["digest"].to_numpy())
    )
