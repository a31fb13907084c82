"""Shared Spark helpers for reading, identifying, sampling and materializing documents."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from adtally.llm.batches import Batches
from adtally.session import preferring
from adtally.storage.scratch import Scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased as ``label``, from the ``labels`` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", col(label_col).alias("label"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a composite key of id and text hash, since ids may be null or duplicated."""
    return F.struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("hash")
    )


def assign_fold(num_folds: int) -> Column:
    """Return a document's zero-based fold for holdout splits, or null if its id is null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def literally(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return its rows with only the original columns of ``docs``.

    The transform may read and modify the standard document columns. Extra columns are packed into
    a struct, so they keep their values even if the transform adds columns with the same names.
    """
    extra_cols = [name for name in docs.columns if name not in DOCUMENT_COLUMNS]
    standard_cols = [name for name in docs.columns if name in DOCUMENT_COLUMNS]
    result = transform(
        docs.select(
            *standard_cols, F.struct(*map(literally, extra_cols)).alias("_extras")
        )
    )
    return result.select(
        *[
            col("_extras")[name].alias(name) if name in extra_cols else name
            for name in docs.columns
        ]
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as columns, replacing any of the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def deduplicate_within_partitions(df: DataFrame, digest_col: str) -> DataFrame:
    """Keep one row per digest in each partition, so that its duplicates are never shuffled.

    Unlike a partial aggregation, this keeps only the digests in memory rather than whole rows.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        seen = set()
        for batch in batches:
            index_by_digest = {
                digest: i for i, digest in enumerate(batch[digest_col].to_pylist())
            }
            if unseen_indices := [
                i for digest, i in index_by_digest.items() if digest not in seen
            ]:
                yield batch.take(unseen_indices)
            seen.update(index_by_digest)

    return df.mapInArrow(deduplicate_batches, df.schema)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``sample_size`` ids from ``labels``.

    Ids are sampled by hash, so the sample is deterministic. Duplicate ids resolve to the maximum
    label and the minimum text. Null ids and null texts are excluded.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    labelled_docs = texts.join(broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(
        make_valid_utf8(F.min("text")).alias("text")
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes a job's shuffle files as soon as the job ends."""
    return preferring(spark, _SHUFFLE_CLEANUP_CONF, "true")


class ScratchSpace(Scratch):
    """Shared scratch space for jobs whose shuffles are as large as the corpus."""

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, deleting its shuffle files after the write."""
        path = f"{self.path}/{uuid4().hex}"
        with eager_shuffle_cleanup(df.sparkSession):
            df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)
