"""Queries that run each operator with standard settings on a directory's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, size

from adtally.llm import recipe
from adtally.llm.corpus import ScratchSpace, assign_fold, read_documents, read_labels
from adtally.llm.exact_dedup import find_exact_duplicates
from adtally.llm.jaccard import find_similarity_components
from adtally.llm.language import LanguageModel, identify_language
from adtally.llm.line_dedup import remove_repeated_chunks
from adtally.llm.mixing import sample_mixture
from adtally.llm.piece_coding import encode
from adtally.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from adtally.llm.substring_dedup import remove_repeated_substrings
from adtally.llm.token_counts import count_tokens, token_count
from adtally.llm.toxicity import fit_toxicity, score_toxicity


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    """Return whether a document is in the held-out fold. False if its id is null."""
    return assign_fold(n_folds).eqNullSafe(held_out_fold).alias("held_out")


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    docs = read_documents(spark, data_dir)
    encoded = encode(docs, recipe.tokenizer_path(tokenizer_dir), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and return removal statistics per document."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir), length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 4,096-token context."""
    counts = count_tokens(
        read_documents(spark, data_dir), recipe.tokenizer_path(tokenizer_dir)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    predictions = identify_language(docs, LanguageModel.fit(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    labels = read_labels(spark, data_dir, "toxic")
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = read_documents(spark, data_dir)
    rules = fit_quality_rules(docs, read_labels(spark, data_dir, "quality"))
    results = apply_quality_rules(docs, rules)
    return results.select("doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rule")


def source_mixture(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample the standard training mixture, returning one row per sampled document and epoch."""
    n_tokens = token_count("text", recipe.tokenizer_path(tokenizer_dir)).alias(
        "n_tokens"
    )
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id", "lang", "source", n_tokens
    )
    doc_sizes = ScratchSpace(spark, "sizes").materialize(doc_sizes)
    sampled = sample_mixture(
        doc_sizes,
        recipe.training_mixture(),
        "n_tokens",
        identity=("doc_id", "n_tokens"),
    )
    return sampled.select(
        "doc_id", recipe.domain().alias("domain"), "lang", "source", "epoch", "n_tokens"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with Jaccard >= 0.75 on 5-word shingles."""
    return find_similarity_components(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is retained.

    The lower half of the id range is stored as a snapshot, and the rest is an incremental batch.
    """
    docs = read_documents(spark, data_dir)
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    in_snapshot = coalesce(
        col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2, lit(True)
    )
    return find_exact_duplicates([docs.where(in_snapshot), docs.where(~in_snapshot)])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks across the corpus, keeping the first occurrence of each."""
    deduped = remove_repeated_chunks(read_documents(spark, data_dir))
    return deduped.select("doc_id", "text", "n_lines", "n_lines_removed")
