"""A five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the session, the previous stage's output, and the input directory. All but the
last preserve their input columns. Each handles nulls and duplicate rows as its underlying operator
does, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from adtally.llm import recipe
from adtally.llm.corpus import ScratchSpace, apply_preserving_columns, read_documents
from adtally.llm.jaccard import drop_near_duplicates
from adtally.llm.language import LanguageModel, identify_language
from adtally.llm.line_dedup import remove_repeated_chunks
from adtally.llm.mixing import sample_mixture
from adtally.llm.piece_coding import encode
from adtally.llm.token_counts import token_count


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text or no clear language, and fill in missing ``lang`` values."""
    model = LanguageModel.fit(docs)

    def filter_and_fill_language(df: DataFrame) -> DataFrame:
        accepted_df = identify_language(df, model).where("NOT rejected")
        return accepted_df.withColumn("lang", coalesce("lang", "lang_pred"))

    return apply_preserving_columns(docs, filter_and_fill_language)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each chunk of lines, and drop documents that lose every line."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeated_chunks(df).where(
            "n_lines_removed < n_lines OR n_lines = 0"
        )
        return deduped_df.withColumn("n_chars", length("text").cast("long"))

    return apply_preserving_columns(docs, deduplicate_lines)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.75 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard training mixture. Documents from scarce sources may be sampled twice."""
    n_tokens = token_count("text", recipe.tokenizer_path())
    return apply_preserving_columns(
        docs, lambda df: sample_mixture(df, recipe.training_mixture(), n_tokens)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and flag whether they decode back to the original."""
    return encode(docs, recipe.tokenizer_path(), verify=True).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    scratch = ScratchSpace(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
