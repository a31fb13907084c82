"""End-to-end tests for the named queries and the corpus pipeline on Parquet inputs."""

from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

import corpus_pipeline
from adtally import sql_definitions
from adtally.llm import queries, recipe
from adtally.llm.corpus import read_documents, read_labels
from adtally.llm.pieces import PieceModel
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def write_folder(folder: Path, docs, labels) -> str:
    pq.write_table(docs.toArrow(), folder / "documents.parquet")
    pq.write_table(labels.toArrow(), folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def no_labels(spark):
    return make_df(spark, "doc_id long, quality int, toxic int", [])


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory, no_labels) -> str:
    docs = documents(
        spark, [(*row, "en" if row[0] else None) for row in make_edge_case_rows()]
    )
    docs = with_conflicting_columns(docs, "score", "epoch", "_extras")
    return write_folder(tmp_path_factory.mktemp("odd"), docs, no_labels)


@pytest.fixture(scope="module")
def corpus_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.jaccard_components]
)
def test_query_matches_sql_definition(spark, request, query, folder):
    folder = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = conn.sql(
            sql_definitions.build_sql_query(query.__name__)
        ).to_arrow_table()
    actual = query(spark, folder).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_suffix_array_dedup_matches_brute_force(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted_rows(read_documents(spark, sample_dir), "doc_id", "text")
    )
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, sample_dir)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, brute_force.remove_duplicate_substrings(texts, 200)
        )
    ]


def test_language_id_predicts_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path, no_labels
):
    docs = read_documents(spark, corpus_dir)
    mislabelled_df = docs.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    )
    predictions_df = queries.language_id(
        spark, write_folder(tmp_path, mislabelled_df, no_labels)
    )
    rows = predictions_df.join(docs, "doc_id").collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    outcomes = Counter(
        row.lang == row.lang_pred and not row.rejected for row in held_out_rows
    )
    assert outcomes[True] > 0.97 * outcomes.total()


def test_toxicity_classifier_meets_held_out_recall_and_false_positive_targets(
    spark, corpus_dir
):
    scores_df = queries.toxicity_scores(spark, corpus_dir).where("held_out")
    labelled_df = scores_df.join(read_labels(spark, corpus_dir, "toxic"), "doc_id")
    confusion = Counter(collect_sorted_rows(labelled_df, "label", "predicted"))
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_quality_verdicts_agree_with_labels(spark, corpus_dir):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir).where("NOT base_failed")
    labelled_df = verdicts_df.join(read_labels(spark, corpus_dir, "quality"), "doc_id")
    confusion = Counter(collect_sorted_rows(labelled_df, "label", "kept"))
    assert confusion[0, False] >= 9 * confusion[0, True] and confusion[1, False] <= 3


def test_default_mixture_matches_domain_weights(spark, test_data):
    folder = str(test_data / "sf0.1")
    total_tokens = queries.token_counts(spark, folder).agg(F.sum("n_tokens")).first()[0]
    budget = recipe.training_mixture().share * total_tokens
    shares_df = (
        queries.source_mixture(spark, folder)
        .groupBy("domain")
        .agg(F.sum("n_tokens") / budget)
    )
    for domain, share in shares_df.collect():
        assert share == pytest.approx(recipe.DOMAIN_WEIGHTS[domain], rel=0.03)


@pytest.mark.parametrize(
    "query",
    [
        queries.sentencepiece_round_trip,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.exact_duplicates,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, no_docs, no_labels, query):
    assert query(spark, write_folder(tmp_path, no_docs, no_labels)).collect() == []


def test_tokenizers_and_classifiers_handle_invalid_utf8(spark, tmp_path):
    # The first text is deliberately invalid UTF-8; the second is what it should decode to.
    texts = [
        b"caf\xe9 au lait \xff, half a dash \xe2",
        "caf� au lait �, half a dash �".encode(),
    ]
    docs = make_df(
        spark, "doc_id long, hex string", list(enumerate(map(bytes.hex, texts)))
    )
    docs = docs.selectExpr("doc_id", "string(unhex(hex)) AS text", "'en' AS lang")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "1 AS quality", "1 AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for query, column in [
        (queries.token_counts, "n_tokens"),
        (queries.language_id, "lang_pred"),
        (queries.toxicity_scores, "score"),
        (queries.quality_verdicts, "word_chars"),
    ]:
        first, second = collect_sorted_rows(query(spark, str(tmp_path)), column)
        assert first == second
    invalid_row, valid_row = sorted(
        queries.sentencepiece_round_trip(spark, str(tmp_path)).collect()
    )
    assert invalid_row.token_ids == valid_row.token_ids
    assert (invalid_row.round_trip, valid_row.round_trip) == (False, True)


def test_each_pipeline_stage_takes_effect(spark, odd_dir, scratch, tokenizer):
    docs = read_documents(spark, odd_dir)
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        texts = [row.text for row in docs.collect()]
        docs = scratch.materialize(stage(spark, docs, odd_dir))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
    assert not ids_by_stage["language_id"].keys() & {0, 1, 2, 3}
    assert ids_by_stage["language_id"] - ids_by_stage["line_dedup"] == {10: 1, None: 1}
    assert ids_by_stage["line_dedup"] - ids_by_stage["near_dedup"] == {5: 1, 9: 1}
    # The long text alone exceeds the budget, but including it is closer to target than omitting it.
    assert Counter([8]) <= ids_by_stage["mix_sources"] < ids_by_stage["near_dedup"]
    rows = docs.collect()
    expected_token_ids = PieceModel.load(tokenizer).library.encode(texts)
    assert sorted(row.token_ids for row in rows) == sorted(expected_token_ids)
    assert_conflicting_columns_preserved(rows)
    assert {row.lang for row in rows} == {"en"}
    assert {row[name] for row in rows for name in ("score", "epoch", "_extras")} == {
        "mine"
    }
