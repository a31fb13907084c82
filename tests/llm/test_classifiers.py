"""Test language, toxicity and quality classifiers on held-out documents. Toxic text is synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from adtally.llm.decision_lists import Condition, Rule, learn_rules
from adtally.llm.label_model import LabelModel
from adtally.llm.language import LanguageModel, identify_language
from adtally.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from adtally.llm.toxicity import fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def languages(spark) -> LanguageModel:
    rng = Random(1)
    rows = [
        (n, generate_text(rng, 100, lang), lang)
        for n, lang in enumerate(["en", "fr"] * 60)
    ]
    return LanguageModel.fit(
        documents(spark, [*rows, (1, None, "de"), (2, "12", "es"), (3, "a")])
    )


def test_language_id_uses_full_text_and_rejects_low_margin_predictions(
    spark, languages
):
    rng = Random(2)
    mostly_french = generate_text(rng, 500, "en") + generate_text(rng, 5000, "fr")
    texts = [
        generate_text(rng, 9, "en"),
        generate_text(rng, 30, "fr").upper(),
        mostly_french,
        "Жжж щщ",
        "12 !?",
    ]
    predictions_df = identify_language(documents(spark, enumerate(texts)), languages)
    assert list(languages.dictionaries) == ["en", "fr"]
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (0, "en", False),
        (1, "fr", False),
        (2, "fr", False),
        (3, "en", True),
        (4, "und", True),
    ]


def test_language_model_ignores_duplicate_documents(spark):
    rng = Random(8)
    rows = [(n, generate_text(rng, 30), "en") for n in range(8)]
    rows.append((8, rows[0][1], "fr"))
    model = LanguageModel.fit(documents(spark, rows), excerpts=5)
    assert [sample.count(b"\n") + 1 for sample in model.dictionaries.values()] == [5, 1]
    assert LanguageModel.fit(documents(spark, rows * 300), excerpts=5) == model


def test_language_id_handles_edge_cases_and_empty_input(odd_docs, no_docs, languages):
    rows = identify_language(
        odd_docs.withColumn("score", lit("old")), languages
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert 0 <= row.score <= 1 and (row.lang_pred == "und") == (
            not (row.text or "").strip()
        )
    untrained_df = identify_language(odd_docs, LanguageModel.fit(no_docs))
    assert set(collect_sorted_rows(untrained_df, "lang_pred", "score", "rejected")) == {
        ("und", 0, True)
    }
    assert identify_language(no_docs, languages).collect() == []


def test_label_model_estimates_accuracies_and_discounts_duplicate_labeling_functions():
    rng = np.random.default_rng(3)
    y_true = rng.random(200_000) < 0.2
    rates = np.where(
        np.c_[y_true], [0.9, 0.7, 0.6, 0.8, 0.5], [0.02, 0.05, 0.01, 0.1, 0.2]
    )
    votes = (rng.random(rates.shape) < rates)[:, [0, 1, 2, 3, 4, 4, 4]].astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.02
    )
    assert model.correlations[:, 4, 5] == pytest.approx(1, abs=0.01)
    assert model.correlations[:, 0, 4] == pytest.approx(0, abs=0.05)
    duplicate_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 0, 1, 0, 0, 0, 0]])
    )
    assert duplicate_posterior < 0.05 and independent_posterior > 0.9


def test_toxicity_is_learned_for_language_without_word_list(spark):
    rng = Random(4)

    def make_text(toxic: bool) -> str:
        toxic_words = [
            f"«Zorg{generate_text(rng, 1, 'fr')}»"
            for _ in range(rng.randint(2, 4) * toxic)
        ]
        return " ".join(
            [generate_text(rng, rng.choice([10, 100, 1000]), "fr"), *toxic_words]
        )

    ground_truth = [(n, int(n % 7 == 0)) for n in range(700)]
    docs = documents(spark, [(n, make_text(toxic)) for n, toxic in ground_truth])
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*ground_truth[:100], *ground_truth[:9], (1, None), (None, 1)],
    )
    model = fit_toxicity(docs.where("doc_id < 400"), labels_df, sample_size=300)
    assert (
        collect_sorted_rows(score_toxicity(docs, model), "doc_id", "predicted")
        == ground_truth
    )


def test_toxicity_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    model = fit_toxicity(odd_docs, make_df(spark, LABELS_SCHEMA, []))
    rows = score_toxicity(odd_docs.withColumn("score", lit("old")), model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert_conflicting_columns_preserved(rows)
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert score_toxicity(no_docs, model).collect() == []


def test_sequential_covering_recovers_conjunctions_despite_noise():
    rng = np.random.default_rng(5)

    def generate_examples() -> tuple[dict, np.ndarray]:
        x, y, z, noise = rng.random((4, 6000))
        return {"x": x, "y": y, "z": z, "noise": noise}, (x > 0.8) | (
            (y > 0.7) & (z <= 0.3)
        )

    features, target = generate_examples()
    rules = learn_rules(features, target ^ (rng.random(len(target)) < 0.02))
    features, target = generate_examples()
    assert 2 <= len(rules) <= 5
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == target
    ).mean() > 0.985
    assert learn_rules(features, target & False) == []
    assert learn_rules({"constant": np.zeros(len(target))}, target) == []


def test_counts_and_base_rules_match_reference(spark, odd_docs):
    rng = Random(6)
    parts = [
        "a",
        "b",
        "a b a b a ",
        "é😀",
        "#|",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts, k=n % 60)) for n in range(600)]
    repeated_ngram = "a b c d e a b c d e "
    texts += [
        repeated_ngram + " ".join(map(str, range(n_extra_words)))
        for n_extra_words in (39, 40)
    ]
    docs = odd_docs.unionByName(
        documents(spark, enumerate(texts, 100)), allowMissingColumns=True
    )
    rows = apply_quality_rules(docs.withColumn("kept", lit("old")), []).collect()
    assert len(rows) == len(make_edge_case_rows()) + len(texts)
    assert_conflicting_columns_preserved(
        [row for row in rows if (row.doc_id or 0) < 100]
    )
    for row in rows:
        assert tuple(row[name] for name in REPORTED_COUNTS) == brute_force.text_counts(
            row.text
        )
        failed = row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        assert (row.base_failed, row.kept, row.rule) == (failed, not failed, None)


def test_learned_rules_reject_held_out_low_quality_docs_and_report_reason(spark):
    rng = Random(7)
    transforms = [str.upper, lambda text: text.replace(" ", " | "), str, str, str]
    docs = documents(
        spark, [(n, transforms[n % 5](generate_text(rng, 30 + n))) for n in range(300)]
    )
    ground_truth = [(n, int(n % 5 > 1)) for n in range(300)]
    rules = fit_quality_rules(
        docs, make_df(spark, LABELS_SCHEMA, ground_truth[:200]), sample_size=100
    )
    assert (
        collect_sorted_rows(apply_quality_rules(docs, rules), "doc_id", "kept")
        == ground_truth
    )
    manual_rules = [
        Rule((Condition("n_words", True, 328.5),)),
        Rule((Condition("n_words", True, 0),)),
    ]
    reasons_df = apply_quality_rules(docs.where("doc_id > 297"), manual_rules)
    assert collect_sorted_rows(reasons_df, "doc_id", "rule") == [
        (298, "n_words > 0"),
        (299, "n_words > 328.5"),
    ]
