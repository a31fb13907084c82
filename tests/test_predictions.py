"""Tests for the prediction models: holdout accuracy, feature leakage and edge-case inputs."""

import math

import pytest

from adtally.plans.warehouse import CHECKS
from adtally.predictions import queries, revenue, trials
from adtally.predictions.store import load_model
from adtally.sources.feeds import UNTRACKED_USER
from tests.builders import event, make_models, transaction, write_tables
from tests.compare import collect_sorted_rows

FIRST_DAYS = [
    event("1", "u", "install", "02-01 12:00", "7"),
    event("2", "u", "trial_start", "02-01 12:05"),
    transaction("a", "u", "charge", 9, "02-08 12:00"),
    event("3", "sparse", "install", None, device=None),
    event("4", "sparse", "trial_start", "02-02 12:00"),
    event("5", UNTRACKED_USER, "install", "02-01 12:00"),
    event("6", UNTRACKED_USER, "trial_start", "02-01 12:00"),
]


def test_revenue_model_beats_naive_baseline_on_holdout(spark, test_data, warehouse):
    queries.predicted_d30_revenue(spark, str(test_data / "sf0.01"), warehouse=warehouse)
    accuracy = warehouse.table(CHECKS, "d30_revenue_accuracy").read().first()
    assert accuracy.users >= 2000
    assert accuracy.predicted_total == pytest.approx(accuracy.true_total, rel=0.1)
    assert accuracy.mean_squared_error <= 0.85 * accuracy.naive_mean_squared_error

    saved_model = load_model(warehouse, "d30_revenue")
    new_user_inputs = make_models(spark, FIRST_DAYS).pick(
        "first_touch", "events_clean", "billing_clean"
    )
    predictions_df = revenue.predict(
        saved_model, revenue.build_first_week_features(*new_user_inputs)
    )
    assert (
        dict(collect_sorted_rows(predictions_df, "user_id", "predicted_d30"))["u"] > 9
    )


def test_trial_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, test_data, warehouse
):
    queries.trial_conversion_scores(
        spark, str(test_data / "sf0.01"), warehouse=warehouse
    )
    accuracy = warehouse.table(CHECKS, "trial_conversion_accuracy").read().first()
    assert accuracy.trials >= 500
    assert accuracy.area_under_roc >= 0.64
    assert accuracy.mean_probability == pytest.approx(accuracy.converted_share, abs=0.1)


def test_revenue_features_exclude_activity_after_first_week(spark):
    def collect_features(rows: list) -> list[tuple]:
        inputs = make_models(spark, rows).pick(
            "first_touch", "events_clean", "billing_clean"
        )
        return collect_sorted_rows(
            revenue.build_first_week_features(*inputs).drop("revenue_d30")
        )

    future_rows = [
        transaction("b", "u", "charge", 99, "02-09 12:00"),
        event("9", "u", "purchase", "02-09 12:00"),
    ]
    assert collect_features(FIRST_DAYS + future_rows) == collect_features(FIRST_DAYS)


@pytest.mark.parametrize(
    ("bought", "converted"), [("02-08 12:05", 1), ("02-08 12:05:01", 0)]
)
def test_later_purchase_determines_label_without_leaking_into_features(
    spark, bought, converted
):
    def build_examples(rows: list):
        return trials.build_first_trial_features(
            *make_models(spark, rows).pick("first_touch", "events_clean")
        )

    with_purchase_df = build_examples(
        [*FIRST_DAYS, event("9", "u", "purchase", bought)]
    )
    assert collect_sorted_rows(with_purchase_df, "user_id", "converted") == [
        ("sparse", 0),
        ("u", converted),
    ]
    features = collect_sorted_rows(with_purchase_df, *trials.FEATURES)
    assert features == collect_sorted_rows(build_examples(FIRST_DAYS), *trials.FEATURES)


def test_users_are_scored_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, FIRST_DAYS)
    predictions_df = queries.predicted_d30_revenue(spark, data_dir)
    assert collect_sorted_rows(predictions_df, "user_id", "predicted_d30") == [
        ("u", 9.0)
    ]
    scores_df = queries.trial_conversion_scores(spark, data_dir)
    assert collect_sorted_rows(scores_df, "user_id", "probability") == [
        ("sparse", 0.5),
        ("u", 0.5),
    ]


def test_predictions_are_finite_on_messy_tables(spark, messy_dir):
    predictions = collect_sorted_rows(
        queries.predicted_d30_revenue(spark, messy_dir), "predicted_d30"
    )
    assert predictions and all(math.isfinite(value) for (value,) in predictions)
    scores = collect_sorted_rows(
        queries.trial_conversion_scores(spark, messy_dir), "probability"
    )
    assert scores and all(0 <= value <= 1 for (value,) in scores)
