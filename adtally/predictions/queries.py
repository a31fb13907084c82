"""Train, save, evaluate and apply the prediction models on a directory of Parquet input tables.

Scoring uses the saved model, which later runs can also retrieve with ``load_model``.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.functions.clock import ensure_timezone_aware
from adtally.models.graph import Models
from adtally.plans.warehouse import Warehouse
from adtally.predictions import revenue, trials
from adtally.predictions.store import load_model, report_metrics, save_model
from adtally.storage.scratch import materialize


def predicted_d30_revenue(
    spark: SparkSession,
    data_dir: str,
    train_through: date = date(2026, 1, 10),
    data_through: date = date(2026, 3, 15),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict 30-day net revenue for users who installed after ``train_through``.

    Only users with a complete first week are scored.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    name = "d30_revenue"
    models = Models.from_parquet(spark, data_dir, warehouse.settings)
    features = materialize(
        revenue.build_first_week_features(
            *models.pick("first_touch", "events_clean", "billing_clean")
        )
    )
    install_date = col("install_date")
    save_model(
        warehouse, name, revenue.fit(features.where(install_date <= train_through))
    )
    model = load_model(warehouse, name)
    has_full_week = install_date <= data_through - timedelta(revenue.OBSERVED_DAYS)
    predictions = revenue.predict(
        model, features.where((install_date > train_through) & has_full_week)
    )
    holdout = predictions.where(
        install_date <= data_through - timedelta(revenue.TARGET_DAYS)
    )
    report_metrics(warehouse, name, revenue.evaluate_predictions(holdout))
    return predictions.select(
        "user_id", "campaign_id", "install_date", "revenue_d7", "predicted_d30"
    )


def trial_conversion_scores(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2026, 2, 1, tzinfo=UTC),
    data_before: datetime = datetime(2026, 3, 15, tzinfo=UTC),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict the conversion probability of trials started at or after ``train_before``."""
    warehouse = warehouse or Warehouse.temporary(spark)
    name = "trial_conversion"
    models = Models.from_parquet(spark, data_dir, warehouse.settings)
    features = materialize(
        trials.build_first_trial_features(*models.pick("first_touch", "events_clean"))
    )
    trial_start = col("trial_at_utc")
    save_model(
        warehouse,
        name,
        trials.fit(features.where(trial_start < ensure_timezone_aware(train_before))),
    )
    model = load_model(warehouse, name)
    predictions = trials.predict(
        model, features.where(trial_start >= ensure_timezone_aware(train_before))
    )
    holdout = predictions.where(
        trial_start < ensure_timezone_aware(data_before) - trials.CONVERSION_WINDOW
    )
    report_metrics(warehouse, name, trials.accuracy(holdout))
    return predictions.select("user_id", "campaign_id", "trial_at_utc", "probability")
