"""Predict the probability that a new trial converts to a purchase within a week.

The model is a logistic regression on features available at trial start: campaign, device, country,
and time from install to trial.
"""

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from adtally.models.touches import get_user_cohorts
from adtally.operators.stacking import union_by_name
from adtally.sources.feeds import PURCHASE, TRIAL, UNTRACKED_USER
from adtally.storage.scratch import materialize

CONVERSION_WINDOW = timedelta(hours=168)
FEATURES = (
    "campaign_id",
    "device",
    "country",
    "is_organic",
    "follows_install",
    "log_delay",
)
HASH_BUCKETS = 2**14
# Standard deviation of the prior, in log odds. Shrinks small campaigns towards the mean.
TYPICAL_EFFECT = 0.3


def build_first_trial_features(
    first_touches: DataFrame, events: DataFrame
) -> DataFrame:
    """Return trial-start features and a ``converted`` label for each tracked user's first trial."""
    event_type = col("event_type")
    event_micros = unix_micros("event_at_utc")
    window_micros = CONVERSION_WINDOW // timedelta(microseconds=1)
    trial = when(event_type == TRIAL, struct("event_at_utc", "event_id", "country"))
    purchase = when(event_type == PURCHASE, event_micros)
    # Bucket events by the conversion window length. A window spans the end of one bucket and the
    # start of the next, so each bucket's first and last purchase are enough to detect a conversion.
    # This limits the collected data to two timestamps per user per week.
    trials = (
        events.where(event_type.isin(TRIAL, PURCHASE) & event_micros.isNotNull())
        .groupBy("user_id", floor(event_micros / window_micros))
        .agg(
            F.min(trial).alias("trial"),
            array(F.min(purchase), F.max(purchase)).alias("edges"),
        )
        .groupBy("user_id")
        .agg(
            F.min("trial").alias("trial"),
            flatten(collect_list("edges")).alias("purchases"),
        )
        .where("trial IS NOT NULL")
        .selectExpr(
            "user_id",
            "trial.event_at_utc AS trial_at_utc",
            "trial.country",
            "purchases",
        )
    )
    in_window = f"bought -> (bought - unix_micros(trial_at_utc) BETWEEN 0 AND {window_micros}) IS TRUE"
    users = get_user_cohorts(
        first_touches, "first_touch_platform AS device", "first_install_at_utc"
    )
    return (
        trials.join(users.where(col("user_id") != UNTRACKED_USER), "user_id")
        .withColumn(
            "delay", unix_seconds("trial_at_utc") - unix_seconds("first_install_at_utc")
        )
        .selectExpr(
            "user_id",
            "campaign_id",
            "trial_at_utc",
            "device",
            "country",
            "campaign_id IS NULL AS is_organic",
            "coalesce(delay > 0, false) AS follows_install",
            "round(ln(greatest(delay, 1)), 1) AS log_delay",
            f"double(exists(purchases, {in_window})) AS converted",
        )
    )


def fit(mature_trials: DataFrame) -> PipelineModel:
    """Fit on trials whose conversion window has closed. With no training data, it predicts 0.5.

    Identical trials are grouped into one weighted example so that iterations don't scan every user.
    """
    groups = mature_trials.groupBy(*FEATURES, "converted").agg(
        expr("count(*) AS weight")
    )
    prior = mature_trials.sparkSession.sql(
        "VALUES (0D, 1), (1D, 1) AS prior(converted, weight)"
    )
    examples = materialize(union_by_name([groups, prior]))
    regression = LogisticRegression(
        labelCol="converted",
        weightCol="weight",
        regParam=1 / (TYPICAL_EFFECT**2 * examples.agg(F.sum("weight")).first()[0]),
        standardization=False,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=HASH_BUCKETS
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def predict(model: PipelineModel, trials: DataFrame) -> DataFrame:
    """Add the conversion ``probability`` to the output of :func:`build_first_trial_features`."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(trials).select(*trials.columns, probability)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, mean predicted probability and actual conversion rate for mature trials."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="converted"
    )
    return predictions.agg(
        count("*").alias("trials"),
        when(count("*") > 0, evaluator.evaluate(predictions)).alias("area_under_roc"),
        avg("probability").alias("mean_probability"),
        avg("converted").alias("converted_share"),
    )
