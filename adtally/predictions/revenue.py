"""Predict a user's 30-day net revenue from their first week.

The remaining revenue depends mostly on the subscription plan: a weekly plan renews three more
times, while monthly and yearly plans do not renew within the period. Billing data omits the plan,
but the charge amount is a proxy for it, so the model is a ridge regression of the remaining revenue
on price bands and a few other categorical features.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, expr, isnotnull, to_date, when

from adtally.functions.money import total
from adtally.models.touches import get_user_cohorts
from adtally.operators.stacking import union_by_name
from adtally.sources.feeds import CHARGE, PURCHASE, TRIAL, UNTRACKED_USER
from adtally.storage.scratch import materialize

OBSERVED_DAYS, TARGET_DAYS = 7, 30
FEATURES = ("device", "price_band", "charge_age", "standing")
HASH_BUCKETS = 512


def build_first_week_features(
    first_touches: DataFrame, events: DataFrame, billing: DataFrame
) -> DataFrame:
    """Return one row per tracked user with features through day 7 and the ``revenue_d30`` target."""
    payments = billing.select(
        "user_id",
        to_date("created_at_local").alias("day"),
        "amount_usd",
        when(col("type") == CHARGE, col("amount_usd").cast("double")).alias("price"),
    )
    funnel_events = events.where(col("event_type").isin(TRIAL, PURCHASE)).select(
        "user_id",
        to_date("event_at_local").alias("day"),
        (col("event_type") == PURCHASE).alias("purchased"),
    )
    daily_activity = (
        union_by_name([payments, funnel_events])
        .groupBy("user_id", "day")
        .agg(
            F.sum("amount_usd").alias("amount"),
            F.max("price").alias("price"),
            bool_or("purchased").alias("purchased"),
        )
    )
    users = get_user_cohorts(first_touches, "first_touch_platform AS device").where(
        col("user_id") != UNTRACKED_USER
    )
    age_days = datediff("day", "install_date")
    is_observed = age_days <= OBSERVED_DAYS
    user_summaries = (
        users.join(daily_activity, "user_id", "left")
        .groupBy(*users.columns)
        .agg(
            total(when(age_days.between(0, OBSERVED_DAYS), col("amount"))).alias(
                "revenue_d7"
            ),
            total(when(age_days.between(0, TARGET_DAYS), col("amount"))).alias(
                "revenue_d30"
            ),
            F.max(when(is_observed, col("price"))).alias("price"),
            F.max(when(is_observed & isnotnull("price"), age_days)).alias(
                "last_charge_age"
            ),
            bool_or(when(is_observed, col("purchased"))).alias("purchased"),
        )
    )
    return user_summaries.selectExpr(
        *users.columns,
        "revenue_d7",
        "revenue_d30",
        "string(floor(2 * log2(price))) AS price_band",
        "if(last_charge_age < 0, 'early', string(last_charge_age)) AS charge_age",
        """CASE WHEN price > revenue_d7 THEN 'refunded' WHEN price IS NOT NULL THEN 'paying'
                WHEN purchased THEN 'unbilled' WHEN NOT purchased THEN 'trial' END AS standing""",
    )


def fit(mature_users: DataFrame) -> PipelineModel:
    """Fit a model of revenue after the first week. With no training data, it predicts zero.

    Users with identical features are grouped into one weighted example, which gives the same fit
    from far fewer rows.
    """
    examples = mature_users.groupBy(*FEATURES).agg(
        expr("double(avg(revenue_d30 - revenue_d7)) AS label"),
        expr("count(*) AS weight"),
    )
    prior = mature_users.sparkSession.sql("SELECT 0D AS label, 1 AS weight")
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=HASH_BUCKETS
        ),
        LinearRegression(weightCol="weight", solver="normal", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(materialize(union_by_name([examples, prior])))


def predict(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Add ``predicted_d30`` to the output of :func:`build_first_week_features`."""
    prediction_expr = "double(revenue_d7) + prediction AS predicted_d30"
    return model.transform(users).selectExpr(*users.columns, prediction_expr)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compare the model's error on mature users to a baseline treating day-7 revenue as final."""
    return predictions.selectExpr(
        "count(*) AS users",
        "sum(predicted_d30) AS predicted_total",
        "double(sum(revenue_d30)) AS true_total",
        "avg(pow(predicted_d30 - revenue_d30, 2)) AS mean_squared_error",
        "avg(pow(revenue_d7 - revenue_d30, 2)) AS naive_mean_squared_error",
    )
