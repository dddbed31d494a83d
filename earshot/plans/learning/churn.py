"""Predict which recently active listeners will churn, i.e. have no plays for a week."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import DAY_SEC, instant
from earshot.operators.plays import filter_not_null, filter_by_play_time
from earshot.period import AS_OF, DAY, WEEK
from earshot.plans.learning.regression import fit_logistic_regression
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs

# A listener is active if they played within ACTIVE_DAYS. Features are computed over LOOKBACK_DAYS.
ACTIVE_DAYS = 14
LOOKBACK_DAYS = 28


def _activity_features() -> dict[str, Column]:
    """Return feature aggregates over a listener's daily activity, where ``age`` is days before prediction time."""

    def log_active_days(window_days: int) -> Column:
        return F.log1p(F.count_if(F.col("age").between(1, window_days)))

    past_age = F.when(F.col("age") > 0, F.col("age"))
    return {
        "days_silent": F.min(past_age),
        "days_known": F.log(F.max(past_age)),
        "days_last_week": log_active_days(WEEK.days),
        "days_lately": log_active_days(ACTIVE_DAYS),
        "days_in_all": log_active_days(LOOKBACK_DAYS),
        "plays_in_all": F.log1p(F.sum(F.when(F.col("age") > 0, F.col("plays")))),
    }


def predict_churn(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the next week's churn outcome and predicted probability for each listener active before ``cutoff``.

    The model is trained on a snapshot from one week earlier, whose labels are known by ``cutoff``.
    """
    plays = filter_by_play_time(
        filter_not_null(logs, "user_id"),
        cutoff - WEEK - LOOKBACK_DAYS * DAY,
        cutoff + WEEK,
    )
    day_offset = F.floor(
        (F.unix_seconds("played_at") - F.unix_seconds(instant(cutoff))) / DAY_SEC
    )
    daily_plays = plays.groupBy("user_id", day_offset.alias("day")).agg(
        F.count("*").alias("plays")
    )

    snapshots = daily_plays.withColumn("asked_on", F.explode(F.lit([-WEEK.days, 0])))
    age = F.col("asked_on") - F.col("day")
    with_age = snapshots.where(age.between(1 - WEEK.days, LOOKBACK_DAYS)).withColumn(
        "age", age
    )
    features = _activity_features()
    listener_features = with_age.groupBy("user_id", "asked_on").agg(
        F.bool_and(F.col("age") > 0).alias("churned"),
        *(feature.alias(name) for name, feature in features.items())
    )
    active_listeners = materialize(
        listener_features.where(F.col("days_silent") <= ACTIVE_DAYS)
    )

    training_data = active_listeners.where(F.col("asked_on") < 0).withColumn(
        "label", F.col("churned").cast("int")
    )
    probability = fit_logistic_regression(training_data, list(features)).alias(
        "churn_probability"
    )
    return active_listeners.where(F.col("asked_on") == 0).select(
        "user_id", "churned", probability
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict churn for recently active listeners, using the last week as the holdout period."""
    return predict_churn(read_logs(spark, data_dir), as_of - WEEK)
