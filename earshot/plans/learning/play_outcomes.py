"""Predict play outcomes: whether a song is skipped and how long it is played."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from earshot.functions.times import instant
from earshot.operators.hot_keys import is_hot_key
from earshot.operators.joins import broadcast_if_fits, join_skewed
from earshot.operators.plays import (
    MAX_PLAY_SEC,
    SKIP_THRESHOLD_SEC,
    filter_not_null,
    get_min_labels_per_song,
    filter_by_play_time,
)
from earshot.operators.task_sizes import in_sized_tasks
from earshot.period import AS_OF, WEEK
from earshot.plans.learning.regression import (
    fit_linear_regression,
    fit_logistic_regression,
)
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs

# Each group yields one target-encoded feature, computed from the outcomes of past plays in the same group.
TARGET_ENCODING_GROUPS = ("song", "listener", "listener_genre")

# Smoothing strength: the encoding of a group with this many plays is shrunk by half.
PRIOR_PLAYS = 8


@in_sized_tasks
def track_records(
    plays: DataFrame, songs: DataFrame, outcome: Column, cutoff: datetime
) -> DataFrame:
    """Add ``TARGET_ENCODING_GROUPS`` features to timestamped plays, and an integer ``label`` to those before ``cutoff``.

    Each feature is its group's deviation from the global mean outcome, shrunk toward 0 for small
    groups. Training rows use leave-one-out encoding to avoid target leakage.
    Their other columns are not needed and are set to null to save shuffle and storage costs.

    Plays are shuffled once by song and once by listener, then aggregated with window functions. Only hot songs and
    hot users are pre-aggregated, so that their plays do not all end up in one task.
    """
    outcomes = plays.withColumn(
        "label", F.when(F.col("played_at") < instant(cutoff), outcome.cast("long"))
    )
    genres = materialize(get_min_labels_per_song(songs, "genre"))
    is_hot_song = is_hot_key("song_id", like=plays)
    is_hot_user = is_hot_key("user_id", like=plays)
    hot_ids = {
        "user_id": F.when(is_hot_user, F.col("user_id")),
        "song_id": F.when(is_hot_song | is_hot_user, F.col("song_id")),
    }
    partial_aggs = materialize(
        outcomes.withColumns(hot_ids).groupBy(*hot_ids).agg(*_label_aggregates("part"))
    )
    (global_mean,) = partial_aggs.agg(
        F.try_divide(F.sum("part_total"), F.sum("part_plays"))
    ).first()
    partial_aggs = materialize(
        join_skewed(partial_aggs, genres, "song_id", "left").fillna({"genre": ""})
    )
    play_struct = F.when(F.isnull("label"), F.struct(*plays.columns)).alias("play")
    projected = outcomes.select("user_id", "song_id", "label", play_struct)

    hot_song_plays = projected.where(is_hot_song).join(
        _merge_partial_aggregates(
            partial_aggs.where(is_hot_song), "song", ["song_id", "genre"]
        ),
        "song_id",
    )
    regular_song_plays = (
        projected.where(~is_hot_song)
        .join(genres, "song_id", "left")
        .fillna({"genre": ""})
    )
    with_song_stats = regular_song_plays.select(
        "*", *_label_aggregates("song", Window.partitionBy("song_id"))
    ).unionByName(hot_song_plays)

    with_stats = with_song_stats.withColumn(
        "lane", F.spark_partition_id() * is_hot_user.cast("int")
    ).repartition("user_id", "lane")
    for group, keys in (
        ("listener_genre", ["user_id", "genre"]),
        ("listener", ["user_id"]),
    ):
        with_salted_stats = with_stats.select(
            "*", *_label_aggregates(group, Window.partitionBy("lane", *keys))
        )
        joined = with_salted_stats.join(
            _merge_partial_aggregates(partial_aggs.where(is_hot_user), "busy", keys),
            keys,
            "left",
        )
        group_stats = {
            f"{group}_{stat}": F.coalesce(f"busy_{stat}", f"{group}_{stat}")
            for stat in ("plays", "total")
        }
        with_stats = joined.withColumns(group_stats).drop("busy_plays", "busy_total")
    features = (
        _target_encoding(group, global_mean or 0.0) for group in TARGET_ENCODING_GROUPS
    )
    return materialize(with_stats.select("play.*", "label", *features))


def _label_aggregates(group: str, window: WindowSpec | None = None) -> list[Column]:
    agg_exprs = {
        "plays": F.count("label"),
        "total": F.sum(F.coalesce("label", F.lit(0))),
    }
    return [
        (expr.over(window) if window else expr).alias(f"{group}_{stat}")
        for stat, expr in agg_exprs.items()
    ]


def _merge_partial_aggregates(
    partial_aggs: DataFrame, group: str, keys: Sequence[str]
) -> DataFrame:
    """Sum the partial aggregates of a few hot ``keys`` and mark the result for a broadcast join if it fits."""
    sums = (
        F.sum(f"part_{stat}").alias(f"{group}_{stat}") for stat in ("plays", "total")
    )
    return broadcast_if_fits(materialize(partial_aggs.groupBy(*keys).agg(*sums)))


def _target_encoding(group: str, global_mean: float) -> Column:
    other_count = F.col(f"{group}_plays") - F.col("label").isNotNull().cast("long")
    other_total = F.col(f"{group}_total") - F.coalesce("label", F.lit(0))
    return (
        (other_total - global_mean * other_count) / (other_count + PRIOR_PLAYS)
    ).alias(group)


def predict_skip_probabilities(
    logs: DataFrame, songs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the actual skip outcome and predicted skip probability for each play since ``cutoff``."""
    is_skipped = F.col("duration_sec") < SKIP_THRESHOLD_SEC
    plays = filter_by_play_time(
        filter_not_null(logs, "user_id", "song_id").where(F.col("duration_sec") >= 0)
    )
    encoded_plays = track_records(plays, songs, is_skipped, cutoff)
    probability = fit_logistic_regression(
        filter_not_null(encoded_plays, "label"), TARGET_ENCODING_GROUPS
    ).alias("skip_probability")
    return _filter_unlabeled(encoded_plays).select(
        "user_id", "song_id", "played_at", is_skipped.alias("skipped"), probability
    )


def predict_listen_times(
    logs: DataFrame, songs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the actual and predicted duration for each play since ``cutoff`` that has a valid duration."""
    plays = filter_by_play_time(
        filter_not_null(logs, "user_id", "song_id").where(
            F.col("duration_sec").between(0, MAX_PLAY_SEC)
        )
    )
    encoded_plays = track_records(plays, songs, F.col("duration_sec"), cutoff)
    raw_prediction = fit_linear_regression(
        filter_not_null(encoded_plays, "label"), TARGET_ENCODING_GROUPS
    )
    prediction = F.least(
        F.greatest(raw_prediction, F.lit(0.0)), F.lit(float(MAX_PLAY_SEC))
    ).alias("predicted_sec")
    return _filter_unlabeled(encoded_plays).select(
        "user_id", "song_id", "played_at", "duration_sec", prediction
    )


def _filter_unlabeled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isNull())


def skip_prediction(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train a skip probability model and score the last week's plays."""
    return predict_skip_probabilities(
        read_logs(spark, data_dir), read_songs(spark, data_dir), as_of - WEEK
    )


def listen_time_prediction(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train a model of listen time in seconds and score the last week's plays."""
    return predict_listen_times(
        read_logs(spark, data_dir), read_songs(spark, data_dir), as_of - WEEK
    )
