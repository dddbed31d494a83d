"""Score accounts for automated listening behavior so that bots can be excluded from the charts."""

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import HOUR_SEC, time_bucket
from earshot.operators.hot_keys import aggregate_salted, split_busy
from earshot.operators.joins import join_skewed
from earshot.operators.plays import (
    MAX_PLAY_SEC,
    SKIP_THRESHOLD_SEC,
    filter_not_null,
    get_min_labels_per_song,
    filter_by_play_time,
    with_play_time,
)
from earshot.operators.task_sizes import in_sized_tasks
from earshot.period import AS_OF, WEEK
from earshot.plans.core.reports import get_top_songs
from earshot.plans.graphs.twins import estimate_similar_account_counts
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs

# Each signal ranges from 0 to 1 and is higher for bots than for humans. Its weight is the maximum score
# it can produce alone: real fans also repeat songs, whereas round-the-clock activity is strong evidence.
SIGNAL_WEIGHTS = {
    "repeats_songs": 0.3,
    "one_artist": 0.3,
    "same_duration": 0.4,
    "stops_once_counted": 0.7,
    "never_sleeps": 0.9,
    "plays_in_parallel": 0.9,
    "has_twins": 0.9,
}
SUSPICION_THRESHOLD = 0.5

# Minimum plays for an account to be part of the baseline. At exactly this count, its signals get half weight.
MIN_PLAYS = 20

_GROUPING_COLUMNS = ("song_id", "duration_sec", "hour")
_SLEEP_HOURS = 6
_FENCE_RANGE = (0.1, 0.9)
_MIN_REASON_STRENGTH = 0.25


@in_sized_tasks
def account_signals(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each account's ``play_count`` and bot signals, deduplicating rows that a device re-sent.

    A regular account's plays are shuffled once and materialized as a single row with an array of its songs. A hot
    account's aggregates may not fit in one row, so they are materialized as separate rows.
    """
    regular_stats, hot_stats = map(
        _aggregate_account_plays,
        split_busy(filter_not_null(logs, "user_id"), like=logs),
    )
    hot_stats = materialize(hot_stats)
    timing_exprs = [*_duration_signals(), *_time_of_day_signals()]
    is_song_group = F.col("by") == _GROUPING_COLUMNS.index("song_id")
    song_list = F.collect_list(
        F.when(is_song_group, F.struct("song_id", "count"))
    ).alias("songs")
    regular_accounts = materialize(
        regular_stats.groupBy("user_id").agg(*timing_exprs, song_list)
    )

    per_song = regular_accounts.select("user_id", F.inline("songs"))
    per_song = per_song.unionByName(
        hot_stats.where(is_song_group).select(per_song.columns)
    )
    timing_signals = regular_accounts.drop("songs").unionByName(
        hot_stats.groupBy("user_id").agg(*timing_exprs)
    )
    signal_dfs = [
        _compute_song_signals(per_song, songs),
        _compute_similarity_signals(per_song),
        timing_signals,
    ]
    return reduce(
        lambda left, right: left.join(right, "user_id", "left"), signal_dfs
    ).fillna(0.0, list(SIGNAL_WEIGHTS))


def _aggregate_account_plays(logs: DataFrame) -> DataFrame:
    """Aggregate distinct plays per account, with a grouping set for each of ``_GROUPING_COLUMNS``, indexed in ``by``."""
    valid_duration = F.when(
        F.col("duration_sec").between(1, MAX_PLAY_SEC), F.col("duration_sec")
    )
    plays = with_play_time(logs.distinct()).withColumns(
        {"hour": time_bucket("played_at", HOUR_SEC), "seconds": valid_duration}
    )
    exploded = plays.withColumn(
        "by", F.explode(F.lit(list(range(len(_GROUPING_COLUMNS)))))
    )
    keys = (
        F.when(F.col("by") == index, F.col(name)).alias(name)
        for index, name in enumerate(_GROUPING_COLUMNS)
    )
    duration_aggs = F.sum("seconds").alias("seconds"), F.max("seconds").alias("longest")
    return exploded.groupBy("user_id", "by", *keys).agg(
        F.count("*").alias("count"), *duration_aggs
    )


def _compute_song_signals(per_song: DataFrame, songs: DataFrame) -> DataFrame:
    with_artist = join_skewed(
        per_song, get_min_labels_per_song(songs, "artist"), "song_id", "left"
    )
    agg_exprs = F.sum("count").alias("plays"), F.count("*").alias("songs")
    per_artist = aggregate_salted(
        with_artist, "user_id", ["artist"], *agg_exprs, like=per_song
    )
    return per_artist.groupBy("user_id").agg(
        F.sum("plays").alias("play_count"),
        (1 - F.sum("songs") / F.sum("plays")).alias("repeats_songs"),
        (
            F.max(F.when(F.col("artist").isNotNull(), F.col("plays"))) / F.sum("plays")
        ).alias("one_artist"),
    )


def _compute_similarity_signals(per_song: DataFrame) -> DataFrame:
    """Score accounts by how many others play the same songs. One may be a partner; several suggest a bot farm."""
    similar_counts = estimate_similar_account_counts(
        filter_not_null(per_song, "song_id")
    )
    return similar_counts.select(
        "user_id", (F.col("others") / (F.col("others") + 1)).alias("has_twins")
    )


def _duration_signals() -> list[Column]:
    """Return signals for identical durations and for plays that end just past the skip threshold.

    A play counts once it reaches that threshold, so a bot gains nothing by playing longer.
    """
    plays_with_duration = F.when(F.isnotnull("duration_sec"), F.col("count"))
    plays_near_threshold = F.when(
        F.col("duration_sec").between(SKIP_THRESHOLD_SEC, SKIP_THRESHOLD_SEC + 10),
        F.col("count"),
    )
    return [
        (F.max(plays_with_duration) / F.sum(plays_with_duration)).alias(
            "same_duration"
        ),
        (F.sum(plays_near_threshold) / F.sum(plays_with_duration)).alias(
            "stops_once_counted"
        ),
    ]


def _time_of_day_signals() -> list[Column]:
    """Return signals for activity in an account's quietest hours and for play time that exceeds wall-clock time."""
    hourly_seconds = F.when(F.isnotnull("hour"), F.col("seconds"))
    active_hour_counts = (
        F.count_if(F.pmod(F.col("hour") - start_hour, 24) < _SLEEP_HOURS)
        for start_hour in range(0, 24, 2)
    )
    # One play may extend past the end of its hour; any further excess implies concurrent plays.
    excess_seconds = F.greatest(hourly_seconds - F.col("longest") - HOUR_SEC, F.lit(0))
    return [
        (
            F.try_divide(F.least(*active_hour_counts), F.count("hour"))
            * (24 / _SLEEP_HOURS)
        ).alias("never_sleeps"),
        (F.sum(excess_seconds) / F.sum(hourly_seconds)).alias("plays_in_parallel"),
    ]


def score_accounts(signals: DataFrame) -> DataFrame:
    """Add a ``suspicion_score`` from 0 to 1, an ``is_suspicious`` flag, and the main signals behind it as ``reasons``.

    A signal's strength is how far it exceeds the baseline accounts' outlier fence (Q3 + 1.5 * IQR),
    discounted for accounts with few plays. ``has_twins`` is not discounted because it is already
    based on many songs.
    """
    signals = materialize(signals)
    baseline_accounts = signals.where(F.col("play_count") >= MIN_PLAYS)
    quartiles = baseline_accounts.agg(
        *(
            F.percentile_approx(name, [0.25, 0.75]).alias(name)
            for name in SIGNAL_WEIGHTS
        )
    ).first()
    play_count_confidence = F.col("play_count") / (F.col("play_count") + MIN_PLAYS)
    confidences = dict.fromkeys(SIGNAL_WEIGHTS, play_count_confidence) | {
        "has_twins": 1.0
    }
    strengths = {
        name: confidence * _outlier_strength(name, *(quartiles[name] or (0.0, 0.0)))
        for name, confidence in confidences.items()
    }

    score = 1 - math.prod(
        1 - SIGNAL_WEIGHTS[name] * strength for name, strength in strengths.items()
    )
    reasons = [
        F.when(strength >= _MIN_REASON_STRENGTH, name)
        for name, strength in strengths.items()
    ]
    return signals.select(
        "user_id",
        "play_count",
        score.alias("suspicion_score"),
        (score >= SUSPICION_THRESHOLD).alias("is_suspicious"),
        F.array_compact(F.array(reasons)).alias("reasons"),
        *SIGNAL_WEIGHTS,
    )


def _outlier_strength(
    signal: str, lower_quartile: float, upper_quartile: float
) -> Column:
    min_fence, max_fence = _FENCE_RANGE
    fence = min(
        max(upper_quartile + 1.5 * (upper_quartile - lower_quartile), min_fence),
        max_fence,
    )
    return F.greatest((F.col(signal) - fence) / (1 - fence), F.lit(0.0))


@in_sized_tasks
def trusted_chart(
    logs: DataFrame, songs: DataFrame, scores: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the top ten songs of the week before ``as_of``, excluding duplicate plays and suspicious accounts."""
    flagged_accounts = materialize(scores.where("is_suspicious").select("user_id"))
    last_week_plays = filter_by_play_time(logs, as_of - WEEK, as_of)
    trusted_plays = join_skewed(
        last_week_plays.distinct(),
        flagged_accounts,
        "user_id",
        "left_anti",
        like=last_week_plays,
    )
    return get_top_songs(
        trusted_plays.withColumnRenamed("played_at", "timestamp"), songs, as_of
    )


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account and list the reasons, so that bots and bot farms can be excluded from the charts."""
    return score_accounts(
        account_signals(read_logs(spark, data_dir), read_songs(spark, data_dir))
    )


def trusted_top_songs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the week's top ten songs, excluding suspicious accounts, duplicate plays and future-dated plays."""
    logs = read_logs(spark, data_dir)
    songs = read_songs(spark, data_dir)
    return trusted_chart(
        logs, songs, score_accounts(account_signals(logs, songs)), as_of
    )
