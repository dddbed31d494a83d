"""Backtesting of cross-mood recommendations against historical plays."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import instant
from earshot.operators.joins import join_skewed
from earshot.operators.plays import (
    filter_not_null,
    join_song_labels,
    get_top_label,
    filter_by_play_time,
)
from earshot.operators.unheard import (
    get_top_unheard_songs,
    get_candidate_blocks,
    build_heard_masks,
    rank_chart_songs,
)
from earshot.period import AS_OF, WEEK
from earshot.plans.core.mood_lift import OFFERS_PER_LISTENER
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs

_MOOD_PAIR_COLUMNS = ["from_mood", "to_mood"]


def backtest_mood_recommendations(
    logs: DataFrame,
    songs: DataFrame,
    cutoff: datetime,
    count: int = OFFERS_PER_LISTENER,
) -> DataFrame:
    """Compute the hit rate of recommending each mood's top unheard songs, by the listeners' dominant mood.

    Dominant moods, charts and recommendations use plays before ``cutoff``; hits use plays at or after it.
    Every listener counts toward every mood's denominator, unless they had heard that mood's entire chart.
    """
    played_songs = materialize(_get_played_songs(logs, songs, cutoff))
    history = filter_not_null(played_songs, "past_plays")
    past_plays = F.sum("past_plays").alias("play_count")
    charts = rank_chart_songs(
        history.groupBy("mood", "song_id").agg(past_plays), "mood", "play_count"
    )
    song_counts = F.count("past_plays").alias("songs"), F.count_if(
        F.isnull("past_plays")
    ).alias("new_songs")
    user_mood_stats = materialize(
        played_songs.groupBy("user_id", "mood").agg(past_plays, *song_counts)
    )
    dominant_moods = get_top_label(
        filter_not_null(user_mood_stats, "play_count"), ["user_id"], "mood"
    )
    listeners = dominant_moods.select("user_id", F.col("mood").alias("from_mood"))

    def count_by_mood_pair(df: DataFrame, count_column: str) -> DataFrame:
        pairs = df.select("user_id", F.col("mood").alias("to_mood")).join(
            listeners, "user_id"
        )
        return pairs.groupBy(_MOOD_PAIR_COLUMNS).agg(F.count("*").alias(count_column))

    chart_sizes = charts.groupBy("mood").agg(F.count("*").alias("songs"))
    ineligible_counts = count_by_mood_pair(
        join_skewed(user_mood_stats, chart_sizes, ["mood", "songs"], "left_semi"),
        "sated_users",
    )
    hit_counts = count_by_mood_pair(
        _find_moods_with_hits(played_songs, user_mood_stats, charts, count), "hit_users"
    )

    audiences = listeners.groupBy("from_mood").agg(F.count("*").alias("audience"))
    mood_pairs = audiences.withColumn(
        "to_mood", F.explode(chart_sizes.agg(F.collect_list("mood")).scalar())
    )
    pair_counts = (
        mood_pairs.join(ineligible_counts, _MOOD_PAIR_COLUMNS, "left")
        .join(hit_counts, _MOOD_PAIR_COLUMNS, "left")
        .fillna(0)
    )
    user_count = F.col("audience") - F.col("sated_users")
    hit_rate = (F.col("hit_users") / user_count).alias("hit_rate")
    return pair_counts.where(user_count > 0).select(
        *_MOOD_PAIR_COLUMNS, user_count.alias("user_count"), "hit_users", hit_rate
    )


def _get_played_songs(logs: DataFrame, songs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each listener's songs and their moods. ``past_plays`` is null for songs not played before ``cutoff``."""
    plays = filter_by_play_time(filter_not_null(logs, "user_id")).select(
        "user_id", "song_id", "played_at"
    )
    past_plays = F.sum(
        F.when(F.col("played_at") < instant(cutoff), F.col("copies"))
    ).alias("past_plays")
    return (
        join_song_labels(plays, filter_not_null(songs, "mood"), "mood")
        .groupBy("user_id", "song_id", "mood")
        .agg(past_plays)
    )


def _find_moods_with_hits(
    played_songs: DataFrame, user_mood_stats: DataFrame, charts: DataFrame, count: int
) -> DataFrame:
    """Return the (listener, mood) pairs with a hit. Pairs with no newly played songs cannot have one and are skipped."""
    heard_masks = build_heard_masks(
        filter_not_null(played_songs, "past_plays"), charts, "mood"
    )
    blocks = get_candidate_blocks(
        user_mood_stats.where(F.col("new_songs") > 0), heard_masks, "mood", count
    )
    recommendations = get_top_unheard_songs(blocks, charts, "mood", count)
    new_songs = played_songs.where(F.isnull("past_plays"))
    return (
        recommendations.join(new_songs, ["user_id", "mood", "song_id"], "left_semi")
        .select("user_id", "mood")
        .distinct()
    )


def recommendation_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backtest cross-mood recommendations using the last week as the holdout period."""
    return backtest_mood_recommendations(
        read_logs(spark, data_dir), read_songs(spark, data_dir), as_of - WEEK
    )
