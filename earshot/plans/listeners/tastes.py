"""Listener preferences derived from play history.

Plays are pre-aggregated by listener and label, so downstream window functions process one row per
genre or mood, regardless of how many plays a listener has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.text import has_label
from earshot.functions.times import is_in_utc_hours, utc_date, week_start
from earshot.operators.plays import (
    count_plays,
    duration_aggregates,
    filter_not_null,
    join_song_labels,
    get_top_label,
    filter_by_play_time,
    with_play_time,
    with_share,
)
from earshot.operators.ranking import desc_with_tie_breakers, top_n_per_group
from earshot.operators.task_sizes import in_sized_tasks
from earshot.plans.core.reports import count_genre_plays, with_favorite_flag
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs, read_tastes

FAVORITES_PER_KIND = 3


def compute_genre_shares(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each listener's play count and share per genre, flagging all genres tied for first place."""
    return with_favorite_flag(
        count_genre_plays(filter_not_null(logs, "user_id"), songs)
    )


def count_label_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Count each listener's plays per genre and per mood, unpivoted to ``kind`` and ``label``, using a single join."""
    return _aggregate_by_label(
        join_song_labels(
            filter_not_null(logs, "user_id").select("user_id", "song_id"),
            songs,
            "genre",
            "mood",
        )
    )


def _aggregate_by_label(plays: DataFrame) -> DataFrame:
    labels = plays.unpivot(["user_id", "copies"], ["genre", "mood"], "kind", "label")
    return labels.groupBy("user_id", "kind", "label").agg(
        F.sum("copies").alias("play_count")
    )


@in_sized_tasks
def top_tastes(
    logs: DataFrame, songs: DataFrame, count: int = FAVORITES_PER_KIND
) -> DataFrame:
    """Return each listener's most played genres and moods, breaking ties by label in ascending order."""
    counts = filter_not_null(count_label_plays(logs, songs), "label")
    ranked = top_n_per_group(
        counts,
        ["user_id", "kind"],
        desc_with_tie_breakers("play_count", "label"),
        count,
    )
    return ranked.select("user_id", "kind", "rank", "label", "play_count")


@in_sized_tasks
def genre_shifts(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the weeks in which a listener's favorite genre changed from the immediately preceding week."""
    plays = filter_by_play_time(filter_not_null(logs, "user_id")).withColumn(
        "week_start", week_start(utc_date("played_at"))
    )
    counts = count_plays(
        plays, filter_not_null(songs, "genre"), ["user_id", "week_start"], "genre"
    )
    favorites = get_top_label(
        counts.repartition("user_id"), ["user_id", "week_start"], "genre"
    )

    user_window = Window.partitionBy("user_id").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(user_window)) == 7
    )
    previous_genre = F.when(
        is_consecutive_week, F.lag("genre").over(user_window)
    ).alias("previous_genre")
    with_previous_genre = favorites.select(
        "user_id", "week_start", previous_genre, "genre", "play_count"
    )
    return with_previous_genre.where(F.col("genre") != F.col("previous_genre"))


def build_song_history(logs: DataFrame) -> DataFrame:
    """Return the play count, total duration, and first and last play times per listener and song."""
    plays = with_play_time(filter_not_null(logs, "user_id", "song_id"))
    return plays.groupBy("user_id", "song_id").agg(
        F.count("*").alias("play_count"),
        F.coalesce(F.sum("duration_sec"), F.lit(0)).alias("total_sec"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
    )


def build_listening_profiles(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Build one profile row per listener. Preference columns are null if they played no cataloged song."""
    plays = with_play_time(filter_not_null(logs, "user_id")).withColumn(
        "play_date", utc_date("played_at")
    )
    # Grouping sets aggregate by (listener, song) and by (listener, date) in a single scan of the log.
    grouped = plays.groupingSets(
        [["user_id", "song_id"], ["user_id", "play_date"]],
        "user_id",
        "song_id",
        "play_date",
    )
    aggregates = F.count("*").alias("plays"), F.count_if(
        is_in_utc_hours("played_at")
    ).alias("at_night")
    counts = materialize(
        grouped.agg((F.grouping("song_id") == 0).alias("by_song"), *aggregates)
    )
    activity = counts.groupBy("user_id").agg(
        F.sum(F.when(F.col("by_song"), F.col("plays"))).alias("play_count"),
        F.count("song_id").alias("song_count"),
        F.count("play_date").alias("active_days"),
        F.sum(F.when(F.col("by_song"), F.col("at_night"))).alias("night_plays"),
    )
    labeled_plays = join_song_labels(
        counts.select("user_id", "song_id", "plays"), songs, "genre", "mood"
    )
    return activity.join(
        _summarize_preferences(
            labeled_plays.withColumn("copies", F.col("copies") * F.col("plays"))
        ),
        "user_id",
        "left",
    )


def _summarize_preferences(plays: DataFrame) -> DataFrame:
    def max_for_kind(kind: str, column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    # Repartition by listener so both windows, the aggregation and the downstream join share one shuffle.
    counts = _aggregate_by_label(plays).repartition("user_id")
    keys = ["user_id", "kind"]
    top_labels = get_top_label(with_share(counts, keys), keys, "label")
    return top_labels.groupBy("user_id").agg(
        max_for_kind("genre", "label").alias("favorite_genre"),
        max_for_kind("genre", "share").alias("loyalty_score"),
        max_for_kind("mood", "label").alias("dominant_mood"),
    )


def compute_favorite_listen_time(
    logs: DataFrame, songs: DataFrame, tastes: DataFrame
) -> DataFrame:
    """Return each listener's play count and mean duration for songs in a stated favorite genre or mood versus others."""

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    plays = join_song_labels(
        filter_not_null(logs, "user_id").select("user_id", "song_id", "duration_sec"),
        songs,
        "genre",
        "mood",
    )
    label_totals = (
        plays.groupBy("user_id", "genre", "mood")
        .agg(*duration_aggregates())
        .join(tastes, "user_id")
    )
    is_favorite = has_label("fav_genres", "genre") | has_label("fav_moods", "mood")
    return label_totals.groupBy("user_id").agg(
        sum_if("plays", is_favorite).alias("favorite_plays"),
        sum_if("plays", ~is_favorite).alias("other_plays"),
        F.try_divide(
            sum_if("seconds", is_favorite), sum_if("timed_plays", is_favorite)
        ).alias("favorite_avg_sec"),
        F.try_divide(
            sum_if("seconds", ~is_favorite), sum_if("timed_plays", ~is_favorite)
        ).alias("other_avg_sec"),
    )


def user_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listener's full genre distribution, flagging all tied favorites."""
    return compute_genre_shares(read_logs(spark, data_dir), read_songs(spark, data_dir))


def user_top_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listener's three favorite genres and three favorite moods from their plays."""
    return top_tastes(read_logs(spark, data_dir), read_songs(spark, data_dir))


def favorite_genre_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listeners whose favorite genre changed from one week to the next."""
    return genre_shifts(read_logs(spark, data_dir), read_songs(spark, data_dir))


def user_song_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listener's song history, for excluding already played songs from recommendations."""
    return build_song_history(read_logs(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each listener's activity, night listening, favorite genre, loyalty and dominant mood."""
    return build_listening_profiles(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )


def stated_taste_listen_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether listeners play their stated favorites more often and longer than other songs."""
    return compute_favorite_listen_time(
        read_logs(spark, data_dir),
        read_songs(spark, data_dir),
        read_tastes(spark, data_dir),
    )
