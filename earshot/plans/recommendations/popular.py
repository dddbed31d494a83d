"""Popularity-based recommendations of unheard songs in each listener's favorite genre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.operators.plays import count_song_plays, filter_not_null
from earshot.operators.ranking import desc_with_tie_breakers
from earshot.operators.unheard import (
    get_top_unheard_songs,
    build_heard_masks,
    rank_chart_songs,
)
from earshot.plans.core.mood_lift import OFFERS_PER_LISTENER
from earshot.sources.tables import read_logs, read_songs


def recommend_top_genre_songs(
    logs: DataFrame, songs: DataFrame, count: int = OFFERS_PER_LISTENER
) -> DataFrame:
    """Return the most played songs in each listener's favorite genre, excluding songs they have already played.

    A single join of the log with the genre charts yields both a listener's heard songs and their top genre.
    """
    charts = rank_chart_songs(
        count_song_plays(logs, filter_not_null(songs, "genre"), [], "genre"),
        "genre",
        "play_count",
    )
    heard_masks = build_heard_masks(
        filter_not_null(logs, "user_id", "song_id"),
        charts,
        "genre",
        F.sum("copies").alias("plays"),
    )

    genre_plays = F.sum("plays").over(Window.partitionBy("user_id", "genre"))
    favorite_genre = F.first("genre").over(
        Window.partitionBy("user_id").orderBy(*desc_with_tie_breakers("plays", "genre"))
    )
    with_favorite = (
        heard_masks.repartition("user_id")
        .withColumn("plays", genre_plays)
        .withColumn("favorite", favorite_genre)
    )
    recommendations = get_top_unheard_songs(
        with_favorite.where(F.col("genre") == F.col("favorite")), charts, "genre", count
    )
    return recommendations.select("user_id", "rank", "song_id", "genre", "play_count")


def favorite_genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three most popular unheard songs in each listener's favorite genre."""
    return recommend_top_genre_songs(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )
