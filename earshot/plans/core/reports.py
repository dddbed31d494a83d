"""Standard listener and song reports.

The listen time and night listening reports use only the play log, so they include songs missing
from the catalog. The other reports count plays joined to the catalog.
"""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.times import NIGHT_HOURS, utc_date
from earshot.operators.plays import (
    count_plays,
    count_song_plays,
    enrich_plays,
    filter_not_null,
    get_top_label,
    play_time,
    filter_by_play_time,
    filter_by_play_hour,
    with_share,
)
from earshot.operators.ranking import desc_with_tie_breakers
from earshot.period import AS_OF, WEEK
from earshot.sources.sinks import write_json, write_parquet
from earshot.sources.storage import output_path
from earshot.sources.tables import read_logs, read_songs

CHART_LENGTH = 10
LOYALTY_THRESHOLD = 0.8


def count_genre_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays per listener and genre. A null listener or genre forms its own group."""
    return count_plays(logs, songs, ["user_id"], "genre")


def get_favorite_genres(genre_counts: DataFrame) -> DataFrame:
    """Return each listener's top genre from :func:`count_genre_plays`, breaking ties by genre ascending."""
    return get_top_label(genre_counts, ["user_id"], "genre")


def find_loyal_listeners(
    genre_counts: DataFrame, threshold: float = LOYALTY_THRESHOLD
) -> DataFrame:
    """Return listeners whose top genre accounts for strictly more than ``threshold`` of their plays.

    With a threshold below 0.5, all genres tied for first place are returned.
    """
    shares = with_favorite_flag(filter_not_null(genre_counts, "user_id"))
    loyal_listeners = shares.where(F.col("is_favorite") & (F.col("share") > threshold))
    return loyal_listeners.select(
        "user_id", "genre", F.col("share").alias("loyalty_score")
    )


def with_favorite_flag(genre_counts: DataFrame) -> DataFrame:
    """Add ``share`` to :func:`count_genre_plays` output and flag each listener's top genres, including ties."""
    max_play_count = F.max("play_count").over(Window.partitionBy("user_id"))
    return with_share(genre_counts, ["user_id"]).withColumn(
        "is_favorite", F.col("play_count") == max_play_count
    )


def compute_avg_listen_time(logs: DataFrame) -> DataFrame:
    """Compute average duration and play count per song. Null durations are excluded from the average only."""
    avg_duration = F.try_divide(F.sum("duration_sec"), F.count("duration_sec"))
    return logs.groupBy("song_id").agg(
        avg_duration.alias("avg_duration_sec"), F.count("*").alias("play_count")
    )


def get_top_songs(
    logs: DataFrame,
    songs: DataFrame,
    as_of: datetime,
    span: timedelta = WEEK,
    length: int = CHART_LENGTH,
) -> DataFrame:
    """Return the most played songs since ``as_of - span``. Plays after ``as_of`` are also counted."""
    counts = count_song_plays(
        filter_by_play_time(logs, as_of - span), songs, [], "title", "artist"
    ).drop("copies")
    return counts.orderBy(
        *desc_with_tie_breakers("play_count", "song_id", "title", "artist")
    ).limit(length)


def count_night_plays(
    logs: DataFrame, hours: Collection[int] = NIGHT_HOURS
) -> DataFrame:
    """Count each listener's plays that start in the given UTC hours. Listeners with none are omitted."""
    return (
        filter_by_play_hour(logs, hours)
        .groupBy("user_id")
        .agg(F.count("*").alias("night_plays"))
    )


def enriched_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Enrich each play with its song's title, artist, genre and mood. Unparseable timestamps become null."""
    return enrich_plays(logs, songs).withColumn("timestamp", play_time(logs))


def write_enriched(plays: DataFrame, path: str, by_date: bool = False) -> DataFrame:
    """Write :func:`enriched_plays` output as Parquet, optionally partitioned by date for partition pruning."""
    if not by_date:
        return write_parquet(plays, path)
    return write_parquet(
        plays.withColumn("play_date", utc_date("timestamp")), path, "play_date"
    ).drop("play_date")


def write_report(df: DataFrame, output_dir: str | None, report_name: str) -> DataFrame:
    """Write a report as sorted JSON Lines to a directory named after the report."""
    return write_json(
        df,
        output_path(df.sparkSession, output_dir, report_name),
        *_report_sort_order(report_name)
    )


def _report_sort_order(report_name: str) -> list[Column]:
    return {
        "user_favorite_genres": [F.asc("user_id")],
        "avg_listen_time_per_song": desc_with_tie_breakers("play_count", "song_id"),
        "top_songs_this_week": desc_with_tie_breakers(
            "play_count", "song_id", "title", "artist"
        ),
        "happy_recommendations": [],
        "genre_loyalty_scores": desc_with_tie_breakers("loyalty_score", "user_id"),
        "night_owl_users": desc_with_tie_breakers("night_plays", "user_id"),
    }[report_name]


def user_favorite_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each listener's most played genre."""
    genre_counts = count_genre_plays(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )
    return write_report(
        get_favorite_genres(genre_counts), output_dir, "user_favorite_genres"
    )


def avg_listen_time_per_song(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the average listen time and play count for every song in the log."""
    return write_report(
        compute_avg_listen_time(read_logs(spark, data_dir)),
        output_dir,
        "avg_listen_time_per_song",
    )


def top_songs_this_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the ten most played songs of the last seven days."""
    top_songs = get_top_songs(
        read_logs(spark, data_dir), read_songs(spark, data_dir), as_of
    )
    return write_report(top_songs, output_dir, "top_songs_this_week")


def genre_loyalty_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the listeners with more than 80% of their plays in a single genre."""
    genre_counts = count_genre_plays(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )
    return write_report(
        find_loyal_listeners(genre_counts), output_dir, "genre_loyalty_scores"
    )


def night_owl_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each listener's play count between 00:00 and 05:00 UTC."""
    return write_report(
        count_night_plays(read_logs(spark, data_dir)), output_dir, "night_owl_users"
    )


def enriched_logs_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export plays enriched with song metadata as Parquet for downstream analysis."""
    plays = enriched_plays(read_logs(spark, data_dir), read_songs(spark, data_dir))
    return write_enriched(plays, output_path(spark, output_dir, "enriched_logs"))
