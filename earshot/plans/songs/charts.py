"""Song charts. Ties are always broken by the lowest song id, so rankings are deterministic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.times import instant, utc_date
from earshot.operators.joins import join_null_safe, join_skewed
from earshot.operators.ordering import with_running_totals
from earshot.operators.plays import (
    count_song_plays,
    filter_not_null,
    filter_by_play_time,
)
from earshot.operators.ranking import (
    desc_with_tie_breakers,
    top_n_overall,
    top_n_per_group,
)
from earshot.operators.task_sizes import in_sized_tasks
from earshot.period import AS_OF, LOGGED_WEEKS, WEEK
from earshot.plans.core.mood_lift import dominant_moods, mood_plays
from earshot.plans.core.reports import CHART_LENGTH
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs

TRENDING_LENGTH = 100


def build_genre_charts(
    logs: DataFrame, songs: DataFrame, as_of: datetime, length: int = CHART_LENGTH
) -> DataFrame:
    """Rank the most played songs per genre, counting plays from one week before ``as_of`` onward."""
    counts = count_song_plays(
        filter_by_play_time(logs, as_of - WEEK),
        filter_not_null(songs, "genre"),
        [],
        "genre",
        "title",
        "artist",
    )
    ranked = top_n_per_group(
        counts,
        ["genre"],
        desc_with_tie_breakers("play_count", "song_id", "title", "artist"),
        length,
    )
    return ranked.select("genre", "rank", "song_id", "title", "artist", "play_count")


@in_sized_tasks
def daily_charts(
    logs: DataFrame,
    songs: DataFrame,
    first: datetime,
    last: datetime,
    length: int = CHART_LENGTH,
) -> DataFrame:
    """Build a chart for each date from ``first`` to ``last``, covering the preceding seven full days.

    Plays are pre-aggregated by song and day, so only the daily counts are exploded into seven chart
    dates. The counts are already partitioned by song, so the exploded rows are never shuffled.
    """
    plays = filter_by_play_time(logs, first - WEEK, last).withColumn(
        "play_date", utc_date("played_at")
    )
    daily_counts = count_song_plays(plays, songs, ["play_date"]).repartition("song_id")
    day_offset = F.explode(F.sequence(F.lit(1), F.lit(WEEK.days)))
    exploded = daily_counts.withColumn("later", day_offset).withColumn(
        "chart_date", F.date_add("play_date", "later")
    )
    in_range = exploded.where(
        F.col("chart_date").between(utc_date(instant(first)), utc_date(instant(last)))
    )
    weekly_counts = in_range.groupBy("chart_date", "song_id").agg(
        F.sum("play_count").alias("play_count")
    )
    ranked = top_n_per_group(
        weekly_counts,
        ["chart_date"],
        desc_with_tie_breakers("play_count", "song_id"),
        length,
    )

    song_window = Window.partitionBy("song_id").orderBy("chart_date")
    charted_yesterday = F.lag("chart_date").over(song_window) == F.date_sub(
        "chart_date", 1
    )
    previous_rank = F.when(charted_yesterday, F.lag("rank").over(song_window)).alias(
        "previous_rank"
    )
    return ranked.select("chart_date", "rank", "song_id", "play_count", previous_rank)


def get_trending_songs(
    logs: DataFrame, as_of: datetime, length: int = TRENDING_LENGTH
) -> DataFrame:
    """Return the songs with the largest week-over-week gain in plays for the week before ``as_of``."""
    is_this_week = F.col("played_at") >= instant(as_of - WEEK)
    plays = filter_by_play_time(
        filter_not_null(logs, "song_id"), as_of - 2 * WEEK, as_of
    )
    weekly_counts = plays.groupBy("song_id").agg(
        F.count_if(is_this_week).alias("plays_this_week"),
        F.count_if(~is_this_week).alias("plays_last_week"),
    )
    gains = weekly_counts.withColumn(
        "gain", F.col("plays_this_week") - F.col("plays_last_week")
    )
    ranked = top_n_overall(
        gains.where(F.col("gain") > 0),
        desc_with_tie_breakers("gain", "song_id"),
        length,
    )
    growth = F.try_divide("gain", "plays_last_week").alias("growth")
    return ranked.select(
        "rank", "song_id", "plays_this_week", "plays_last_week", growth
    )


def build_audience_charts(
    logs: DataFrame, songs: DataFrame, length: int = CHART_LENGTH
) -> DataFrame:
    """Segment listeners by dominant mood and rank the most played songs in each segment."""
    audiences = materialize(
        dominant_moods(mood_plays(logs, songs)).withColumnRenamed(
            "mood", "dominant_mood"
        )
    )
    audience_sizes = audiences.groupBy("dominant_mood").agg(
        F.count("*").alias("audience_size")
    )
    plays = join_skewed(
        filter_not_null(logs, "user_id", "song_id").select("user_id", "song_id"),
        audiences,
        "user_id",
    )
    counts = count_song_plays(plays, songs, ["dominant_mood"])
    ranked = top_n_per_group(
        counts,
        ["dominant_mood"],
        desc_with_tie_breakers("play_count", "song_id"),
        length,
    )
    return join_null_safe(
        ranked.select("dominant_mood", "rank", "song_id", "play_count"),
        audience_sizes,
        ["dominant_mood"],
    )


def compute_popularity_curve(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Rank all catalog songs by play count and compute the cumulative share of plays at each rank."""
    play_counts = logs.groupBy("song_id").agg(F.count("*").alias("play_count"))
    catalog_counts = (
        filter_not_null(songs, "song_id")
        .select("song_id")
        .distinct()
        .join(play_counts, "song_id", "left")
        .fillna(0)
    )
    running_total_exprs = {"rank": F.lit(1), "plays_so_far": F.col("play_count")}
    ranked = with_running_totals(
        catalog_counts,
        running_total_exprs,
        desc_with_tie_breakers("play_count", "song_id"),
    )
    share = F.try_divide("plays_so_far", ranked.agg(F.sum("play_count")).scalar())
    return ranked.select(
        "song_id", "play_count", "rank", share.alias("cumulative_share")
    )


def genre_charts_this_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten most played songs per genre over the last seven days."""
    return build_genre_charts(
        read_logs(spark, data_dir), read_songs(spark, data_dir), as_of
    )


def weekly_chart_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill the rolling seven-day top ten for every past day, with each song's previous-day rank."""
    first_chart_date = as_of - (LOGGED_WEEKS - 1) * WEEK
    return daily_charts(
        read_logs(spark, data_dir), read_songs(spark, data_dir), first_chart_date, as_of
    )


def trending_songs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 100 songs with the largest week-over-week gain in plays."""
    return get_trending_songs(read_logs(spark, data_dir), as_of)


def mood_audience_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs among the listeners of each dominant mood."""
    return build_audience_charts(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )


def song_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full catalog to show how plays are distributed between hits and the long tail."""
    return compute_popularity_curve(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )
