"""Audience, engagement and listening time metrics by song, artist, genre and mood."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.times import utc_date, utc_hour
from earshot.operators.joins import join_null_safe, join_skewed
from earshot.operators.plays import (
    SKIP_THRESHOLD_SEC,
    count_plays,
    duration_aggregates,
    filter_not_null,
    join_song_labels,
    count_song_labels,
    filter_by_play_time,
    with_share,
)
from earshot.sources.tables import read_logs, read_songs


def compute_artist_audiences(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each artist's play, listener and played song counts, total listening time and most played song."""
    per_song = logs.groupBy("song_id").agg(
        F.count("*").alias("plays"), F.sum("duration_sec").alias("seconds")
    )
    artist_songs = join_skewed(
        count_song_labels(songs, "artist"), per_song, "song_id", like=songs
    )
    song_plays = F.col("plays") * F.col("copies")
    totals = artist_songs.groupBy("artist").agg(
        F.sum(song_plays).alias("play_count"),
        F.count("*").alias("song_count"),
        F.coalesce(F.sum(F.col("seconds") * F.col("copies")), F.lit(0)).alias(
            "total_sec"
        ),
        F.min_by("song_id", F.struct(-song_plays, "song_id")).alias("top_song_id"),
    )
    plays = join_song_labels(logs.select("user_id", "song_id"), songs, "artist")
    listener_counts = plays.groupBy("artist").agg(
        F.count_distinct("user_id").alias("listener_count")
    )
    report = join_null_safe(totals, listener_counts, ["artist"])
    return report.select(
        "artist",
        "play_count",
        "listener_count",
        "song_count",
        "total_sec",
        "top_song_id",
    )


def compute_label_totals(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute totals over a cube of genre and mood. ``grain`` distinguishes subtotals from null labels."""
    plays = join_song_labels(
        logs.select("user_id", "song_id", "duration_sec"), songs, "genre", "mood"
    )
    # Pre-aggregate by listener so the cube does not expand every play into four rows.
    per_listener = plays.groupBy("genre", "mood", "user_id").agg(*duration_aggregates())
    grains = F.lit(["genre_mood", "genre", "mood", "all"])
    totals = per_listener.cube("genre", "mood").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("plays").alias("play_count"),
        F.count_distinct("user_id").alias("listener_count"),
        (F.sum("seconds") / F.sum("timed_plays")).alias("avg_duration_sec"),
    )
    return totals.select(
        "grain", "genre", "mood", "play_count", "listener_count", "avg_duration_sec"
    )


def count_hourly_mood_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays per weekday (1 is Monday), UTC hour and mood, with each mood's share of that hour.

    If the catalog is too large to broadcast, every play is shuffled, so plays carry only the hour of the week and
    use a hash join to avoid a sort. Hot keys are detected on the raw log, which avoids parsing timestamps.
    """
    plays = filter_by_play_time(logs).withColumn(
        "hour_of_week", F.weekday(utc_date("played_at")) * 24 + utc_hour("played_at")
    )
    counts = count_plays(
        plays,
        songs,
        ["hour_of_week"],
        "mood",
        like=filter_not_null(logs, "song_id"),
        hashed=True,
    )
    return with_share(counts, ["hour_of_week"]).select(
        (F.floor(F.col("hour_of_week") / 24) + 1).cast("int").alias("weekday"),
        (F.col("hour_of_week") % 24).alias("hour_of_day"),
        "mood",
        "play_count",
        "share",
    )


def compute_song_engagement(logs: DataFrame) -> DataFrame:
    """Return the skip rate, exact median duration, listener count and repeat listener count per song.

    The median is computed from a histogram, so even a popular song needs only one row per distinct duration.
    """
    plays = filter_not_null(logs, "song_id").where(F.col("duration_sec") >= 0)
    histogram = plays.groupBy("song_id", "duration_sec").agg(
        F.count("*").alias("plays")
    )
    song_window = Window.partitionBy("song_id")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("plays").over(song_window.orderBy("duration_sec")),
            "total": F.sum("plays").over(song_window),
        }
    )
    lower_median = F.min(
        F.when(2 * F.col("up_to") >= F.col("total"), F.col("duration_sec"))
    )
    upper_median = F.min(
        F.when(2 * F.col("up_to") > F.col("total"), F.col("duration_sec"))
    )
    skip_count = F.sum(
        F.when(F.col("duration_sec") < SKIP_THRESHOLD_SEC, F.col("plays")).otherwise(0)
    )
    duration_stats = cumulative.groupBy("song_id").agg(
        F.sum("plays").alias("play_count"),
        (skip_count / F.sum("plays")).alias("skip_rate"),
        (lower_median / 2 + upper_median / 2).alias("median_sec"),
    )

    per_listener = plays.groupBy("song_id", "user_id").agg(
        F.count("user_id").alias("plays")
    )
    listener_counts = per_listener.groupBy("song_id").agg(
        F.count("user_id").alias("listener_count"),
        F.count_if(F.col("plays") > 1).alias("repeat_listeners"),
    )
    return duration_stats.join(listener_counts, "song_id")


def find_unplayed_songs(songs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the distinct catalog rows of songs that do not appear in the log."""
    played_ids = filter_not_null(logs, "song_id").select("song_id").distinct()
    return join_skewed(
        filter_not_null(songs, "song_id"), played_ids, "song_id", "left_anti"
    ).distinct()


def artist_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays, listeners, listening time and the top song for each artist."""
    return compute_artist_audiences(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )


def genre_mood_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays, listeners and mean listening time by genre and mood, with subtotals and a grand total."""
    return compute_label_totals(read_logs(spark, data_dir), read_songs(spark, data_dir))


def mood_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays by weekday, hour and mood."""
    return count_hourly_mood_plays(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )


def song_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report song engagement metrics that, unlike the mean, are robust to outliers."""
    return compute_song_engagement(read_logs(spark, data_dir))


def unplayed_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalog songs that have never been played."""
    return find_unplayed_songs(read_songs(spark, data_dir), read_logs(spark, data_dir))
