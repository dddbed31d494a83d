"""Sketch-based estimates of distinct listeners, percentiles and heavy hitters.

Each task aggregates its rows into a bounded-size sketch, and only sketches are shuffled, so
popular songs and large genres do not cause skew.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import utc_date
from earshot.operators.plays import (
    enrich_plays,
    filter_not_null,
    join_song_labels,
    filter_by_play_time,
)
from earshot.sources.sinks import write_parquet
from earshot.sources.storage import materialize, output_path
from earshot.sources.tables import read_logs, read_songs

# HyperLogLog with 2^13 registers: at most 8 KB, a standard error of 1.2%, and far less for small sets.
LISTENER_SKETCH_BITS = 13
REACH_SPANS_DAYS = (7, 30)

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

HEAVY_HITTER_SHARE = 0.001

# Each merge group combines the sketches of this many tasks, so the number of groups scales with the input.
_TASKS_PER_MERGE_GROUP = 64


def _listener_sketch() -> Column:
    """Build an HLL sketch of user ids, hashing them first because the sketch would ignore empty strings."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), LISTENER_SKETCH_BITS)


def estimate_song_listeners(logs: DataFrame) -> DataFrame:
    """Return each song's exact play count and approximate distinct listener count."""
    approx_listeners = F.hll_sketch_estimate(_listener_sketch()).alias(
        "approx_listeners"
    )
    return (
        filter_not_null(logs, "user_id", "song_id")
        .groupBy("song_id")
        .agg(F.count("*").alias("play_count"), approx_listeners)
    )


def build_daily_genre_sketches(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Build one ``listeners`` HLL sketch per genre and date."""
    plays = filter_by_play_time(filter_not_null(logs, "user_id")).select(
        "user_id", "song_id", utc_date("played_at").alias("play_date")
    )
    genre_plays = join_song_labels(plays, filter_not_null(songs, "genre"), "genre")
    return genre_plays.groupBy("genre", "play_date").agg(
        _listener_sketch().alias("listeners")
    )


def estimate_rolling_reach(
    sketches: DataFrame, spans: tuple[int, ...] = REACH_SPANS_DAYS
) -> DataFrame:
    """Estimate distinct listeners over rolling windows ending at each row of :func:`build_daily_genre_sketches`."""
    age = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < span, F.col("listeners")))
        ).alias(f"listeners_{span}d")
        for span in spans
    )
    by_window_end = exploded.groupBy(
        "genre", F.date_add("play_date", age).alias("play_date")
    )
    return (
        by_window_end.agg(F.min(age).alias("age"), *estimates)
        .where(age == 0)
        .drop("age")
    )


def estimate_duration_percentiles(
    logs: DataFrame, songs: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate play duration percentiles per genre. Results are observed values, not interpolated."""
    plays = enrich_plays(
        filter_not_null(logs, "duration_sec").select("song_id", "duration_sec"),
        songs.select("song_id", "genre"),
    )
    estimates = F.percentile_approx(
        "duration_sec", [value / 100 for value in percentiles], PERCENTILE_ACCURACY
    )
    per_genre = plays.groupBy("genre").agg(
        F.count("*").alias("play_count"), estimates.alias("durations")
    )
    exploded = per_genre.select(
        "genre", "play_count", F.posexplode("durations").alias("place", "duration_sec")
    )
    percentile = F.get(F.lit(list(percentiles)), "place").alias("percentile")
    return exploded.select("genre", percentile, "play_count", "duration_sec")


def find_heavy_hitter_songs(
    logs: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every song with at least ``min_share`` of all plays, and none with less than half that share.

    Per-task Misra-Gries sketches are combined in merge groups, each of which emits its top-k songs.
    The combined error from sketching and top-k truncation is below a quarter of ``min_share``,
    so the threshold is set at three quarters of it.
    """
    top_k = F.lit(math.ceil(8 / min_share))
    max_items_tracked = F.lit(math.ceil(32 / min_share))
    top_songs = F.call_function(
        "approx_top_k", F.col("song_id"), top_k, max_items_tracked
    )
    by_merge_group = filter_not_null(logs, "song_id").groupBy(
        F.floor(F.spark_partition_id() / _TASKS_PER_MERGE_GROUP).alias("lane")
    )
    merge_groups = materialize(
        by_merge_group.agg(top_songs.alias("leaders"), F.count("*").alias("lane_plays"))
    )

    estimates = merge_groups.select(F.inline("leaders").alias("song_id", "plays"))
    per_song = estimates.groupBy("song_id").agg(F.sum("plays").alias("approx_plays"))
    with_total = per_song.withColumn(
        "total_plays", merge_groups.agg(F.sum("lane_plays")).scalar()
    )
    return with_total.where(
        F.col("approx_plays") >= 0.75 * min_share * F.col("total_plays")
    )


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique listeners per song without an exact distinct count."""
    return estimate_song_listeners(read_logs(spark, data_dir))


def approx_rolling_genre_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sketch per genre and day, and estimate weekly and monthly reach from the sketches alone."""
    sketches = build_daily_genre_sketches(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )
    return estimate_rolling_reach(
        write_parquet(
            sketches, output_path(spark, output_dir, "genre_listener_sketches")
        )
    )


def approx_listen_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of listening time per genre."""
    return estimate_duration_percentiles(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs that account for at least 0.1% of all plays, without computing a count for every song."""
    return find_heavy_hitter_songs(read_logs(spark, data_dir))
