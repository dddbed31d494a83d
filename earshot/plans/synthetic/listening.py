"""Synthetic listener tastes, and play logs weighted toward those tastes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.draws import between, sample_distinct_ints, random_bits, normal
from earshot.functions.times import DAY_SEC, format_timestamp, instant
from earshot.operators.joins import join_skewed
from earshot.operators.plays import filter_not_null
from earshot.operators.taste_draws import sample_weighted_songs, song_weight
from earshot.period import AS_OF
from earshot.plans.synthetic.catalog import (
    GENRES,
    MOODS,
    generate_songs,
    generate_sequential_ids,
    index_labels,
)
from earshot.sources.csv_files import write_csv
from earshot.sources.tables import read_logs, read_songs, read_tastes

FAVORITES_PER_KIND = 3

# Default size of a generated dataset.
SONG_COUNT = 500
LISTENER_COUNT = 100
DAY_COUNT = 30
PLAYS_PER_DAY = 8

# Min and max play duration in seconds, for songs in a favorite genre or mood and for all other songs.
FAVORITE_DURATION_RANGE_SEC = (180, 300)
OTHER_DURATION_RANGE_SEC = (30, 300)


def generate_tastes(listeners: DataFrame, songs: DataFrame, seed: int = 0) -> DataFrame:
    """Sample three distinct favorite genres and moods from the catalog for each ``user_id``."""
    tastes = listeners.select("user_id")
    for label_col in ("genre", "mood"):
        labels = index_labels(songs, label_col)
        sampled_positions = sample_distinct_ints(
            random_bits(seed, label_col, "user_id"),
            F.lit(labels.count()),
            FAVORITES_PER_KIND,
        )
        sampled_labels = join_skewed(
            listeners.select("user_id", F.explode(sampled_positions).alias("position")),
            labels,
            "position",
        )
        favorites = sampled_labels.groupBy("user_id").agg(
            F.sort_array(F.collect_list(label_col)).alias(f"fav_{label_col}s")
        )
        tastes = tastes.join(favorites, "user_id", "left")
    return tastes


def generate_plays(
    tastes: DataFrame,
    songs: DataFrame,
    end: datetime,
    days: int = DAY_COUNT,
    plays_per_day: float = PLAYS_PER_DAY,
    seed: int = 0,
) -> DataFrame:
    """Generate a play log for the ``days`` up to ``end``, in the raw format reported by devices.

    Play counts per listener are normally distributed, with a standard deviation of a quarter of the
    mean and a minimum of 1. Songs are sampled with weights based on the listener's tastes, timestamps
    are sampled uniformly, and favorites are played for longer.
    """
    mean_plays = days * plays_per_day
    play_count = F.greatest(
        normal(random_bits(seed, "plays", "user_id"), mean_plays, mean_plays / 4).cast(
            "int"
        ),
        F.lit(1),
    )
    plays = sample_weighted_songs(tastes, songs, play_count, seed)

    seconds_ago = between(
        random_bits(seed, "time", "user_id", "slot"), 0, days * DAY_SEC
    )
    played_at = F.timestamp_seconds(F.unix_seconds(instant(end)) - seconds_ago)
    duration_bits = random_bits(seed, "duration", "user_id", "slot")
    duration = F.when(
        song_weight() > 1, between(duration_bits, *FAVORITE_DURATION_RANGE_SEC)
    ).otherwise(between(duration_bits, *OTHER_DURATION_RANGE_SEC))
    formatted_timestamp = format_timestamp(played_at).alias("timestamp")
    return plays.select(
        "user_id",
        "song_id",
        formatted_timestamp,
        duration.cast("int").alias("duration_sec"),
    )


def generate_inputs(
    spark: SparkSession,
    output_dir: str,
    end: datetime,
    songs: int = SONG_COUNT,
    listeners: int = LISTENER_COUNT,
    days: int = DAY_COUNT,
    plays_per_day: float = PLAYS_PER_DAY,
    seed: int = 0,
    genres: Sequence[str] = GENRES,
    moods: Sequence[str] = MOODS,
) -> None:
    """Write ``songs_metadata.csv`` and ``listening_logs.csv`` under ``folder``, ready for the batch job."""
    catalog = generate_songs(spark, songs, seed, genres, moods)
    tastes = generate_tastes(
        generate_sequential_ids(spark, listeners, "user_id", "U"), catalog, seed
    )
    write_csv(catalog, f"{output_dir}/songs_metadata.csv")
    write_csv(
        generate_plays(tastes, catalog, end, days, plays_per_day, seed),
        f"{output_dir}/listening_logs.csv",
    )


def synthetic_tastes(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate tastes for every listener in the log, for test systems that must not access the real ones."""
    listeners = (
        filter_not_null(read_logs(spark, data_dir), "user_id")
        .select("user_id")
        .distinct()
    )
    return generate_tastes(listeners, read_songs(spark, data_dir), seed)


def synthetic_plays(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, seed: int = 0
) -> DataFrame:
    """Generate a 30-day play log for load testing from the real catalog and the listeners with stated tastes."""
    return generate_plays(
        read_tastes(spark, data_dir), read_songs(spark, data_dir), as_of, seed=seed
    )
