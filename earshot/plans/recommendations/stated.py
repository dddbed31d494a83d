"""Song weights and daily mixes based on listeners' stated favorite genres and moods."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.taste_draws import (
    GENRE_WEIGHT,
    MOOD_WEIGHT,
    sample_weighted_songs,
    get_listener_buckets,
    bucket_songs_by_label,
    song_weight,
)
from earshot.sources.storage import materialize
from earshot.sources.tables import read_songs, read_tastes

MIX_LENGTH = 8


def compute_weight_classes(tastes: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the song count and per-song sampling probability for each listener and weight.

    Counts are derived from the listener's bucket sizes using the inclusion-exclusion principle.
    """
    total_count = _total_bucket_size()
    overlap_count = _total_bucket_size("genre", "mood")
    genre_count = _total_bucket_size("genre")
    mood_count = _total_bucket_size("mood")
    class_sizes = {
        1: total_count - genre_count - mood_count + overlap_count,
        MOOD_WEIGHT: mood_count - overlap_count,
        GENRE_WEIGHT: genre_count - overlap_count,
        GENRE_WEIGHT * MOOD_WEIGHT: overlap_count,
    }
    classes = [
        F.struct(F.lit(weight).alias("weight"), size.alias("song_count"))
        for weight, size in class_sizes.items()
    ]

    bucket_sizes = materialize(
        bucket_songs_by_label(songs).groupBy("shelf").agg(F.count("*").alias("size"))
    )
    listeners = (
        get_listener_buckets(tastes, bucket_sizes)
        .groupBy("user_id")
        .agg(
            F.array(classes).alias("classes"),
            F.sum(F.col("size") * F.col("extra")).alias("total_weight"),
        )
    )
    nonempty_classes = listeners.select(
        "user_id", F.inline("classes"), "total_weight"
    ).where(F.col("song_count") > 0)
    return nonempty_classes.withColumn(
        "song_probability", F.col("weight") / F.col("total_weight")
    ).drop("total_weight")


def _total_bucket_size(*labels: str) -> Column:
    """Sum the sizes of the buckets keyed by exactly these labels."""
    genre_condition, mood_condition = (
        F.col(f"shelf.{label}").isNotNull() == (label in labels)
        for label in ("genre", "mood")
    )
    return F.sum(F.when(genre_condition & mood_condition, F.col("size")).otherwise(0))


def generate_daily_mixes(
    tastes: DataFrame, songs: DataFrame, length: int = MIX_LENGTH, seed: int = 0
) -> DataFrame:
    """Sample ``length`` songs per listener with replacement, with probability proportional to song weight."""
    samples = sample_weighted_songs(tastes, songs, F.lit(length), seed)
    return samples.select("user_id", "slot", "song_id", song_weight().alias("weight"))


def taste_song_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each listener's stated favorites into song weights and sampling probabilities."""
    return compute_weight_classes(
        read_tastes(spark, data_dir), read_songs(spark, data_dir)
    )


def taste_weighted_playlists(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample a mix of eight songs per listener, weighted toward their stated favorites."""
    return generate_daily_mixes(
        read_tastes(spark, data_dir), read_songs(spark, data_dir), seed=seed
    )
