"""Cluster listeners into segments by genre distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.joins import join_skewed
from earshot.operators.ordering import with_row_index
from earshot.operators.plays import filter_not_null
from earshot.plans.core.reports import count_genre_plays
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs

SEGMENT_COUNT = 8
MIN_PLAYS = 20


def build_genre_share_vectors(
    logs: DataFrame, songs: DataFrame, min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Return ``mix``, an array of play shares by genre, for each listener with at least ``min_plays`` plays."""
    songs_with_genre = filter_not_null(songs, "genre")
    genres = with_row_index(
        songs_with_genre.select("genre").distinct(), "place", ["genre"]
    )
    counts = join_skewed(
        count_genre_plays(filter_not_null(logs, "user_id"), songs_with_genre),
        genres,
        "genre",
        like=songs_with_genre,
    )
    listeners = counts.groupBy("user_id").agg(
        F.sum("play_count").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("place", "play_count"))).alias(
            "plays"
        ),
    )
    genre_indices = F.sequence(F.lit(0).cast("long"), F.lit(genres.count() - 1))
    genre_shares = F.transform(
        genre_indices,
        lambda index: F.coalesce(F.try_element_at("plays", index), F.lit(0))
        / F.col("total"),
    )
    eligible_listeners = listeners.where(F.col("total") >= min_plays)
    return eligible_listeners.select(
        "user_id", F.col("total").alias("play_count"), genre_shares.alias("mix")
    )


def cluster_listeners(
    genre_vectors: DataFrame, num_segments: int = SEGMENT_COUNT, seed: int = 0
) -> DataFrame:
    """Return each listener's k-means ``segment`` and Euclidean ``distance`` to its centroid."""
    points = materialize(genre_vectors).withColumn("features", array_to_vector("mix"))
    if points.isEmpty():
        return points.select(
            "user_id",
            "play_count",
            F.lit(0).alias("segment"),
            F.lit(0.0).alias("distance"),
        )
    assignments = (
        KMeans(k=num_segments, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment")
        .fit(points)
        .transform(points)
    )

    # The model's centers predate the final assignment, so recompute the centroids (one row per segment).
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("center")
    )
    squared_diffs = F.zip_with("mix", "center", lambda share, mean: (share - mean) ** 2)
    distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    ).alias("distance")
    return assignments.join(F.broadcast(centroids), "segment").select(
        "user_id", "play_count", "segment", distance
    )


def listener_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster listeners into eight segments by genre distribution."""
    return cluster_listeners(
        build_genre_share_vectors(
            read_logs(spark, data_dir), read_songs(spark, data_dir)
        ),
        seed=seed,
    )
