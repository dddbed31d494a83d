"""Weighted song sampling from listener preferences, without computing a weight per listener-song pair.

A song has a base weight of 1, multiplied by 3 for a favorite genre and by 2 for a favorite mood. This expands
to a sum over label buckets (the ``shelf`` column): 1 for the whole catalog, 2 for each favorite genre, 1 for
each favorite mood, and 2 for each combination of the two. Sampling therefore takes two stages: pick one of the
listener's few buckets by weight, then pick a song uniformly from it.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.draws import random_int_below, random_bits
from earshot.functions.text import has_label
from earshot.operators.joins import broadcast_if_fits, fits_broadcast, join_skewed
from earshot.operators.ordering import with_row_index
from earshot.operators.plays import filter_not_null
from earshot.sources.storage import materialize

GENRE_WEIGHT = 3
MOOD_WEIGHT = 2

# Per-task targets for the number of samples drawn and the number of song index rows they are joined to.
DRAWS_PER_TASK = 4_000_000
POSITIONS_PER_TASK = 250_000

_FAVORITE_COLUMNS = ("fav_genres", "fav_moods")


def song_weight() -> Column:
    """Return the sampling weight of a row's ``genre`` and ``mood`` given its ``fav_genres`` and ``fav_moods``."""
    genre_weight = F.when(has_label("fav_genres", "genre"), GENRE_WEIGHT).otherwise(1)
    return genre_weight * F.when(has_label("fav_moods", "mood"), MOOD_WEIGHT).otherwise(
        1
    )


def explode_label_buckets(df: DataFrame, genres: Column, moods: Column) -> DataFrame:
    """Explode each row into one per genre-mood bucket (``shelf``). A null label in a bucket is a wildcard."""

    def explode_with_wildcard(labels: Column) -> Column:
        empty_array = F.array().cast("array<string>")
        return F.explode(
            F.array_union(
                F.coalesce(labels, empty_array), F.array(F.lit(None).cast("string"))
            )
        )

    exploded = df.withColumn("_genre", explode_with_wildcard(genres)).withColumn(
        "_mood", explode_with_wildcard(moods)
    )
    bucket = F.struct(F.col("_genre").alias("genre"), F.col("_mood").alias("mood"))
    return exploded.select(*df.columns, bucket.alias("shelf"))


def bucket_songs_by_label(songs: DataFrame) -> DataFrame:
    """Explode each catalog row with a non-null id into its label buckets, of which there are at most four."""
    return explode_label_buckets(
        filter_not_null(songs, "song_id").select("song_id", "genre", "mood"),
        F.array("genre"),
        F.array("mood"),
    )


def get_listener_buckets(preferences: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join listeners to their materialized ``buckets``, adding the ``extra`` weight that each gives its songs."""
    listener_buckets = explode_label_buckets(
        preferences, F.col("fav_genres"), F.col("fav_moods")
    ).select("user_id", "shelf")
    genre_weight = F.when(F.col("shelf.genre").isNull(), 1).otherwise(GENRE_WEIGHT - 1)
    mood_weight = F.when(F.col("shelf.mood").isNull(), 1).otherwise(MOOD_WEIGHT - 1)
    # Spark estimates the listener side from its file size before the explode, and might broadcast it without a hint.
    lookup = (
        F.broadcast(buckets)
        if fits_broadcast(buckets)
        else buckets.hint("shuffle_hash")
    )
    return join_skewed(listener_buckets, lookup, "shelf").withColumn(
        "extra", genre_weight * mood_weight
    )


def sample_weighted_songs(
    preferences: DataFrame, songs: DataFrame, num_samples: Column, seed: int
) -> DataFrame:
    """Draw ``num_samples`` independent weighted samples per listener, with replacement.

    Returns ``user_id``, the listener's favorites as sorted sets, a one-based ``slot``, and the song's id, genre and mood.
    Results depend on the seed and the data, not on row order. Samples far outnumber the input rows, so they are never
    materialized and are shuffled at most once, with a surrogate key in place of the favorites.
    """
    song_index = with_row_index(
        bucket_songs_by_label(songs), "position", ["shelf", "song_id", "genre", "mood"]
    )
    buckets = materialize(
        song_index.groupBy("shelf").agg(
            F.min("position").alias("start"), F.count("*").alias("size")
        )
    )

    normalized = preferences.where(num_samples > 0).select(
        "user_id",
        num_samples.cast("int").alias("draws"),
        *map(_to_sorted_set, _FAVORITE_COLUMNS),
    )
    favorites = materialize(
        normalized.select(*_FAVORITE_COLUMNS)
        .distinct()
        .withColumn("taste", F.monotonically_increasing_id())
    )
    keyed_listeners = join_skewed(
        normalized, favorites.hint("shuffle_hash"), _FAVORITE_COLUMNS
    ).drop(*_FAVORITE_COLUMNS)

    (total_samples,) = normalized.agg(F.sum("draws")).first()
    num_positions = song_index.count()
    num_cores = preferences.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores,
        math.ceil((total_samples or 0) / DRAWS_PER_TASK),
        math.ceil(num_positions / POSITIONS_PER_TASK),
    )
    cumulative_weights = _build_cumulative_weights(
        get_listener_buckets(preferences, buckets).repartition(
            num_partitions, "user_id"
        )
    )
    listeners = cumulative_weights.join(
        keyed_listeners.repartition(num_partitions, "user_id").hint("shuffle_hash"),
        "user_id",
    )
    slots = listeners.withColumn("slot", F.explode(F.sequence(F.lit(1), "draws")))
    random_draws = slots.withColumn(
        "ticket",
        random_int_below(
            random_bits(seed, "shelf", "user_id", "slot"), F.col("total_weight")
        ),
    )
    sampled_buckets = random_draws.select("*", F.inline("wheel")).where(
        F.col("ticket").between(F.col("first"), F.col("last"))
    )

    position = F.col("start") + random_int_below(
        random_bits(seed, "song", "user_id", "slot"), F.col("size")
    )
    sampled_positions = sampled_buckets.select(
        "user_id", "taste", "slot", position.alias("position")
    )
    if num_positions <= POSITIONS_PER_TASK:
        sampled_songs = sampled_positions.join(F.broadcast(song_index), "position")
    else:
        # A shuffle hash join streams the samples, whereas a sort-merge join would sort and spill them.
        lookup = song_index.repartition(num_partitions, "position").hint("shuffle_hash")
        sampled_songs = sampled_positions.repartition(num_partitions, "position").join(
            lookup, "position"
        )
    with_favorites = sampled_songs.join(broadcast_if_fits(favorites), "taste")
    return with_favorites.select(
        "user_id", *_FAVORITE_COLUMNS, "slot", "song_id", "genre", "mood"
    )


def _to_sorted_set(labels: str) -> Column:
    label_array = F.coalesce(labels, F.array().cast("array<string>"))
    return F.sort_array(F.array_distinct(label_array)).alias(labels)


def _build_cumulative_weights(buckets: DataFrame) -> DataFrame:
    """Collect each listener's cumulative bucket weight ranges into ``wheel``, for roulette wheel selection."""
    weight = F.col("size") * F.col("extra")
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy("user_id").orderBy("start")
    )
    bounds = {"first": cumulative_weight - weight, "last": cumulative_weight - 1}
    with_bounds = buckets.withColumns(bounds)
    weight_ranges = F.collect_list(F.struct("first", "last", "start", "size"))
    return with_bounds.groupBy("user_id").agg(
        weight_ranges.alias("wheel"), F.sum(weight).alias("total_weight")
    )
