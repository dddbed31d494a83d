"""Synthetic song catalog generation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.draws import random_int_below, random_bits, random_choice
from earshot.functions.text import format_padded_id
from earshot.operators.joins import join_skewed
from earshot.operators.ordering import with_row_index
from earshot.operators.plays import filter_not_null
from earshot.sources.tables import read_songs

# Default labels for a generated catalog. The offers report requires Happy and Sad.
GENRES = (
    "Ambient",
    "Bluegrass",
    "Cumbia",
    "Disco",
    "Gospel",
    "Reggae",
    "Soul",
    "Techno",
)
MOODS = ("Calm", "Festive", "Fierce", "Happy", "Playful", "Sad")

# Word lists for synthetic names. Titles are "<adjective> <noun>" and artists are "<place> <group>".
ADJECTIVES = tuple(
    "Amber Bitter Borrowed Broken Burning Copper Distant Early Faded Frozen Gentle Hidden "
    "Hollow Little Lucky Narrow Northern Paper Restless Rusty Silver Slow Velvet Wild".split()
)
NOUNS = tuple(
    "Anchor Avenue Bridge Candle Compass Engine Feather Garden Harbor Island "
    "Lantern Letter Meadow Mirror Orchard Promise Signal Station Thunder Window".split()
)
ARTISTS = tuple(
    f"{place} {group}"
    for place in ("Attic", "Canal", "Dockside", "Hilltop", "Subway")
    for group in ("Brothers", "Choir", "Quartet", "Sisters")
)

TITLE_COUNT = len(ADJECTIVES) * len(NOUNS)


def generate_sequential_ids(
    spark: SparkSession, count: int, id_col: str, prefix: str
) -> DataFrame:
    """Generate ``count`` padded ids starting at 1, each with a zero-based ``position``."""
    return spark.range(count).select(
        format_padded_id(prefix, F.col("id") + 1).alias(id_col),
        F.col("id").alias("position"),
    )


def index_labels(songs: DataFrame, label_col: str) -> DataFrame:
    """Return the distinct non-null values of ``label_col``, each with a zero-based ``position``."""
    return with_row_index(
        filter_not_null(songs, label_col).select(label_col).distinct(),
        "position",
        [label_col],
    )


def generate_titles_and_artists(indexed_songs: DataFrame, seed: int = 0) -> DataFrame:
    """Generate a title and artist for each ``song_id``. Expects contiguous ``position`` values.

    Titles are unique. Base titles are assigned in permuted order, and once they are exhausted,
    the song's position is appended as a suffix. Artists are sampled uniformly.
    """
    artist = random_choice(random_bits(seed, "artist", "song_id"), ARTISTS)
    return indexed_songs.select(
        "song_id",
        _generate_title(F.col("position"), seed).alias("title"),
        artist.alias("artist"),
    )


def _generate_title(position: Column, seed: int) -> Column:
    # A stride coprime with TITLE_COUNT cycles through every title before repeating.
    stride = next(
        step
        for step in range(TITLE_COUNT * 5 // 8, 2 * TITLE_COUNT)
        if math.gcd(step, TITLE_COUNT) == 1
    )
    title_index = (
        position * stride + random_int_below(random_bits(seed, "title"), TITLE_COUNT)
    ) % TITLE_COUNT
    suffix = F.when(position >= TITLE_COUNT, position.cast("string"))
    return F.concat_ws(
        " ",
        random_choice(title_index, ADJECTIVES),
        random_choice(F.floor(title_index / len(ADJECTIVES)), NOUNS),
        suffix,
    )


def generate_songs(
    spark: SparkSession,
    count: int,
    seed: int = 0,
    genres: Sequence[str] = GENRES,
    moods: Sequence[str] = MOODS,
) -> DataFrame:
    """Generate ``count`` songs with ids starting at S0001 and uniformly sampled genres and moods."""
    labels = {"genre": tuple(genres), "mood": tuple(moods)}
    label_exprs = {
        label_col: random_choice(random_bits(seed, label_col, "song_id"), values)
        for label_col, values in labels.items()
    }
    return generate_titles_and_artists(
        generate_sequential_ids(spark, count, "song_id", "S"), seed
    ).withColumns(label_exprs)


def generate_replacement_songs(songs: DataFrame, seed: int = 0) -> DataFrame:
    """Generate a title and artist per song id, sampling genre and mood uniformly from the catalog's distinct values."""
    song_ids = filter_not_null(songs, "song_id").select("song_id").distinct()
    synthetic_songs = base_songs = generate_titles_and_artists(
        with_row_index(song_ids, "position", ["song_id"]), seed
    )
    for label_col in ("genre", "mood"):
        labels = index_labels(songs, label_col)
        random_join_key = {
            "position": random_int_below(
                random_bits(seed, label_col, "song_id"), labels.count() or 1
            )
        }
        labeled_songs = join_skewed(
            synthetic_songs.withColumns(random_join_key),
            labels,
            "position",
            "left",
            like=base_songs.withColumns(random_join_key),
        )
        synthetic_songs = labeled_songs.drop("position")
    return synthetic_songs


def synthetic_catalog(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a catalog with the original song ids and synthetic metadata, to share with test systems."""
    return generate_replacement_songs(read_songs(spark, data_dir), seed)
