"""Sequential IDs for listeners and songs, and disambiguated display titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.text import format_padded_id
from earshot.operators.joins import join_skewed
from earshot.operators.ordering import with_row_index
from earshot.operators.plays import filter_not_null
from earshot.sources.tables import read_logs, read_songs


def padded_ids(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Assign sequential zero-padded IDs, starting at 1, to the sorted distinct non-null values of ``column``."""
    ids = (
        filter_not_null(df, column).select(F.col(column).alias("source_id")).distinct()
    )
    id_number = F.col("position") + 1
    return with_row_index(ids, "position", ["source_id"]).select(
        "source_id",
        id_number.alias("id_number"),
        format_padded_id(prefix, id_number).alias("padded_id"),
    )


def with_display_titles(songs: DataFrame) -> DataFrame:
    """Add ``display_title``, appending ``position`` to every occurrence of a ``title`` except the first."""
    first_positions = (
        filter_not_null(songs, "title")
        .groupBy("title")
        .agg(F.min("position").alias("keeper"))
    )
    suffixed_title = F.concat("title", F.lit(" "), F.col("position").cast("string"))
    display_title = F.when(
        F.col("position") == F.col("keeper"), F.col("title")
    ).otherwise(suffixed_title)
    return (
        join_skewed(songs, first_positions, "title", "left")
        .withColumn("display_title", display_title)
        .drop("keeper")
    )


def build_display_titles(songs: DataFrame) -> DataFrame:
    """Return each song's minimum title and a display title disambiguated by row index in ``song_id`` order."""
    titles = (
        filter_not_null(songs, "song_id")
        .groupBy("song_id")
        .agg(F.min("title").alias("title"))
    )
    indexed_titles = with_row_index(titles, "position", ["song_id"])
    return with_display_titles(indexed_titles).select(
        "song_id", "title", "display_title"
    )


def assign_padded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive numbers and zero-padded IDs to all listeners and songs, for exports and models."""
    users = padded_ids(read_logs(spark, data_dir), "user_id", "U").select(
        F.lit("user").alias("kind"), "*"
    )
    songs = padded_ids(read_songs(spark, data_dir), "song_id", "S").select(
        F.lit("song").alias("kind"), "*"
    )
    return users.unionByName(songs)


def disambiguate_song_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate duplicate song titles with a numeric suffix."""
    return build_display_titles(read_songs(spark, data_dir))
