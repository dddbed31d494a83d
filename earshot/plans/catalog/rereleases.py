"""Detect songs listed under multiple catalog ids, which splits their play counts in the charts."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.text import normalize_text
from earshot.operators.joins import join_skewed
from earshot.operators.plays import deduplicate_songs
from earshot.sources.storage import materialize
from earshot.sources.tables import read_logs, read_songs

_MATCH_COLUMNS = ["title", "artist"]


def find_rereleases(songs: DataFrame, logs: DataFrame) -> DataFrame:
    """Find songs that share a title and artist, using the most played in each group as the canonical song.

    Matching ignores surrounding spaces, case and Unicode form. Songs missing a title or artist are excluded.
    """
    valid_songs = deduplicate_songs(songs).where(
        (F.trim("title") != "") & (F.trim("artist") != "")
    )
    play_counts = logs.groupBy("song_id").agg(F.count("*").alias("play_count"))
    normalized = valid_songs.select(
        "song_id",
        *(_normalize_nfc(normalize_text(name)).alias(name) for name in _MATCH_COLUMNS)
    )
    with_counts = materialize(normalized.join(play_counts, "song_id", "left").fillna(0))
    groups = with_counts.groupBy(_MATCH_COLUMNS).agg(
        F.min_by("song_id", F.struct(-F.col("play_count"), "song_id")).alias(
            "main_song_id"
        ),
        F.count("*").alias("group_size"),
        F.sum("play_count").alias("group_plays"),
    )
    rereleases = join_skewed(
        with_counts, groups.where(F.col("group_size") > 1), _MATCH_COLUMNS
    )
    return rereleases.select(
        "song_id", "main_song_id", "play_count", "group_size", "group_plays"
    )


def _normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this; the UDF runs on catalog rows only, never plays."""

    @F.pandas_udf("string")
    def nfc_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return nfc_udf(text)


def song_rereleases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs listed under multiple catalog ids, and map each id to a canonical one."""
    return find_rereleases(read_songs(spark, data_dir), read_logs(spark, data_dir))
