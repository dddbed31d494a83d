"""Streaming genre aggregations: per-user loyalty and hourly play counts.

Both are additive. Each micro-batch is reduced to partial sums that are merged into a stored table exactly once,
so neither job depends on message order or holds state in the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.times import HOUR_SEC, time_bucket
from earshot.operators.plays import filter_not_null, join_song_labels, with_play_time
from earshot.plans.core.reports import LOYALTY_THRESHOLD
from earshot.sources import schemas
from earshot.sources.merged_table import COMPACTION_INTERVAL, MergedTable
from earshot.sources.storage import output_path
from earshot.sources.tables import read_songs
from earshot.streaming.feed import (
    ALLOWED_LATENESS,
    merge_batch,
    read_feed_table_stream,
    read_batches,
    received_within,
    start,
    write_batch,
)

_LOYALTY_SCHEMA = (
    "user_id STRING, genre STRING, play_count LONG, loyalty_score DOUBLE, is_loyal BOOLEAN, "
    "genres ARRAY<STRUCT<genre: STRING, plays: LONG>>"
)
_HOURLY_SCHEMA = "hour_start TIMESTAMP, genre STRING, play_count LONG, total_sec LONG"


def loyalty_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the loyalty table: one row per user with their favorite genre, loyalty score and plays per genre."""
    return MergedTable(
        spark,
        f"{folder}/loyalty",
        _LOYALTY_SCHEMA,
        _score_listeners,
        COMPACTION_INTERVAL,
    )


def _score_listeners(rows: DataFrame) -> DataFrame:
    counts = (
        rows.select("user_id", F.inline("genres"))
        .groupBy("user_id", "genre")
        .agg(F.sum("plays").alias("plays"))
    )
    score = F.max("plays") / F.sum("plays")
    return counts.groupBy("user_id").agg(
        F.min_by(
            "genre", F.struct(-F.col("plays"), F.col("genre").isNull(), "genre")
        ).alias("genre"),
        F.max("plays").alias("play_count"),
        score.alias("loyalty_score"),
        (score > LOYALTY_THRESHOLD).alias("is_loyal"),
        F.collect_list(F.struct("genre", "plays")).alias("genres"),
    )


def start_loyalty_query(
    feed: DataFrame, songs: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates :func:`loyalty_table`. Messages are counted regardless of lateness."""
    table = loyalty_table(feed.sparkSession, folder)

    def merge_play_batch(messages: DataFrame, batch_id: int) -> None:
        plays = join_song_labels(messages, songs, "genre")
        genres = F.array(F.struct("genre", F.col("copies").alias("plays"))).alias(
            "genres"
        )
        merge_batch(table, batch_id, plays.select("user_id", genres))

    messages = filter_not_null(feed, "user_id").select("user_id", "song_id")
    return start(
        messages.writeStream.foreachBatch(merge_play_batch), folder, trigger_interval
    )


def hourly_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of play counts and listening time per UTC hour and genre, including the current hour."""
    return MergedTable(
        spark,
        f"{folder}/hours",
        _HOURLY_SCHEMA,
        _sum_hourly_totals,
        COMPACTION_INTERVAL,
    )


def _sum_hourly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "genre").agg(
        *(F.sum(name).alias(name) for name in ("play_count", "total_sec"))
    )


def start_hourly_query(
    feed: DataFrame, songs: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges on-time messages into :func:`hourly_table` and appends all others to ``late``."""
    table = hourly_table(feed.sparkSession, folder)

    def merge_play_batch(messages: DataFrame, batch_id: int) -> None:
        timestamped = with_play_time(messages)
        on_time = received_within(ALLOWED_LATENESS)
        write_batch(
            timestamped.where(~on_time).drop("played_at"), f"{folder}/late", batch_id
        )
        plays = join_song_labels(
            timestamped.where(on_time).select("song_id", "played_at", "duration_sec"),
            songs,
            "genre",
        )
        hourly_plays = plays.select(
            F.timestamp_seconds(time_bucket("played_at", HOUR_SEC) * HOUR_SEC).alias(
                "hour_start"
            ),
            "genre",
            F.col("copies").alias("play_count"),
            (F.coalesce("duration_sec", F.lit(0)) * F.col("copies")).alias("total_sec"),
        )
        merge_batch(table, batch_id, hourly_plays)

    return start(
        feed.writeStream.foreachBatch(merge_play_batch), folder, trigger_interval
    )


def read_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/late", schemas.FEED.toDDL())


def stream_genre_loyalty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each user's favorite genre and loyalty score as plays arrive."""
    folder = output_path(spark, output_dir, "stream_genre_loyalty")
    start_loyalty_query(
        read_feed_table_stream(spark, data_dir), read_songs(spark, data_dir), folder
    ).awaitTermination()
    table = loyalty_table(spark, folder)
    table.compact()
    return table.read().drop("genres")


def stream_hourly_genre_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streaming play counts and listening time by hour and genre, storing late messages separately."""
    folder = output_path(spark, output_dir, "stream_hourly_genre_plays")
    start_hourly_query(
        read_feed_table_stream(spark, data_dir), read_songs(spark, data_dir), folder
    ).awaitTermination()
    return hourly_table(spark, folder).read()
