"""Streaming ingestion of plays: catalog enrichment and deduplication of re-sent messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.times import parse_timestamp
from earshot.operators.joins import join_skewed
from earshot.operators.plays import filter_not_null
from earshot.sources import schemas
from earshot.sources.storage import output_path
from earshot.sources.tables import read_songs
from earshot.streaming.feed import (
    read_feed_table_stream,
    read_batches,
    start,
    start_append_query,
    pre_deduplicate,
    filter_on_time,
    with_watermark,
    write_batch,
)

# Devices may resend a play for up to this long; older messages are dropped.
MAX_RESEND_DELAY = timedelta(days=7)

_ENRICHED_SCHEMA = (
    "message_id LONG, song_id STRING, user_id STRING, timestamp TIMESTAMP, duration_sec INT, "
    "title STRING, artist STRING, genre STRING, mood STRING"
)
_DISTINCT_PLAYS_SCHEMA = (
    "user_id STRING, song_id STRING, played_at TIMESTAMP, duration_sec INT"
)


def start_enrichment_query(
    feed: DataFrame, songs: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each message to ``enriched`` with its song's metadata, or to ``unmatched`` unchanged."""
    catalog = filter_not_null(songs, "song_id").withColumn("is_cataloged", F.lit(True))

    def enrich_and_route(messages: DataFrame, batch_id: int) -> None:
        joined = join_skewed(messages, catalog, "song_id", "left").persist()
        played_at = parse_timestamp("timestamp").alias("timestamp")
        columns = (
            "message_id",
            "song_id",
            "user_id",
            played_at,
            "duration_sec",
            *schemas.SONG_ATTRIBUTES,
        )
        try:
            write_batch(
                joined.where("is_cataloged").select(*columns),
                f"{folder}/enriched",
                batch_id,
            )
            unmatched = joined.where(F.col("is_cataloged").isNull()).select(
                messages.columns
            )
            write_batch(unmatched, f"{folder}/unmatched", batch_id)
        finally:
            joined.unpersist()

    return start(
        feed.writeStream.foreachBatch(enrich_and_route), folder, trigger_interval
    )


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/enriched", _ENRICHED_SCHEMA)


def read_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/unmatched", schemas.FEED.toDDL())


def start_deduplication_query(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated plays to ``plays``. Each play is retained in state for as long as it can be re-sent."""
    plays = filter_on_time(feed, MAX_RESEND_DELAY).select(
        "user_id", "song_id", "played_at", "duration_sec"
    )
    deduplicated = with_watermark(
        pre_deduplicate(plays, plays.columns), MAX_RESEND_DELAY
    ).dropDuplicates()
    return start_append_query(deduplicated, folder, "plays", trigger_interval)


def read_distinct_plays(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DISTINCT_PLAYS_SCHEMA).parquet(f"{folder}/plays")


def stream_enriched_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the live feed with the catalog and write it exactly once, storing unmatched messages separately."""
    folder = output_path(spark, output_dir, "stream_enriched_plays")
    start_enrichment_query(
        read_feed_table_stream(spark, data_dir), read_songs(spark, data_dir), folder
    ).awaitTermination()
    return read_enriched(spark, folder)


def stream_dedupe_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the live feed so that plays re-sent by devices are written only once."""
    folder = output_path(spark, output_dir, "stream_dedupe_plays")
    start_deduplication_query(
        read_feed_table_stream(spark, data_dir), folder
    ).awaitTermination()
    return read_distinct_plays(spark, folder)
