"""Listening sessions built from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.operators.plays import filter_not_null
from earshot.operators.sequences import SESSION_GAP_SEC
from earshot.session import settings
from earshot.sources.storage import output_path
from earshot.streaming.feed import (
    ALLOWED_LATENESS,
    checkpoint_path,
    read_feed_table_stream,
    start_append_query,
    filter_on_time,
    with_watermark,
)

_SESSIONS_SCHEMA = "user_id STRING, first_played TIMESTAMP, last_played TIMESTAMP, play_count LONG, total_sec LONG"

# Merge each partition's plays into sessions before the shuffle, so a hot key (a shared account) shuffles few rows.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True
}


def start_sessions_query(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each session to ``closed`` once no on-time play can extend it or merge it with another."""
    plays = with_watermark(
        filter_on_time(filter_not_null(feed, "user_id"), ALLOWED_LATENESS),
        ALLOWED_LATENESS,
    )
    sessions = plays.groupBy(
        "user_id", F.session_window("played_at", f"{SESSION_GAP_SEC} seconds")
    ).agg(
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
        F.count("*").alias("play_count"),
        F.sum(F.coalesce("duration_sec", F.lit(0))).alias("total_sec"),
    )
    with settings(feed.sparkSession, _LOCAL_SESSION_MERGE_SETTINGS):
        return start_append_query(
            sessions.drop("session_window"), folder, "closed", trigger_interval
        )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sessions: closed sessions from storage and open sessions from the query's state store."""
    closed = spark.read.schema(_SESSIONS_SCHEMA).parquet(f"{folder}/closed")
    state = spark.read.format("statestore").load(checkpoint_path(folder))
    # The state value ends with one buffer per aggregate, in order. Select by position: the names are Spark internals.
    buffer_columns = state.select("value.*").columns[1 - len(closed.columns) :]
    open_sessions = state.select(
        "key.user_id", *(F.col("value")[name] for name in buffer_columns)
    ).toDF(*closed.columns)
    # A session briefly appears in both sources between a batch's write and its commit.
    return closed.unionByName(
        open_sessions.join(closed, ["user_id", "first_played"], "left_anti")
    )


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build listening sessions from the live feed, merging them when delayed plays close a gap."""
    folder = output_path(spark, output_dir, "stream_listening_sessions")
    start_sessions_query(
        read_feed_table_stream(spark, data_dir), folder
    ).awaitTermination()
    return read_sessions(spark, folder)
