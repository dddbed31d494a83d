"""Streaming top-ten song charts over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.operators.plays import filter_not_null
from earshot.operators.ranking import desc_with_tie_breakers, top_n_per_group
from earshot.plans.core.reports import CHART_LENGTH
from earshot.sources.merged_table import COMPACTION_INTERVAL, MergedTable
from earshot.sources.storage import output_path
from earshot.streaming.feed import (
    ALLOWED_LATENESS,
    merge_batch,
    read_feed_table_stream,
    start,
    filter_on_time,
    with_watermark,
)

CHART_WINDOW_DURATION = "24 hours"
CHART_SLIDE_DURATION = "6 hours"

_CHARTS_SCHEMA = "chart_end TIMESTAMP, rank INT, song_id STRING, play_count LONG"


def chart_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of the top ten songs per window, including windows that are still open."""
    return MergedTable(
        spark, f"{folder}/charts", _CHARTS_SCHEMA, _keep_top_songs, COMPACTION_INTERVAL
    )


def _keep_top_songs(rows: DataFrame) -> DataFrame:
    """Return the top ten songs per window by their latest play count.

    Counts only increase, so the only candidates are the previous top ten and the songs with new plays.
    """
    latest_counts = rows.groupBy("chart_end", "song_id").agg(
        F.max("play_count").alias("play_count")
    )
    top_songs = top_n_per_group(
        latest_counts,
        ["chart_end"],
        desc_with_tie_breakers("play_count", "song_id"),
        CHART_LENGTH,
    )
    return top_songs.select("chart_end", "rank", "song_id", "play_count")


def start_charts_query(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates :func:`chart_table`. A window's state is evicted once the watermark passes its end."""
    table = chart_table(feed.sparkSession, folder)
    plays = with_watermark(
        filter_on_time(filter_not_null(feed, "song_id"), ALLOWED_LATENESS),
        ALLOWED_LATENESS,
    )
    counts = plays.groupBy(
        F.window("played_at", CHART_WINDOW_DURATION, CHART_SLIDE_DURATION), "song_id"
    ).count()
    updates = counts.select(
        F.col("window.end").alias("chart_end"),
        "song_id",
        F.col("count").alias("play_count"),
    )
    writer = updates.writeStream.outputMode("update")
    return start(
        writer.foreachBatch(lambda rows, batch_id: merge_batch(table, batch_id, rows)),
        folder,
        trigger_interval,
    )


def stream_top_songs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the live feed's top ten songs over a 24-hour window that slides every six hours."""
    folder = output_path(spark, output_dir, "stream_top_songs")
    start_charts_query(
        read_feed_table_stream(spark, data_dir), folder
    ).awaitTermination()
    return chart_table(spark, folder).read()
