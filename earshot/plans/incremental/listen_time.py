"""Incremental daily updates to the listen time report, without rescanning historical plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.plans.incremental.days import iter_unmerged_batches
from earshot.sources.merged_table import COMPACTION_INTERVAL, MergedTable
from earshot.sources.storage import output_path
from earshot.sources.tables import read_feed, read_logs

# Averages are not additive, so the underlying sums and counts are stored as well.
_SUM_COLUMNS = ("play_count", "timed_plays", "total_sec")
_TABLE_SCHEMA = "song_id STRING, play_count LONG, timed_plays LONG, total_sec LONG, avg_duration_sec DOUBLE"


def listen_time_table(spark: SparkSession, path: str) -> MergedTable:
    def aggregate_totals(df: DataFrame) -> DataFrame:
        totals = df.groupBy("song_id").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        return totals.withColumn(
            "avg_duration_sec", F.try_divide("total_sec", "timed_plays")
        )

    return MergedTable(
        spark, path, _TABLE_SCHEMA, aggregate_totals, COMPACTION_INTERVAL
    )


def merge_play_batch(table: MergedTable, batch_name: str, plays: DataFrame) -> None:
    """Merge a batch of plays into the report, skipping it if ``batch_name`` has already been merged."""
    duration = F.col("duration_sec")
    metrics = {
        "play_count": F.lit(1),
        "timed_plays": duration.isNotNull(),
        "total_sec": duration,
    }
    table.merge(
        batch_name,
        plays.select(
            "song_id",
            *(expr.cast("long").alias(name) for name, expr in metrics.items())
        ),
    )


def song_listen_time_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the report table from the log, upsert each daily feed batch, and return the result."""
    table = listen_time_table(spark, output_path(spark, output_dir, "song_listen_time"))
    merge_play_batch(table, "log", read_logs(spark, data_dir))
    for batch_name, messages in iter_unmerged_batches(
        table, read_feed(spark, data_dir)
    ):
        merge_play_batch(table, batch_name, messages)
    table.compact()
    return table.read().select("song_id", "avg_duration_sec", "play_count")
