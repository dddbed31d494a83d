"""A deduplicated play log table, partitioned by play date."""

import secrets
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import instant, parse_timestamp, utc_date
from earshot.jvm import glob_paths
from earshot.operators.task_sizes import sized_tasks
from earshot.plans.incremental.days import list_receipt_days
from earshot.sources.schemas import PLAY_COLUMNS
from earshot.sources.sinks import rebalance_for_write
from earshot.sources.storage import output_path
from earshot.sources.tables import read_feed, read_logs

FROM_LOG, FROM_FEED = "log", "feed"

_TABLE_SCHEMA = "user_id STRING, song_id STRING, timestamp STRING, duration_sec INT, source STRING, play_date DATE"

# Partition directory value that Spark uses for rows with a null date.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_play_log(spark: SparkSession, path: str, *partition_paths: str) -> DataFrame:
    """Read the play log, or only the given partitions. ``source`` records where each play was first ingested from."""
    return (
        spark.read.schema(_TABLE_SCHEMA)
        .option("basePath", path)
        .parquet(*partition_paths or [path])
    )


def append_new_plays(
    plays: DataFrame,
    path: str,
    source: str,
    partition_dates: Collection[str] | None = None,
) -> None:
    """Append plays not already in the table. Late-arriving plays go to the partition for their play date.

    Plays are deduplicated against existing rows, reading only the affected partitions. Existing data is
    never rewritten, so rerunning after an interruption appends only the missing rows.
    Pass a precomputed :func:`collect_partition_dates` result as ``partition_dates`` to avoid an extra scan.
    """
    combined = plays.select(*PLAY_COLUMNS, F.lit(True).alias("is_new"))
    if partition_paths := _list_affected_partitions(plays, path, partition_dates):
        existing_plays = read_play_log(plays.sparkSession, path, *partition_paths)
        combined = combined.unionByName(
            existing_plays.select(*PLAY_COLUMNS, F.lit(False).alias("is_new"))
        )
    new_plays = (
        combined.groupBy(*PLAY_COLUMNS)
        .agg(F.bool_and("is_new").alias("is_new"))
        .where("is_new")
    )
    dated_plays = _with_play_date(
        new_plays.select(*PLAY_COLUMNS, F.lit(source).alias("source"))
    )

    # Appends with the same attempt ID share a staging directory and would commit an interrupted run's leftover files.
    writer = rebalance_for_write(dated_plays, "play_date").write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    with sized_tasks(combined):
        writer.mode("append").partitionBy("play_date").parquet(path)


def _with_play_date(plays: DataFrame) -> DataFrame:
    return plays.withColumn("play_date", utc_date(parse_timestamp("timestamp")))


def collect_partition_dates() -> Column:
    """Return an aggregate expression for the distinct ``play_date`` values, formatted as in partition paths."""
    return F.collect_set(
        F.coalesce(F.col("play_date").cast("string"), F.lit(_NULL_DATE_PARTITION))
    )


def _list_affected_partitions(
    plays: DataFrame, path: str, partition_dates: Collection[str] | None
) -> list[str]:
    """List the existing partition paths that match the dates in ``plays``."""
    partition_paths = glob_paths(plays.sparkSession, f"{path}/play_date=*")
    if not partition_paths:
        return []
    affected_dates = set(
        _with_play_date(plays).agg(collect_partition_dates()).first()[0]
        if partition_dates is None
        else partition_dates
    )
    return [
        partition_path
        for partition_path in partition_paths
        if partition_path.rpartition("=")[2] in affected_dates
    ]


def count_plays_per_date(play_log: DataFrame) -> DataFrame:
    return play_log.groupBy("play_date").agg(
        F.count("*").alias("stored_plays"),
        F.count_if(F.col("source") == FROM_FEED).alias("added_plays"),
    )


def play_log_daily_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load the log, append the feed in daily batches, and count total and feed-sourced plays per date.

    Once the table exists, pass ``since`` to skip the log and any messages received before that time.
    """
    path = output_path(spark, output_dir, "play_log")
    feed = read_feed(spark, data_dir)
    if since is None:
        append_new_plays(read_logs(spark, data_dir), path, FROM_LOG)
    elif glob_paths(spark, path):
        feed = feed.where(F.col("received_at") >= instant(since))
    else:
        raise FileNotFoundError(f"There is no play log at {path} to go on from.")
    for receipt_day in list_receipt_days(
        _with_play_date(feed), collect_partition_dates()
    ):
        [partition_dates] = receipt_day.aggregates
        append_new_plays(receipt_day.messages, path, FROM_FEED, partition_dates)
    return count_plays_per_date(read_play_log(spark, path))
