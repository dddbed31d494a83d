"""Flag users as soon as the feed shows nighttime plays on two distinct dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.times import NIGHT_HOURS, utc_date
from earshot.operators.joins import broadcast_if_fits
from earshot.operators.plays import filter_not_null, filter_by_play_hour
from earshot.operators.ranking import top_n_per_group
from earshot.sources.merged_table import COMPACTION_INTERVAL, MergedTable
from earshot.sources.storage import materialize, output_path, release
from earshot.streaming.feed import (
    merge_batch,
    read_feed_table_stream,
    read_batches,
    start,
    write_batch,
)

_NIGHTS_SCHEMA = (
    "user_id STRING, night DATE, batch LONG, received_at TIMESTAMP, rank INT"
)
_FLAGS_SCHEMA = "user_id STRING, flagged_at TIMESTAMP"


def nights_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of each user's first two nights, ranked by arrival, with their first-seen batch and time."""
    return MergedTable(
        spark, f"{folder}/nights", _NIGHTS_SCHEMA, first_two_nights, COMPACTION_INTERVAL
    )


def first_two_nights(rows: DataFrame) -> DataFrame:
    nights = rows.groupBy("user_id", "night").agg(
        *(F.min(name).alias(name) for name in ("batch", "received_at"))
    )
    return top_n_per_group(
        nights, ["user_id"], [F.asc("batch"), F.asc("received_at"), F.asc("night")], 2
    )


def start_flagging_query(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each qualifying user to ``flags`` once, with the earliest ``received_at`` of their second night.

    Flags are derived from the stored nights table, so replaying a batch is idempotent.
    """
    table = nights_table(feed.sparkSession, folder)

    def flag_users(night_plays: DataFrame, batch_id: int) -> None:
        merge_batch(
            table,
            batch_id,
            night_plays.withColumn("batch", F.lit(batch_id).cast("long")),
        )
        batch_users = materialize(night_plays.select("user_id").distinct())
        nights = table.read(among=broadcast_if_fits(batch_users))
        second_nights = nights.where(
            (F.col("rank") == 2) & (F.col("batch") == batch_id)
        )
        flags = second_nights.select(
            "user_id", F.col("received_at").alias("flagged_at")
        )
        write_batch(flags, f"{folder}/flags", batch_id)
        release(batch_users)

    plays = filter_by_play_hour(filter_not_null(feed, "user_id"), NIGHT_HOURS)
    dated_plays = plays.select(
        "user_id", utc_date("played_at").alias("night"), "received_at"
    )
    return start(
        dated_plays.writeStream.foreachBatch(flag_users), folder, trigger_interval
    )


def read_flags(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/flags", _FLAGS_SCHEMA)


def stream_night_owl_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag each user once, as soon as the live feed shows nighttime plays on two distinct dates."""
    folder = output_path(spark, output_dir, "stream_night_owl_users")
    start_flagging_query(
        read_feed_table_stream(spark, data_dir), folder
    ).awaitTermination()
    return read_flags(spark, folder)
