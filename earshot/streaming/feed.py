"""Helpers for reading the live feed as a stream and running streaming queries on it."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.operators.plays import with_play_time
from earshot.sources import schemas
from earshot.sources.merged_table import MergedTable

# Maximum delay between the start of a play and receipt of its message for it to count as on time.
ALLOWED_LATENESS = timedelta(hours=2)


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from the Parquet files under ``path``. Files must arrive in order of message receipt."""
    reader = spark.readStream.schema(schemas.FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_feed_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed table in ``data_dir``. The braces form a glob, which unlike a plain path can match one file."""
    return read_feed_stream(spark, f"{data_dir}/{{play_feed.parquet}}")


def received_within(max_delay: timedelta) -> Column:
    """Return a predicate for messages with a valid event time and an arrival delay from zero to ``max_delay``."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("played_at")
    return F.coalesce(
        delay_micros.between(0, max_delay // timedelta(microseconds=1)), F.lit(False)
    )


def filter_on_time(feed: DataFrame, max_delay: timedelta) -> DataFrame:
    """Add ``played_at`` and keep the messages that satisfy :func:`received_within` for ``max_delay``."""
    return with_play_time(feed).where(received_within(max_delay))


def with_watermark(plays: DataFrame, max_delay: timedelta) -> DataFrame:
    """Add a watermark that never drops plays that passed :func:`filter_on_time` with the same ``max_delay``.

    Messages arrive in order of receipt, and clock-skewed events are filtered out before they can advance
    the watermark, so no later play can lag the maximum event time by more than ``max_delay``. Spark also
    drops rows exactly on the watermark, hence the extra second.
    """
    return plays.withWatermark(
        "played_at", f"{int(max_delay.total_seconds()) + 1} seconds"
    )


def pre_deduplicate(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Reduce each Arrow batch to one row per key, taking the minimum of every other column.

    Spark does no partial aggregation for streaming deduplication or custom stateful operators, so
    without this step every message for a hot key would be shuffled to a single task.
    """
    value_cols = [name for name in df.columns if name not in key_cols]

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                key_cols, use_threads=False
            )
            min_per_key = groups.aggregate([(name, "min") for name in value_cols])
            yield from min_per_key.rename_columns([*key_cols, *value_cols]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.select(*key_cols, *value_cols).schema)


def checkpoint_path(query_dir: str) -> str:
    return f"{query_dir}/checkpoint"


def start(
    writer: DataStreamWriter,
    query_dir: str,
    trigger_interval: str | None,
    path: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``trigger_interval``, or uses ``availableNow`` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path(query_dir))
        .trigger(**trigger)
        .start(path)
    )


def start_append_query(
    df: DataFrame, query_dir: str, table_name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that appends rows exactly once to the Parquet table ``table_name`` under ``query_dir``."""
    return start(
        df.writeStream.format("parquet"),
        query_dir,
        trigger_interval,
        f"{query_dir}/{table_name}",
    )


def merge_batch(table: MergedTable, batch_id: int, batch_df: DataFrame) -> None:
    """Merge a micro-batch into ``table`` exactly once, even if Spark replays it after a restart."""
    if not table.merge(f"batch-{batch_id}", batch_df):
        # A replayed batch must still be evaluated so that Spark commits its state store updates.
        batch_df.write.format("noop").mode("overwrite").save()


def write_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition directory, which is overwritten on replay."""
    batch_df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).drop("batch")
