"""Helpers for splitting the feed into batches by receipt day."""

from collections.abc import Iterator
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import instant, utc_date
from earshot.period import DAY
from earshot.sources.merged_table import MergedTable


class ReceiptDay(NamedTuple):
    day: date
    last_message_id: int
    messages: DataFrame
    aggregates: list


def filter_by_receipt_day(feed: DataFrame, day: date) -> DataFrame:
    """Return the messages received on the given UTC day."""
    day_start = datetime.combine(day, time())
    return feed.where(
        (F.col("received_at") >= instant(day_start))
        & (F.col("received_at") < instant(day_start + DAY))
    )


def list_receipt_days(feed: DataFrame, *aggregates: Column) -> list[ReceiptDay]:
    """List receipt days in chronological order, each with its messages and the values of any ``aggregates``.

    Spark cannot push down predicates on timezone-naive timestamps. Each day is therefore also filtered by its
    message ID range, which drops none of its rows but lets Parquet skip row groups from other days.
    """
    message_id = F.col("message_id")

    def get_messages(day: date, min_id: int, max_id: int) -> DataFrame:
        return filter_by_receipt_day(feed, day).where(
            message_id.between(min_id, max_id) | message_id.isNull()
        )

    daily_stats = (
        feed.groupBy(utc_date("received_at"))
        .agg(F.min(message_id), F.max(message_id), *aggregates)
        .collect()
    )
    return [
        ReceiptDay(day, max_id, get_messages(day, min_id, max_id), values)
        for day, min_id, max_id, *values in sorted(daily_stats)
    ]


def iter_unmerged_batches(
    table: MergedTable, feed: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (batch name, messages) for each receipt day not yet merged into ``table``, in chronological order.

    Batch names encode the day and last message ID, so a later run can complete a partially loaded day. Days
    before the last merged day are not read.
    """
    merged_batches = (
        batch_name.split(".through.") for batch_name in table.batches("*.through.*")
    )
    last_merged_day, last_merged_id = max(
        ((date.fromisoformat(day), int(max_id)) for day, max_id in merged_batches),
        default=(None, None),
    )
    if last_merged_day:
        feed = feed.where(
            F.col("received_at") >= instant(datetime.combine(last_merged_day, time()))
        )
    for day, last_message_id, messages, _ in list_receipt_days(feed):
        if day != last_merged_day:
            yield f"{day}.through.{last_message_id}", messages
        elif last_message_id > last_merged_id:
            yield f"{day}.through.{last_message_id}", messages.where(
                F.col("message_id") > last_merged_id
            )
