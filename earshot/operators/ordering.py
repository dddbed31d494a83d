"""Row indexes and running aggregates that scale to arbitrarily large groups.

A window function processes an entire group in one task. These operators sort the rows into
range-partitioned chunks, process each chunk separately, and carry one summary row per chunk forward.
``order`` must be a total order over the distinct rows of a group; exact duplicates are allowed.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from earshot.sources.storage import materialize

SortOrder = Sequence[Column | str]

_HELPER_COLUMNS = ("_group", "_chunk", "_row")


def with_row_index(df: DataFrame, name: str, order: SortOrder) -> DataFrame:
    """Add a consecutive, zero-based row index."""
    chunks = _materialize_sorted_chunks(df, (), order)
    # Only one summary row per partition is collected to the driver.
    summaries = sorted(
        chunks.groupBy("_chunk").agg(F.count("*"), F.min("_row")).collect()
    )
    starts = accumulate((size for _, size, _ in summaries), initial=0)
    offsets = {
        chunk: start - first_row
        for (chunk, _, first_row), start in zip(summaries, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(chunk, 0)}L" for chunk in range(max(offsets, default=0) + 1)
    )
    return chunks.withColumn(
        name, F.col("_row") + F.get(F.expr(f"array({offsets_sql})"), "_chunk")
    ).drop(*_HELPER_COLUMNS)


def with_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order: SortOrder,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each entry in ``values``."""
    chunks = _materialize_sorted_chunks(df.withColumns(dict(values)), keys, order)
    chunks_with_carry = _with_carry(
        chunks, {name: F.sum(name) for name in values}, F.sum
    )
    totals = {
        name: F.coalesce(f"_carry_{name}", F.lit(0))
        + F.sum(name).over(_running_window(0))
        for name in values
    }
    return chunks_with_carry.withColumns(totals).select(
        *chunks.drop(*_HELPER_COLUMNS).columns
    )


def with_previous_value(
    df: DataFrame, name: str, value: Column, order: SortOrder, keys: Sequence[str]
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows of the same group."""

    def last_non_null(column: str) -> Column:
        return F.last(column, ignorenulls=True)

    chunks = _materialize_sorted_chunks(df.withColumn(name, value), keys, order)
    last_in_chunk = F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_row")))
    chunks_with_carry = _with_carry(chunks, {name: last_in_chunk}, last_non_null)
    previous = F.coalesce(
        last_non_null(name).over(_running_window(-1)), f"_carry_{name}"
    )
    return chunks_with_carry.withColumn(name, previous).select(
        *chunks.drop(*_HELPER_COLUMNS).columns
    )


def _materialize_sorted_chunks(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition, sort and materialize the rows so that chunk and row ids stay stable downstream."""
    # Including the source partition id lets a long run of duplicates be split across chunks.
    partitioned = df.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        *keys, *order, "_source"
    )
    helper_columns = {
        "_group": F.struct(*keys) if keys else F.lit(0),
        "_chunk": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned.drop("_source")
        .sortWithinPartitions(*keys, *order)
        .withColumns(helper_columns)
    )


def _with_carry(
    chunks: DataFrame,
    aggregates: Mapping[str, Column],
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add a ``_carry_<name>`` column per aggregate, combining its values over the group's preceding chunks."""
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_chunk = chunks.groupBy("_group", "_chunk").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    carry_columns = (
        combine(name).over(preceding_window).alias(f"_carry_{name}")
        for name in aggregates
    )
    return chunks.join(
        per_chunk.select("_group", "_chunk", *carry_columns), ["_group", "_chunk"]
    )


def _running_window(end: int) -> WindowSpec:
    return (
        Window.partitionBy("_group", "_chunk")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, end)
    )
