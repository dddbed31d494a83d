"""Top-N selection under a total order, per group or overall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_with_tie_breakers(metric: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order of ``metric`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [F.desc(metric), *(F.asc_nulls_last(name) for name in tie_breakers)]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a one-based ``rank``.

    Spark also applies the limit before the shuffle, so even a heavily skewed group sends only ``n``
    rows per input partition to the task that ranks it.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    return top_n_per_group(df, keys, order, 1).drop("rank")


def top_n_overall(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a one-based ``rank``. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )
