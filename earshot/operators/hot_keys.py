"""Detection of hot keys, such as a hit song or a shared account, that have too many rows for one task.

Hot keys are estimated from a sample. This is safe because the estimate only selects an execution path:
every row takes exactly one path, and all paths produce the same result.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.jvm import get_plan_key
from earshot.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01

# A key is hot if its rows alone would fill at least this fraction of an average shuffle partition.
HOT_LOAD = 0.25

# Minimum number of sampled rows for a key's load estimate to be reliable.
_MIN_SAMPLE_COUNT = 5


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def is_key_hash_in(keys: Sequence[str], hashes: Collection[int]) -> Column:
    """Return a predicate for rows whose :func:`key_hash` is in ``hashes``.

    It is built as a SQL string so that even a long list reaches the JVM in one call.
    """
    columns_sql = ", ".join(f"`{key}`" for key in keys)
    hashes_sql = ", ".join(f"{value}L" for value in hashes)
    return (
        F.expr(f"xxhash64({columns_sql}) IN ({hashes_sql})") if hashes else F.lit(False)
    )


@dataclass(frozen=True)
class _KeyColumn:
    identity: tuple[str, int]
    rows: DataFrame = field(compare=False)


def hot_key_loads(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's :func:`key_hash` to its load: the number of average shuffle partitions its rows would fill.

    Results are cached, so repeated calls with the same rows and keys do not rescan the data.
    """
    hashes = rows.select(key_hash(keys).alias("key"))
    return _estimate_key_loads(
        _KeyColumn(get_plan_key(hashes), hashes),
        get_shuffle_partitions(rows.sparkSession),
    )


@lru_cache(maxsize=32)
def _estimate_key_loads(column: _KeyColumn, partitions: int) -> dict[int, float]:
    counts = column.rows.sample(SAMPLE_FRACTION, seed=0).groupBy("key").count()
    load = F.col("count") * partitions / counts.agg(F.sum("count")).scalar()
    # Loads sum to the number of partitions, which bounds how many keys are collected to the driver.
    return dict(
        counts.where((F.col("count") >= _MIN_SAMPLE_COUNT) & (load >= HOT_LOAD))
        .select("key", load)
        .collect()
    )


def hot_key_loads_from_counts(
    counted: DataFrame, keys: Sequence[str]
) -> dict[int, float]:
    """Compute :func:`hot_key_loads` from a materialized table with the row ``count`` for each key."""
    load = (
        F.col("count")
        * get_shuffle_partitions(counted.sparkSession)
        / counted.agg(F.sum("count")).scalar()
    )
    return dict(counted.where(load >= HOT_LOAD).select(key_hash(keys), load).collect())


def split_busy(rows: DataFrame, like: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into regular users, repartitioned by ``user_id``, and users that are hot keys in ``like``.

    Per-user windows and aggregations on the first DataFrame need no further shuffle.
    The second needs finer partitioning and more shuffles, but is usually small.
    """
    is_hot = is_hot_key("user_id", like)
    return rows.where(~is_hot).repartition("user_id"), rows.where(is_hot)


def is_hot_key(key: str, like: DataFrame) -> Column:
    """Return a predicate for rows whose ``key`` is hot in ``like``."""
    return is_key_hash_in([key], hot_key_loads(like, [key]))


def repartition_salted(
    rows: DataFrame, key: str, subkeys: Sequence[str], like: DataFrame
) -> DataFrame:
    """Repartition by ``key`` and a salt column, ``lane``: the hash of ``subkeys`` for keys hot in ``like``, else 0."""
    if not hot_key_loads(like, [key]):
        # Spark removes constants from grouping keys but not from the partitioning, which would add a shuffle.
        return rows.repartition(key).withColumn("lane", F.lit(0))
    return rows.withColumn(
        "lane", F.when(is_hot_key(key, like), F.hash(*subkeys)).otherwise(0)
    ).repartition(key, "lane")


def aggregate_salted(
    rows: DataFrame,
    key: str,
    subkeys: Sequence[str],
    *aggregates: Column,
    like: DataFrame,
) -> DataFrame:
    """Aggregate by ``key`` and ``subkeys``, co-locating each key in one partition unless it is hot in ``like``.

    A downstream aggregation by ``key`` then shuffles one row per co-located key instead of one from every task.
    """
    salted = repartition_salted(rows, key, subkeys, like)
    keys = [key, "lane", *subkeys]
    return (
        salted.groupBy(keys).agg(*aggregates)
        if aggregates
        else salted.select(keys).distinct()
    ).drop("lane")
