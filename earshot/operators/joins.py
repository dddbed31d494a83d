"""Joins for skewed data, where a single key, such as a hit song, may account for a third of all rows."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.jvm import estimate_size_bytes, is_file_scan, is_within_broadcast_threshold
from earshot.operators.hot_keys import (
    hot_key_loads_from_counts,
    is_key_hash_in,
    hot_key_loads,
)
from earshot.session import get_shuffle_partitions

# Salt buckets are hash-partitioned, so each must be a small fraction of a partition for the load to balance.
SALTS_PER_PARTITION = 128

# A materialized table within both limits takes about 100 MB as a hash table.
BROADCAST_ROWS = 1_000_000
BROADCAST_FILE_BYTES = 16 << 20

# Hash tables cannot spill, so a shuffle hash join needs a much smaller build side within this per-partition limit.
HASH_JOIN_FILE_BYTES = 2 << 20
_HASH_JOIN_SIZE_RATIO = 3

_LEFT_SIDED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    counted: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Perform ``left.join(right, on, how)``, salting the hot keys in ``left`` to spread them across tasks.

    If either side is within the session's broadcast threshold, this is a plain Spark join. Otherwise, each
    hot key gets salt buckets in proportion to its load, and only the hot keys' rows in ``right`` are
    replicated per bucket. Adaptive query execution cannot be relied on for this: it does not handle
    skew when a side comes directly from an aggregation on the join key.

    Detecting hot keys scans ``left`` an extra time. If that would repeat a shuffle, pass the materialized
    table it was derived from as ``like`` to scan that instead. If the row ``count`` per key of ``left``
    is already materialized, pass that table as ``counted``.

    Set ``hashed`` when ``right`` has few rows per key to use a shuffle hash join if its size allows,
    which avoids sorting ``left`` by the join key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in _LEFT_SIDED_JOIN_TYPES:
        raise ValueError(
            f"A spread join is one of {_LEFT_SIDED_JOIN_TYPES}, not {how!r}."
        )
    if _get_key_types(left, keys) != _get_key_types(right, keys):
        raise TypeError(
            f"The keys {keys} need the same types on both sides, or they would hash differently."
        )

    if is_within_broadcast_threshold(right) or is_within_broadcast_threshold(left):
        return left.join(right, keys, how)

    if hashed and _fits_hash_tables(right, left):
        right = right.hint("shuffle_hash")
    loads = (
        hot_key_loads(left if like is None else like, keys)
        if counted is None
        else hot_key_loads_from_counts(counted, keys)
    )
    if not loads:
        return left.join(right, keys, how)

    salt_count = _salt_count(keys, loads)
    # Task retries must assign each row the same salt, and only file scans guarantee a deterministic row order.
    ordered = left if is_file_scan(left) else left.sortWithinPartitions(*left.columns)
    salted = ordered.withColumn(
        "_lane", F.pmod(F.hash(F.monotonically_increasing_id()), salt_count)
    )
    replicated = right.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def fits_broadcast(df: DataFrame) -> bool:
    """Check a materialized table against ``BROADCAST_FILE_BYTES`` and ``BROADCAST_ROWS`` using file metadata."""
    return (
        estimate_size_bytes(df) <= BROADCAST_FILE_BYTES and df.count() <= BROADCAST_ROWS
    )


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size allows; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with null-safe equality, keeping one copy of the join key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions).drop(
        *right_keys.values()
    )


def _fits_hash_tables(build_df: DataFrame, probe_df: DataFrame) -> bool:
    max_bytes = HASH_JOIN_FILE_BYTES * get_shuffle_partitions(build_df.sparkSession)
    return estimate_size_bytes(build_df) <= min(
        max_bytes, estimate_size_bytes(probe_df) // _HASH_JOIN_SIZE_RATIO
    )


def _salt_count(keys: Sequence[str], loads: dict[int, float]) -> Column:
    """Return each key's salt count, rounded up to a power of two so a few set lookups cover any number of hot keys."""
    hashes_by_count: dict[int, list[int]] = defaultdict(list)
    for key_hash, load in loads.items():
        hashes_by_count[1 << math.ceil(math.log2(load * SALTS_PER_PARTITION))].append(
            key_hash
        )
    hot_salt_count = F.coalesce(
        *(
            F.when(is_key_hash_in(keys, hashes), n)
            for n, hashes in hashes_by_count.items()
        )
    )
    return F.when(is_key_hash_in(keys, loads), hot_salt_count).otherwise(1)


def _get_key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [df.schema[key].dataType.simpleString() for key in keys]
