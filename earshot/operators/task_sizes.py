"""Scale the partition count with the input so that task size stays constant.

By default, Spark reads up to 128 MB per task and uses a fixed number of shuffle partitions. A play takes about nine
bytes in Parquet but over a hundred in a hash table or sort, so such tasks need gigabytes of memory or spill to disk.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame

from earshot.jvm import is_file_scan, scanned_bytes, get_conf_bytes
from earshot.session import settings, get_shuffle_partitions
from earshot.sources.storage import materialize

# The approximate size of a million plays, on disk and in a shuffle.
FILE_BYTES_PER_TASK = 8 << 20
SHUFFLE_BYTES_PER_TASK = 16 << 20

# Spark estimates a table's size from its compressed files, and collects it again for every broadcast join.
SMALL_FILE_BYTES = 256 << 10

# Initial shuffle partitions per scan task. AQE coalesces the small ones.
_PARTITIONS_PER_TASK = 2

_Arguments = ParamSpec("_Arguments")


@contextmanager
def sized_tasks(*inputs: DataFrame) -> Iterator[bool]:
    """Tune task sizes to the files scanned by ``inputs``, and yield whether they need more than one task.

    Overrides the session config for the duration of the block, keeping settings that already give smaller tasks.
    """
    spark = inputs[0].sparkSession
    num_tasks = math.ceil(sum(map(scanned_bytes, inputs)) / FILE_BYTES_PER_TASK)
    if num_tasks <= 1:
        yield False
        return
    limits = {
        "spark.sql.files.maxPartitionBytes": FILE_BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": SMALL_FILE_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
        "spark.sql.autoBroadcastJoinThreshold": SMALL_FILE_BYTES,
    }
    overrides = {
        key: min(limit, get_conf_bytes(spark, key)) for key, limit in limits.items()
    }
    overrides["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), _PARTITIONS_PER_TASK * num_tasks
    )
    with settings(spark, overrides):
        yield True


def in_sized_tasks(
    step: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate ``step`` to run inside :func:`sized_tasks` for its DataFrame arguments.

    The overrides only affect actions that run inside the block, so results of large inputs are materialized eagerly.
    """

    @wraps(step)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with sized_tasks(
            *(
                value
                for value in (*args, *kwargs.values())
                if isinstance(value, DataFrame)
            )
        ) as is_large:
            result = step(*args, **kwargs)
            return (
                materialize(result) if is_large and not is_file_scan(result) else result
            )

    return wrapper
