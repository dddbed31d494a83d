"""Wrappers for JVM APIs that PySpark does not expose. No other module accesses the JVM directly."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. For a stored table, this is the size of its files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source files."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``64m``, in bytes. Disabled settings are negative."""
    value = spark.conf.get(key).strip()
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        value.removeprefix("-")
    )
    return -size if value.startswith("-") else size


def is_within_broadcast_threshold(rows: DataFrame) -> bool:
    """Check whether a DataFrame's estimated size is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def is_file_scan(rows: DataFrame) -> bool:
    """Check whether the plan is a file scan with only row-wise operators, so row order is stable across task retries."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def get_plan_key(rows: DataFrame) -> tuple[str, int]:
    """Return a key shared by DataFrames that apply the same transformations to the same read of a source."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return plan.collectLeaves().head().output().mkString(","), plan.semanticHash()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern on any Hadoop file system."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and host Spark would use, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(content)


def remove_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
