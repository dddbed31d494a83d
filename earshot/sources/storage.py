"""Directories and intermediate tables on the cluster's shared storage."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from earshot.jvm import create_temp_dir, remove_folder
from earshot.session import settings

# Working directory for intermediate tables, keyed by (application id, shared directory).
_work_folders: dict[tuple[str, str], str] = {}

# Backing directory of each DataFrame returned by ``materialize``.
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Without this, Spark keeps a completed write's shuffle files until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

# Tasks avoid a sort by keeping one file open per output partition. Each open file buffers a row group in memory.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 64}
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Ensure MLlib can checkpoint to the shared directory, even if it was configured after session startup."""
    shared_dir = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_shared_folder(spark)}/earshot/{purpose}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for the output ``name`` under ``output_dir``, or under a new directory if none is given."""
    return f"{output_dir or new_folder_path(spark, 'output')}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The table is deleted by :func:`release` or when the application ends.
    """
    return _write_temp_table(df, df.write)


def materialize_partitioned(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by the low-cardinality column ``key`` to allow partition pruning."""
    with settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        return _write_temp_table(
            df, df.write.partitionBy(key).options(**_SMALL_ROW_GROUP_OPTIONS)
        )


def _write_temp_table(df: DataFrame, writer: DataFrameWriter) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark)
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        writer.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _table_folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _table_folders:
            remove_folder(table.sparkSession, _table_folders.pop(table))


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in shared storage that is cleaned up when the application ends."""
    return f"{_get_work_folder(spark)}/{uuid.uuid4().hex}"


def _get_work_folder(spark: SparkSession) -> str:
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if cache_key not in _work_folders:
        work_dir = new_folder_path(spark, "work")
        create_temp_dir(spark, work_dir)
        _work_folders[cache_key] = work_dir
    return _work_folders[cache_key]
