"""Incremental catalog upserts that tolerate late, duplicate and out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.plays import filter_not_null, deduplicate_songs
from earshot.operators.ranking import first_per_group
from earshot.sources import schemas
from earshot.sources.merged_table import COMPACTION_INTERVAL, MergedTable
from earshot.sources.storage import output_path
from earshot.sources.tables import read_changes, read_songs

UPSERT, DELETE = "upsert", "delete"
CHANGE_BATCHES = 4


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    return filter_not_null(changes, "song_id").where(
        F.col("change_type").isin(UPSERT, DELETE)
    )


def snapshot_to_changes(songs: DataFrame) -> DataFrame:
    """Convert the initial snapshot to one upsert per song, with a null change id and time so it precedes all changes."""
    return deduplicate_songs(songs).select(
        F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(UPSERT).alias("change_type"),
        *schemas.SONGS.names,
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per song, breaking ties by the highest ``change_id`` (last received)."""
    return first_per_group(
        changes, ["song_id"], [F.desc_nulls_last("changed_at"), F.desc("change_id")]
    )


def catalog_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the catalog table. Deletes are kept as tombstones so that an older upsert cannot restore a song."""
    return MergedTable(
        spark, path, schemas.CHANGES.toDDL(), winning_changes, COMPACTION_INTERVAL
    )


def read_current_songs(table: MergedTable) -> DataFrame:
    """Read the non-deleted songs, each with the id of the change that set its current values."""
    active_songs = table.read().where(F.col("change_type") == UPSERT)
    return active_songs.select(
        *schemas.SONGS.names, F.col("change_id").alias("last_change_id")
    )


def merge_changes(
    table: MergedTable, changes: DataFrame, num_batches: int = CHANGE_BATCHES
) -> None:
    """Merge changes in arrival order, split into about ``num_batches`` ranges of change ids.

    The range width is a power of two, so batch boundaries stay stable as changes are appended, and a later run
    merges only the ranges with new changes.
    """
    changes = filter_valid_changes(changes)
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return
    shift_bits = ((max_id - min_id) // num_batches).bit_length()
    for batch_index, count in sorted(
        changes.groupBy(F.shiftright("change_id", shift_bits)).count().collect()
    ):
        first_id = batch_index << shift_bits
        last_id = ((batch_index + 1) << shift_bits) - 1
        table.merge(
            f"{count}-changes-in-{first_id}..{last_id}",
            changes.where(F.col("change_id").between(first_id, last_id)),
        )


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the initial catalog, merge all inserts, updates and deletes, and return the current songs."""
    table = catalog_table(spark, output_path(spark, output_dir, "catalog"))
    table.merge("start", snapshot_to_changes(read_songs(spark, data_dir)))
    merge_changes(table, read_changes(spark, data_dir))
    table.compact()
    return read_current_songs(table)
