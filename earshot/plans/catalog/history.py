"""Song metadata history (SCD Type 2) and point-in-time play counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import DAY_SEC, time_bucket, utc_date
from earshot.operators.joins import join_skewed
from earshot.operators.ordering import with_previous_value, with_running_totals
from earshot.operators.plays import filter_not_null, filter_by_play_time
from earshot.operators.ranking import first_per_group
from earshot.plans.catalog.upsert import (
    UPSERT,
    snapshot_to_changes,
    filter_valid_changes,
)
from earshot.sources.schemas import SONG_ATTRIBUTES
from earshot.sources.sinks import write_parquet
from earshot.sources.storage import output_path
from earshot.sources.tables import read_changes, read_logs, read_songs


def build_song_states(
    songs: DataFrame, changes: DataFrame, *attributes: str
) -> DataFrame:
    """Return each song's ``state`` as of each ``changed_at``. A null timestamp marks the initial snapshot.

    The state is a struct of ``exists`` and the ``attributes``, which are all null while the song is deleted.
    """
    deduplicated = first_per_group(
        filter_valid_changes(changes), ["song_id", "changed_at"], [F.desc("change_id")]
    )
    exists = F.col("change_type") == UPSERT
    state = F.struct(
        exists.alias("exists"),
        *(F.when(exists, F.col(name)).alias(name) for name in attributes)
    )
    return (
        snapshot_to_changes(songs)
        .unionByName(deduplicated)
        .select("song_id", "changed_at", state.alias("state"))
    )


def build_song_versions(songs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per song version, effective during ``[valid_from, valid_to)``.

    A version is opened by a change that alters the song's state and closed by the next such change.
    A running count of opened versions gives both changes a version number, which serves as the join key.
    """
    states = build_song_states(songs, changes, *SONG_ATTRIBUTES)
    with_previous = with_previous_value(
        states, "before", F.col("state"), ["changed_at"], ["song_id"]
    )
    state_changes = with_previous.where(~F.col("state").eqNullSafe(F.col("before")))
    opens_version = F.col("state.exists")
    closes_version = F.coalesce("before.exists", F.lit(False))
    flagged = state_changes.select(
        "song_id", "changed_at", "state", closes_version.alias("closes")
    )
    numbered = with_running_totals(
        flagged, {"opened": opens_version.cast("int")}, ["changed_at"], ["song_id"]
    )

    version_starts = numbered.where(opens_version).select(
        "song_id",
        F.col("opened").alias("version_no"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
    )
    version_ends = numbered.where("closes").select(
        "song_id",
        (F.col("opened") - opens_version.cast("int")).alias("version_no"),
        F.col("changed_at").alias("valid_to"),
    )
    versions = version_starts.join(version_ends, ["song_id", "version_no"], "left")
    return versions.select(
        "song_id",
        F.col("version_no").cast("int"),
        *SONG_ATTRIBUTES,
        "valid_from",
        "valid_to"
    )


def count_point_in_time_genre_plays(
    logs: DataFrame, songs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count daily plays by each song's genre at play time, excluding songs that were unknown or deleted then.

    This is an as-of join: plays and changes are unioned into a timeline per song, and the state is forward-filled.
    """
    states = build_song_states(songs, changes, "genre").withColumnRenamed(
        "changed_at", "moment"
    )
    timeline = _count_plays_by_effective_time(logs, changes).unionByName(
        states, allowMissingColumns=True
    )
    # Nulls sort first, so the initial state precedes everything and a change precedes plays with the same timestamp.
    filled = with_previous_value(
        timeline, "in_force", F.col("state"), ["moment", "plays"], ["song_id"]
    )
    matched_plays = filter_not_null(filled, "plays").where(F.col("in_force.exists"))
    daily = matched_plays.groupBy(
        utc_date("moment").alias("play_date"), F.col("in_force.genre").alias("genre")
    )
    return daily.agg(F.sum("plays").alias("play_count"))


def _count_plays_by_effective_time(logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Count plays per song and timestamp, truncating to midnight except on days when the song changed."""
    changed_days = (
        filter_valid_changes(changes)
        .select("song_id", time_bucket("changed_at", DAY_SEC).alias("day"))
        .distinct()
    )
    plays = filter_by_play_time(filter_not_null(logs, "song_id")).select(
        "song_id", "played_at", time_bucket("played_at", DAY_SEC).alias("day")
    )
    flagged = join_skewed(
        plays,
        changed_days.withColumn("changed", F.lit(True)),
        ["song_id", "day"],
        "left",
    )
    effective_time = F.when(F.col("changed"), F.col("played_at")).otherwise(
        F.timestamp_seconds(F.col("day") * DAY_SEC)
    )
    return flagged.groupBy("song_id", effective_time.alias("moment")).agg(
        F.count("*").alias("plays")
    )


def catalog_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each song's metadata with its validity period."""
    versions = build_song_versions(
        read_songs(spark, data_dir), read_changes(spark, data_dir)
    )
    return write_parquet(versions, output_path(spark, output_dir, "catalog_history"))


def point_in_time_genre_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily plays by the genre that each song had when it was played."""
    logs = read_logs(spark, data_dir)
    songs = read_songs(spark, data_dir)
    return count_point_in_time_genre_plays(logs, songs, read_changes(spark, data_dir))
