"""Checks for data quality issues in the log and catalog that would otherwise silently affect reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.text import normalize_text
from earshot.operators.joins import join_skewed
from earshot.operators.plays import filter_not_null, play_time, count_song_labels
from earshot.operators.ranking import desc_with_tie_breakers
from earshot.operators.task_sizes import sized_tasks
from earshot.sources.schemas import PLAY_COLUMNS, SONG_ATTRIBUTES
from earshot.sources.sinks import write_parquet
from earshot.sources.storage import output_path
from earshot.sources.tables import read_logs, read_songs

LABEL_COLUMNS = ("artist", "genre", "mood")


def count_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Count rows, nulls and unparseable timestamps per column in a single scan."""

    def build_column_counts(name: str) -> Column:
        is_unparseable = (
            F.col(name).isNotNull() & play_time(df).isNull()
            if name == "timestamp"
            else F.lit(False)
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(is_unparseable).alias("unparsed_count"),
        )

    return df.agg(
        F.array(*map(build_column_counts, df.columns)).alias("columns")
    ).select(F.inline("columns"))


def find_duplicate_keys(songs: DataFrame, logs: DataFrame) -> DataFrame:
    """Find duplicate song ids in the catalog and the ``extra_plays`` caused by join fan-out during enrichment."""
    versions = count_song_labels(songs, *SONG_ATTRIBUTES)
    per_song = versions.groupBy("song_id").agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("version_count")
    )
    play_counts = logs.groupBy("song_id").agg(F.count("*").alias("plays"))
    duplicates = per_song.where(F.col("row_count") > 1).join(
        play_counts, "song_id", "left"
    )
    extra_plays = F.coalesce("plays", F.lit(0)) * (F.col("row_count") - 1)
    return duplicates.select(
        "song_id", "row_count", "version_count", extra_plays.alias("extra_plays")
    )


def count_unmatched_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays and listeners per song id missing from the catalog. Null ids count as unmatched."""
    catalog_ids = filter_not_null(songs, "song_id").select("song_id").distinct()
    unmatched = join_skewed(
        logs.select("song_id", "user_id"), catalog_ids, "song_id", "left_anti"
    )
    return unmatched.groupBy("song_id").agg(
        F.count("*").alias("play_count"),
        F.count_distinct("user_id").alias("listener_count"),
    )


def find_repairable_ids(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Find unmatched song ids in the log that match exactly one catalog id, ignoring case and surrounding spaces."""
    by_normalized_id = filter_not_null(songs, "song_id").groupBy(
        normalize_text("song_id").alias("folded_id")
    )
    spellings = by_normalized_id.agg(
        F.min("song_id").alias("song_id"), F.max("song_id").alias("last_id")
    )
    unambiguous = spellings.where(F.col("song_id") == F.col("last_id"))
    play_counts = logs.groupBy(F.col("song_id").alias("logged_id")).agg(
        F.count("*").alias("play_count")
    )
    matched = play_counts.withColumn("folded_id", normalize_text("logged_id")).join(
        unambiguous, "folded_id"
    )
    return matched.where(F.col("logged_id") != F.col("song_id")).select(
        "logged_id", "song_id", "play_count"
    )


def count_play_copies(logs: DataFrame) -> DataFrame:
    """Deduplicate log rows, recording each row's number of occurrences in ``copies``."""
    return logs.groupBy(*PLAY_COLUMNS).agg(F.count("*").alias("copies"))


def find_inconsistent_spellings(
    songs: DataFrame, fields: tuple[str, ...] = LABEL_COLUMNS
) -> DataFrame:
    """Find variants that differ from a label's most common spelling only in case or surrounding spaces."""
    values = filter_not_null(
        songs.select(*fields).unpivot([], list(fields), "field", "spelling"), "spelling"
    )
    spellings = values.groupBy("field", "spelling").agg(F.count("*").alias("row_count"))
    label_window = Window.partitionBy("field", normalize_text("spelling")).orderBy(
        *desc_with_tie_breakers("row_count", "spelling")
    )
    canonical_spelling = F.first("spelling").over(label_window).alias("usual_spelling")
    with_canonical = spellings.select(
        "field", "spelling", canonical_spelling, "row_count"
    )
    return with_canonical.where(F.col("spelling") != F.col("usual_spelling"))


def input_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts for the log and catalog, with null and unparseable value counts per column."""
    log_counts = count_nulls(read_logs(spark, data_dir), "listening_logs")
    return log_counts.unionByName(
        count_nulls(read_songs(spark, data_dir), "songs_metadata")
    )


def catalog_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate song ids in the catalog and count the extra plays they add to reports."""
    return find_duplicate_keys(read_songs(spark, data_dir), read_logs(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plays dropped during enrichment because their song is missing from the catalog."""
    return count_unmatched_plays(
        read_logs(spark, data_dir), read_songs(spark, data_dir)
    )


def song_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled song ids in the log to their catalog ids, with the number of recoverable plays."""
    return find_repairable_ids(read_logs(spark, data_dir), read_songs(spark, data_dir))


def dedupe_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated log and return the plays that had duplicates."""
    logs = read_logs(spark, data_dir)
    with sized_tasks(logs):
        plays = write_parquet(
            count_play_copies(logs), output_path(spark, output_dir, "deduplicated_logs")
        )
    return plays.where(F.col("copies") > 1)


def catalog_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent artist, genre and mood spellings, which split report groups and make filters miss songs."""
    return find_inconsistent_spellings(read_songs(spark, data_dir))
