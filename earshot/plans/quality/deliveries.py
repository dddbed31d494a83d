"""Validation of delivered CSV files before ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.plays import filter_not_null
from earshot.sources import schemas
from earshot.sources.csv_files import (
    QUOTED_FIELD_PATTERN,
    cast_play_columns,
    with_csv_fields,
)
from earshot.sources.lines import get_data_lines, get_file_headers
from earshot.sources.sinks import write_parquet
from earshot.sources.storage import materialize, output_path
from earshot.sources.tables import read_log_lines, read_song_lines, read_songs

PLAYS_HEADER = ",".join(schemas.PLAY_COLUMNS)
ACCEPTED = "accepted"

# In order of precedence: each line is assigned the first status that applies.
VALIDATION_STATUSES = (
    "bad_header",
    "bad_shape",
    "missing_value",
    "bad_time",
    "bad_duration",
    ACCEPTED,
)

_FIELD_PATTERN = f'(?:{QUOTED_FIELD_PATTERN}|[^,"]*+)'
_PLAY_RECORD_PATTERN = (
    "^" + ",".join([_FIELD_PATTERN] * len(schemas.PLAY_COLUMNS)) + r"\z"
)


def with_validation_status(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each data line into typed play columns and a ``verdict``. Only rejected lines keep their raw text."""
    parsed = with_csv_fields(get_data_lines(lines, headers), "raw_line", schemas.LOGS)
    has_missing_value = F.greatest(*map(F.isnull, schemas.PLAY_COLUMNS))
    validated = cast_play_columns(
        parsed.withColumn("has_gap", has_missing_value)
    ).withColumn("verdict", _validation_status())
    rejected_line = F.when(F.col("verdict") != ACCEPTED, F.col("raw_line")).alias(
        "raw_line"
    )
    return validated.select(
        "file_name", "line_no", rejected_line, *schemas.PLAY_COLUMNS, "verdict"
    )


def _validation_status() -> Column:
    return (
        F.when(~F.col("header_ok"), "bad_header")
        .when(~F.col("raw_line").rlike(_PLAY_RECORD_PATTERN), "bad_shape")
        .when(F.col("has_gap"), "missing_value")
        .when(F.col("timestamp").isNull(), "bad_time")
        .when(F.col("duration_sec").isNull(), "bad_duration")
        .otherwise(ACCEPTED)
    )


def validate_plays(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load the valid lines of a play delivery, quarantine the invalid ones, and count both per file.

    Valid lines are written to ``accepted_plays`` as typed rows. All other data lines are written to
    ``quarantined_lines`` with their file name, line number, raw text and rejection reason.
    """
    header_ok = (F.col("header") == PLAYS_HEADER).alias("header_ok")
    headers = materialize(
        get_file_headers(lines).select("file_name", "header_no", header_ok)
    )
    validated = materialize(with_validation_status(lines, headers))

    is_accepted = F.col("verdict") == ACCEPTED
    write_parquet(
        validated.where(is_accepted).select(*schemas.PLAY_COLUMNS),
        f"{output_dir}/accepted_plays",
    )
    rejected = validated.where(~is_accepted).select(
        "file_name", "line_no", "raw_line", F.col("verdict").alias("reason")
    )
    write_parquet(rejected, f"{output_dir}/quarantined_lines")

    status_counts = (
        F.count_if(F.col("verdict") == status).alias(status)
        for status in VALIDATION_STATUSES
    )
    counts = validated.groupBy("file_name").agg(
        F.count("*").alias("data_lines"), *status_counts
    )
    return headers.drop("header_no").join(counts, "file_name", "left").fillna(0)


def parse_delivered_songs(lines: DataFrame) -> DataFrame:
    """Parse the CSV lines of a delivery into catalog rows."""
    records = get_data_lines(lines, get_file_headers(lines).drop("header"))
    return with_csv_fields(records, "raw_line", schemas.SONGS).select(
        schemas.SONGS.names
    )


def diff_catalogs(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """The songs whose set of different rows is not the same in both catalogs."""
    combined = current.withColumn("is_old", F.lit(True)).unionByName(
        delivered.withColumn("is_old", F.lit(False))
    )
    versions = filter_not_null(combined, "song_id").groupBy(*schemas.SONGS.names)
    presence_flags = versions.agg(
        F.bool_or("is_old").alias("in_old"), F.bool_or(~F.col("is_old")).alias("in_new")
    )
    per_song = presence_flags.groupBy("song_id").agg(
        F.count_if("in_old").alias("old_versions"),
        F.count_if("in_new").alias("new_versions"),
        F.bool_and(F.col("in_old") & F.col("in_new")).alias("is_same"),
    )
    status = (
        F.when(F.col("old_versions") == 0, "added")
        .when(F.col("new_versions") == 0, "removed")
        .otherwise("changed")
    )
    return per_song.where(~F.col("is_same")).select(
        "song_id", status.alias("status"), "old_versions", "new_versions"
    )


def log_csv_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the archived play delivery, loading valid lines and quarantining the rest."""
    return validate_plays(
        read_log_lines(spark, data_dir),
        output_path(spark, output_dir, "log_csv_validation"),
    )


def catalog_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which songs the archived catalog delivery would add, remove or change."""
    return diff_catalogs(
        read_songs(spark, data_dir),
        parse_delivered_songs(read_song_lines(spark, data_dir)),
    )
