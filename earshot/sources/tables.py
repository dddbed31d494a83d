"""Readers for the Parquet tables in a data directory, each a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.sources import schemas


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table_name))


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the play log, one row per reported play."""
    return _read_table(spark, data_dir, "listening_logs", schemas.LOGS)


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song catalog. One row per song is expected, but uniqueness is not enforced."""
    return _read_table(spark, data_dir, "songs_metadata", schemas.SONGS)


def read_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read listeners' stated favorite genres and moods, one row per listener."""
    return _read_table(spark, data_dir, "user_tastes", schemas.TASTES)


def read_account_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels marking accounts as automated or not. An account may be unlabeled or have conflicting labels."""
    return _read_table(spark, data_dir, "account_labels", schemas.ACCOUNT_LABELS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed messages received so far."""
    return _read_table(spark, data_dir, "play_feed", schemas.FEED)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog change log."""
    return _read_table(spark, data_dir, "song_changes", schemas.CHANGES)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw play log CSV files, archived as one row per line."""
    return _read_table(spark, data_dir, "log_csv_lines", schemas.LINES)


def read_song_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalog CSV files, archived as one row per line."""
    return _read_table(spark, data_dir, "song_csv_lines", schemas.LINES)
