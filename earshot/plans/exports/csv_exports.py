"""CSV exports of the feed and catalog in the batch job's input format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.functions.text import parse_int
from earshot.functions.times import parse_timestamp
from earshot.sources import schemas
from earshot.sources.csv_files import write_csv
from earshot.sources.storage import output_path
from earshot.sources.tables import read_feed, read_songs

# Multiline CSV files are not splittable, so each file must be small enough for a single task.
ROWS_PER_FILE = 2_000_000


def export_plays(plays: DataFrame, path: str) -> DataFrame:
    """Write plays with invalid timestamps set to null, and return the records read back."""
    valid_timestamp = F.when(
        parse_timestamp("timestamp").isNotNull(), F.col("timestamp")
    )
    records = _write_and_read_back(
        plays.withColumn("timestamp", valid_timestamp), schemas.LOGS, path
    )
    return records.withColumn("duration_sec", parse_int("duration_sec"))


def export_songs(songs: DataFrame, path: str) -> DataFrame:
    """Write catalog rows and read them back. Values are preserved, except that empty strings become null."""
    return _write_and_read_back(songs, schemas.SONGS, path)


def _write_and_read_back(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    return write_csv(df.select(schema.names), path, ROWS_PER_FILE)


def export_logs_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write plays from the live feed as CSV files."""
    return export_plays(
        read_feed(spark, data_dir), output_path(spark, output_dir, "listening_logs_csv")
    )


def export_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog as standard CSV files."""
    return export_songs(
        read_songs(spark, data_dir),
        output_path(spark, output_dir, "songs_metadata_csv"),
    )
