"""Text file ingestion with one row per line: ``file_name``, ``line_no`` and ``raw_line``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.text import is_blank
from earshot.operators.joins import join_skewed
from earshot.sources.storage import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` with one-based line numbers. Large files are still read in parallel."""
    raw_lines = spark.read.option("recursiveFileLookup", True).text(path)
    # Row ids are consecutive within a split. Materialize them so that both uses below see the same ids.
    lines = materialize(
        raw_lines.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("raw_line"),
        )
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("size"), F.min("row").alias("first_row")
    )
    preceding_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("size")
    offsets = split_stats.select(
        "file_name",
        "split",
        (preceding_line_count + 1 - F.col("first_row")).alias("shift"),
    )
    lines_with_offsets = lines.join(offsets, ["file_name", "split"])
    return lines_with_offsets.select(
        "file_name", (F.col("row") + F.col("shift")).alias("line_no"), "raw_line"
    )


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header_no`` and ``header``."""
    first_line_numbers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    headers = lines.join(first_line_numbers, ["file_name", "line_no"], "left_semi")
    return headers.select(
        "file_name",
        F.col("line_no").alias("header_no"),
        F.col("raw_line").alias("header"),
    )


def get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank lines after each file's header, joined with the columns of ``headers``."""
    non_blank_lines = join_skewed(
        lines.where(~is_blank("raw_line")), headers, "file_name"
    )
    return non_blank_lines.where(F.col("line_no") > F.col("header_no"))
