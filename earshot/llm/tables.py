"""Readers for the corpus tables in a data directory, and the document join key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
PAGE_SCHEMA = "page_id long, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents; ``quality`` is 1 for good documents and 0 for bad ones."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from the training data: ``item_id`` (any type) and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(table_path(data_dir, "pages"))


def document_join_key(docs: DataFrame) -> Column:
    """Build a compact join key that identifies a document even when ids are null or shared by several texts."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )
