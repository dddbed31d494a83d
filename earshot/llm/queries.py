"""Jobs that run each operator on the tables in a data directory and return per-document counts and digests."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import pseudonyms
from earshot.llm.decontamination import find_contamination
from earshot.llm.pieces import encode_n_best
from earshot.llm.quality import fit_quality_model, score_quality
from earshot.llm.repeated_bytes import remove_repeated_bytes
from earshot.llm.repeated_words import remove_repeated_words
from earshot.llm.simhash import cluster_near_duplicates
from earshot.llm.tables import read_benchmark, read_documents, read_labels
from earshot.llm.token_shards import read_tokens, write_tokens
from earshot.sources.storage import scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.earshot.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "a public key for trial runs"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(tokenizer_dir, filename)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Read the key from ``PSEUDONYM_KEY_CONF``, or warn and use a default key whose pseudonyms anyone can reverse."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so pseudonyms come from a public key.",
            stacklevel=2,
        )
    return key or _INSECURE_DEFAULT_KEY


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    scored_df = score_quality(
        docs, fit_quality_model(docs, read_labels(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and return per-document deduplication statistics."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _sum_span_lengths("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams found in an earlier document and return per-document deduplication statistics."""
    return remove_repeated_words(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _sum_span_lengths("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "longest_shared",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's N-best SentencePiece segmentations and whether the best one round-trips."""
    return encode_n_best(
        read_documents(spark, data_dir),
        get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination: the overlapping word count and the matched items."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        _sum_span_lengths("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return each document's pseudonymized text and its PII replacement counts, in total and by kind."""
    pseudonymized_df = pseudonyms.pseudonymize(
        read_documents(spark, data_dir), key or get_pseudonym_key(spark)
    )
    counts_by_kind = (
        _count_findings_of_kind("pseudonyms", kind) for kind in pseudonyms.PII_KINDS
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_replaced"),
        *counts_by_kind,
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to shards, then read them back and return each document's offset, token count and checksum."""
    shard_dir = f"{output_dir}/token_shards" if output_dir else scratch_path(spark)
    write_tokens(
        read_documents(spark, data_dir),
        shard_dir,
        get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    tokens_df = read_tokens(spark, shard_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _sum_span_lengths(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def _count_findings_of_kind(findings_col: str, kind: str) -> Column:
    return (
        F.size(F.filter(findings_col, lambda finding: finding.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )
