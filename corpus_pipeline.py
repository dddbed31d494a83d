"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, pseudonymize and encode.

Each stage takes the Spark session, the previous stage's output and the data directory, from which it may read the
labels or the benchmark. Every stage except the last returns exactly the columns of ``documents``.
Nulls in ``lang``, ``source`` or ``n_chars`` are passed through, texts are never truncated, and empty input produces
empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER RESULT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.decontamination import drop_contaminated
from earshot.llm.pieces import encode_n_best
from earshot.llm.pseudonyms import pseudonymize
from earshot.llm.quality import fit_quality_model, score_quality
from earshot.llm.queries import PIECE_MODEL_FILE, get_pseudonym_key, get_tokenizer_path
from earshot.llm.simhash import drop_near_duplicates
from earshot.llm.tables import read_benchmark, read_documents, read_labels
from earshot.session import get_session
from earshot.sources.storage import materialize, release

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality thresholds and the random forest.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together.
    """
    model = fit_quality_model(docs, read_labels(spark, sf_dir))
    return score_quality(docs, model, keep=COLUMNS).where("kept").select(*COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each SimHash cluster.

    Duplicate rows are reduced to one. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs.select(*COLUMNS), read_benchmark(spark, sf_dir))


def pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and adjust ``n_chars`` by the change in text length. Null and empty texts are unchanged."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    pseudonymized_df = pseudonymize(
        docs.select(*COLUMNS, text_length.alias("old_length")), get_pseudonym_key(spark)
    )
    return pseudonymized_df.withColumn(
        "n_chars", F.col("n_chars") + (text_length - F.col("old_length"))
    ).select(*COLUMNS)


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row with SentencePiece, including n-best segmentations and a round-trip check.

    Null and empty texts produce no token IDs.
    """
    return encode_n_best(docs, get_tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("pii_pseudonyms", pseudonyms),
    ("sentencepiece_encoding", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    data_folder, result_folder = sys.argv[1:]
    run(get_session("corpus_pipeline"), data_folder).write.parquet(result_folder)
