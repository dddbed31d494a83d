"""Document quality filtering: two hard limits, then an isolation forest on the statistics of documents that pass.

The forest scores how anomalous a document's statistics are, so it needs no separate rule for each type of low-quality
text. Labels are then used to tune the anomaly threshold.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.draws import random_bits, uniform
from earshot.llm.isolation_forest import IsolationForest
from earshot.llm.ragged import (
    RaggedArray,
    spans_to_mask,
    dictionary_encode_rows,
    is_whitespace,
    split_words,
)
from earshot.llm.tasks import Columns, map_column
from earshot.operators.joins import fits_broadcast
from earshot.sources.storage import materialize, release

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# Round scores to this many digits to bound the size of the histogram used for threshold selection.
SCORE_DIGITS = 4

STATISTICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_letters", "n_capitals", "n_letter_endings", "n_symbol_endings"),
)
# Use ratios as features so that length alone does not make a document anomalous.
RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_letter_endings", "n_words"),
    ("n_symbol_endings", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_VERDICT_SCHEMA = (
    ", ".join(f"{name} long" for name in STATISTICS)
    + ", base_failed boolean, anomaly double, kept boolean"
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score threshold above which documents are rejected."""

    forest: IsolationForest
    threshold: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    samples_per_tree: int = 256,
    max_fit_rows: int = 50_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the isolation forest and anomaly threshold on labeled documents.

    The forest is trained on a uniform sample of at most ``max_fit_rows`` documents, with good documents that pass the
    hard limits as inliers. The threshold minimizes misclassifications over all labeled documents that pass the limits;
    ties go to the highest threshold, which retains the most. Labels with a null ``doc_id`` or ``quality`` are ignored,
    and duplicate labels each count. With no negative examples, the model rejects nothing.
    """
    valid_labels_df = materialize(
        labels.select(
            "doc_id", (F.col("quality").cast("int") > 0).alias("is_good")
        ).dropna()
    )
    # Avoid shuffling text: if the labels are too large to broadcast, extract features for all documents before joining.
    candidates_df = (
        docs.join(F.broadcast(valid_labels_df), "doc_id", "left_semi")
        if fits_broadcast(valid_labels_df)
        else docs
    )

    def extract_features(texts: pa.Array) -> Columns:
        statistics = compute_rule_statistics(texts)
        return {
            "base_failed": _fails_limits(statistics),
            "point": list(_compute_ratios(statistics)),
        }

    feature_schema = "base_failed boolean, point array<double>"
    examples_df = materialize(
        map_column(
            candidates_df, F.col("text"), extract_features, feature_schema, ["doc_id"]
        ).join(valid_labels_df, "doc_id")
    )
    is_inlier = (F.col("is_good") & ~F.col("base_failed")).alias("is_usual")
    # orderBy().limit() fetches the top rows of every partition, so first downsample to slightly more rows than needed.
    sample_key = uniform(random_bits(seed, "fit", "doc_id", "point"))
    downsampled_df = examples_df.where(
        sample_key * examples_df.count() <= 1.1 * max_fit_rows
    )
    sample = (
        downsampled_df.orderBy(sample_key, "is_good")
        .limit(max_fit_rows)
        .select("point", is_inlier)
        .toArrow()
    )
    features = _to_feature_matrix(sample["point"].combine_chunks())
    forest = IsolationForest.fit(
        features, sample["is_usual"].to_numpy(), n_trees, samples_per_tree, seed
    )

    def score_batch(features: pa.Array) -> Columns:
        return {
            "anomaly": forest.scores(_to_feature_matrix(features)).round(SCORE_DIGITS)
        }

    within_limits_df = examples_df.where("not base_failed")
    scored_df = map_column(
        within_limits_df,
        F.col("point"),
        score_batch,
        "anomaly double",
        ["is_good"],
        slice_size=1 << 17,
    )
    gains = (
        scored_df.groupBy("anomaly")
        .agg(F.sum(F.when(F.col("is_good"), -1).otherwise(1)))
        .collect()
    )
    release(valid_labels_df, examples_df)
    return QualityModel(forest, _find_best_threshold(dict(gains)))


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each document and return its ``keep`` columns, ``STATISTICS``, ``base_failed``, ``anomaly`` and ``kept``.

    Texts are scored independently with no shuffle, so duplicate rows and null ids are preserved.
    Null and empty texts have no words and fail the hard limits. Empty input returns no rows. Other columns are
    ignored, and output columns overwrite ``keep`` columns of the same name.
    """

    def score_batch(texts: pa.Array) -> Columns:
        statistics = compute_rule_statistics(texts)
        base_failed = _fails_limits(statistics)
        scores = model.forest.scores(_compute_ratios(statistics)).round(SCORE_DIGITS)
        return {
            **statistics,
            "base_failed": base_failed,
            "anomaly": scores,
            "kept": ~base_failed & (scores <= model.threshold),
        }

    return map_column(docs, F.col("text"), score_batch, _VERDICT_SCHEMA, keep)


def compute_rule_statistics(strings: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``STATISTICS`` for each text. Non-ASCII characters count as letters."""
    texts = RaggedArray.of_bytes(strings)
    text_bytes = texts.values
    words, word_bounds = split_words(texts)
    word_codes = RaggedArray(dictionary_encode_rows(words)[1], word_bounds)
    word_endings = words.values[words.bounds[1:] - 2]
    is_char_start = (text_bytes & 0xC0) != 0x80
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": word_codes.lengths,
        "word_chars": texts.sums(is_char_start & ~is_whitespace(text_bytes)),
        "n_symbols": texts.sums(_IS_SYMBOL[text_bytes]),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": word_codes.sums(_in_repeated_window(word_codes)),
        "n_lines": n_lines,
        "n_letters": texts.sums(is_char_start & _is_letter(text_bytes)),
        "n_capitals": texts.sums(text_bytes - np.uint8(ord("A")) < 26),
        "n_letter_endings": word_codes.sums(_is_letter(word_endings)),
        "n_symbol_endings": word_codes.sums(_IS_SYMBOL[word_endings]),
    }


def _is_letter(data: np.ndarray) -> np.ndarray:
    return ((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0x80)


def _count_lines(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_per_text = pc.split_pattern(texts.to_binary(), b"\n")
    lines = RaggedArray.of_bytes(lines_per_text.flatten())
    has_word = lines.sums(~is_whitespace(lines.values)) > 0
    rows = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    codes = dictionary_encode_rows(lines)[1][has_word]
    distinct_line_rows = pd.unique(rows * len(lines) + codes) // len(lines)
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _in_repeated_window(word_codes: RaggedArray) -> np.ndarray:
    """Flag words in any n-gram that repeats within its text. N-grams are dictionary-encoded rather than hashed."""
    codes = word_codes.values
    starts = np.flatnonzero(word_codes.fits(REPEAT_WINDOW))
    ngram_codes = word_codes.row_numbers()[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_codes, _ = pd.factorize(ngram_codes * len(codes) + codes[starts + offset])
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    return spans_to_mask(len(codes), repeated_starts, repeated_starts + REPEAT_WINDOW)


def _fails_limits(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _compute_ratios(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator] / np.maximum(statistics[denominator], 1)
            for numerator, denominator in RATIOS
        ]
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return RaggedArray.of_lists(features).values.reshape(-1, len(RATIOS))


def _find_best_threshold(gains: Mapping[float, int]) -> float:
    """Return the midpoint between scores that minimizes errors. ``gains`` maps each score to its bad minus good count."""
    scores = sorted(gains, reverse=True)
    cutoff_index = int(np.argmax(np.cumsum([0, *(gains[score] for score in scores)])))
    return (
        (scores[cutoff_index - 1] + [*scores, 0.0][cutoff_index]) / 2
        if cutoff_index
        else 1.0
    )
