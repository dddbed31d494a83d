from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.isolation_forest import IsolationForest
from earshot.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_rule_statistics,
)
from earshot.llm.tables import read_documents, read_labels
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import create_df

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def counts_of(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.none() | st.text("ab é#🎵\n\r\x0b\x1c\u00a0", max_size=60),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None)
def test_rule_statistics_match_reference_counts(texts):
    statistics = compute_rule_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(statistics[name].tolist() for name in COUNT_COLUMNS))) == list(
        map(counts_of, texts)
    )


def test_only_base_thresholds_apply_without_labels(spark):
    unique_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:26],
    ]
    documents = [
        *generate_edge_case_documents(),
        *enumerate(map(" ".join, boundary_cases), 3000),
    ]
    docs = create_documents_df(spark, documents)
    scored_df = score_quality(
        docs,
        fit_quality_model(docs, create_df(spark, [], LABELS_SCHEMA)),
        keep=["doc_id", "kept"],
    )

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        counts = counts_of(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        return doc_id, *counts, failed, not failed

    result_df = scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    assert sort_rows(result_df) == sort_rows(
        compute_expected_row(*row) for row in documents
    )


def test_isolation_forest_scores_outliers_highest():
    points = np.vstack(
        [
            np.random.default_rng(0).normal(size=(500, 3)),
            [[8, 0, 0], [0, -8, 0], [5, 5, 5]],
        ]
    )
    scores = IsolationForest.fit(
        points, np.ones(503, bool), trees=100, tree_points=256, seed=0
    ).scores(points)
    assert scores[500:].min() > np.quantile(scores[:500], 0.98)
    assert np.median(scores) < 0.5


def test_identical_points_get_neutral_anomaly_score():
    points = np.ones((20, 3))
    forest = IsolationForest.fit(
        points, np.ones(20, bool), trees=5, tree_points=256, seed=0
    )
    assert np.allclose(forest.scores(points), 0.5)


def test_labels_calibrate_anomaly_threshold(spark):
    # Corrupt every tenth text to simulate low-quality documents.
    texts = [generate_text(doc_id, 300) for doc_id in range(200)]
    texts[::10] = [text.upper().replace(" ", "!!# ") for text in texts[::10]]
    docs = create_documents_df(spark, enumerate(texts))
    strict_labels = [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(100)] + [
        (None, 0),
        (1, None),
        (3, 1),
        (999, 0),
    ]
    lenient_labels = [(doc_id, 1) for doc_id in range(100)]

    def get_rejected_ids(labels: list[tuple], num_partitions: int) -> list[int]:
        model = fit_quality_model(
            docs.repartition(num_partitions), create_df(spark, labels, LABELS_SCHEMA)
        )
        return sorted(
            row.doc_id for row in score_quality(docs, model).where("not kept").collect()
        )

    assert (
        get_rejected_ids(strict_labels, 1)
        == get_rejected_ids(strict_labels, 5)
        == list(range(0, 200, 10))
    )
    assert get_rejected_ids(lenient_labels, 2) == []


def test_held_out_predictions_agree_with_labels(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    labels = read_labels(spark, medium_dir)
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out = (
        scored_df.where("not base_failed")
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    high_quality_preds, low_quality_preds = (
        [row.kept for row in held_out if row.quality == quality] for quality in (1, 0)
    )
    assert np.mean(high_quality_preds) >= 0.98
    assert np.mean(low_quality_preds) <= 0.1


def test_score_quality_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert score_quality(
        docs, fit_quality_model(docs, create_df(spark, [(1, 0)], LABELS_SCHEMA))
    ).isEmpty()
