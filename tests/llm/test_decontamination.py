import random
import re

import pytest
from pyspark.sql import functions as F

from earshot.llm import decontamination
from earshot.llm.decontamination import drop_contaminated, find_contamination, winnow
from earshot.operators import joins
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_edge_case_documents,
    generate_text,
    positions_to_spans,
)
from tests.support import create_df

BENCHMARK_TEXT = generate_text(900, 40)
BENCHMARK_ITEMS = [
    *(
        (10, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT.upper()),
        (100, " ".join(BENCHMARK_TEXT.split()[20:])),
    ),
    *((2, generate_text(1, 70)), (3, "la " * 11), (None, generate_text(2, 15))),
    *(
        (4, "Two, WORDS!"),
        (5, "one"),
        (6, "seven small words that are one window"),
        (7, None),
        (8, "?!"),
    ),
]


def generate_contaminated_documents() -> list[tuple]:
    words = BENCHMARK_TEXT.split()
    rng = random.Random(0)
    excerpts = [
        " -- ".join(words[start : start + size])
        for size in (9, 10, 11, 25)
        for start in range(0, 30, 3)
    ]
    texts = [
        f"{generate_text(1, rng.randrange(9))} {excerpt} {generate_text(8, rng.randrange(9))}"
        for excerpt in excerpts
    ]
    texts += [
        f"{BENCHMARK_TEXT} and again {BENCHMARK_TEXT}",
        "Seven small words_that are ONE window.",
        "seven small words that are",
    ]
    return [
        *generate_edge_case_documents(),
        *enumerate(texts, 3000),
        (None, BENCHMARK_TEXT),
        (4000, BENCHMARK_TEXT),
        (4000, BENCHMARK_TEXT),
        (4000, "clean"),
    ]


def split_normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def compute_expected_matches(documents: list, items: list) -> list[tuple]:
    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window.setdefault(words[start : start + 10], set()).add(item_id)
    window_sizes = {len(window) for window in item_ids_by_window}
    rows = []
    for doc_id, text in documents:
        words = split_normalized_words(text)
        spans = (
            (start, start + size)
            for size in window_sizes
            for start in range(len(words) - size + 1)
        )
        matches = [
            (start, end)
            for start, end in spans
            if words[start:end] in item_ids_by_window
        ]
        item_ids = map(
            str,
            {
                item_id
                for start, end in matches
                for item_id in item_ids_by_window[words[start:end]]
            }
            - {None},
        )
        rows.append(
            (
                doc_id,
                len(words),
                positions_to_spans(pos for span in matches for pos in range(*span)),
                sorted(item_ids),
            )
        )
    return sort_rows(rows)


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string").withColumn(
        "words", F.lit("other")
    )


@pytest.mark.parametrize("gram, broadcast_rows", [(5, 1_000_000), (2, 0)])
def test_find_contamination_matches_brute_force(
    cluster, monkeypatch, gram, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    matches_df = find_contamination(
        create_documents_df(cluster, generate_contaminated_documents()),
        create_benchmark_df(cluster, BENCHMARK_ITEMS),
        gram=gram,
    )
    assert sort_rows(matches_df) == compute_expected_matches(
        generate_contaminated_documents(), BENCHMARK_ITEMS
    )


def test_mixed_length_items_require_only_two_passes(spark, monkeypatch):
    calls, original_seeds = [], decontamination._seeds
    monkeypatch.setattr(
        decontamination,
        "_seeds",
        lambda *args: calls.append(1) or original_seeds(*args),
    )
    words = split_normalized_words(generate_text(4, 20_000))
    items = [
        (item_id, " ".join(words[97 * item_id :][: 1 + item_id % 12]))
        for item_id in range(120)
    ]
    matches_df = find_contamination(
        create_documents_df(spark, generate_contaminated_documents()),
        create_benchmark_df(spark, items),
    )
    assert sort_rows(matches_df) == compute_expected_matches(
        generate_contaminated_documents(), items
    )
    assert len(calls) == 2


def test_winnow_selects_leftmost_minimum_hash_per_window_without_duplicates(spark):
    words = [*split_normalized_words(generate_text(0, 500)), *["la"] * 30]
    words_df = create_df(spark, [(words, 10)], "words array<string>, length int")
    ngrams_df = create_df(
        spark,
        [(words[pos : pos + 5],) for pos in range(len(words) - 4)],
        "gram array<string>",
    )
    ngram_hashes = [row[0] for row in ngrams_df.select(F.xxhash64("gram")).collect()]
    expected = {
        min((ngram_hashes[pos], pos) for pos in range(start, start + 6))
        for start in range(len(words) - 9)
    }
    assert sort_rows(winnow(words_df, 5).drop("length")) == sort_rows(expected)
    assert len(expected) < 0.4 * len(words)


def test_drops_only_contaminated_rows(spark):
    docs = create_documents_df(spark, generate_contaminated_documents())
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, BENCHMARK_ITEMS))
    expected_ids = [
        (doc_id,)
        for doc_id, _, spans, _ in compute_expected_matches(
            generate_contaminated_documents(), BENCHMARK_ITEMS
        )
        if not spans
    ]
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id")) == sort_rows(expected_ids)


def test_handles_empty_tables(spark):
    assert sort_rows(
        find_contamination(
            create_documents_df(spark, [(1, BENCHMARK_TEXT)]),
            create_benchmark_df(spark, []),
        )
    ) == [(1, 40, [], [])]
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
