"""Test byte-level and word-level substring deduplication against brute-force reference implementations."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import blocks, shared_keys
from earshot.llm.hashing import mix, hash_rows
from earshot.llm.ragged import RaggedArray
from earshot.llm.repeated_bytes import remove_repeated_bytes
from earshot.llm.repeated_words import remove_repeated_words
from earshot.llm.run_index import RunIndex, build_suffix_array
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_edge_case_documents,
    generate_text,
    rank_of,
    positions_to_spans,
    split_words,
)

short_byte_strings = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(bytes)


def index_documents_by_window(
    documents: list[tuple[int | None, Sequence]], window: int
) -> dict[Sequence, set[float]]:
    doc_ranks_by_window = defaultdict(set)
    for doc_id, tokens in documents:
        for start in range(len(tokens) - window + 1):
            doc_ranks_by_window[tokens[start : start + window]].add(rank_of(doc_id))
    return doc_ranks_by_window


def remove_repeated_spans(
    documents: list[tuple[int | None, Sequence]], window: int
) -> list[tuple]:
    min_rank_by_window = {
        tokens: min(ranks)
        for tokens, ranks in index_documents_by_window(documents, window).items()
    }
    rows = []
    for doc_id, tokens in documents:
        starts = (
            pos
            for pos in range(len(tokens) - window + 1)
            if min_rank_by_window[tokens[pos : pos + window]] < rank_of(doc_id)
        )
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        remaining_tokens = [
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        ]
        rows.append(
            (
                doc_id,
                len(tokens),
                positions_to_spans(removed_positions),
                remaining_tokens,
            )
        )
    return rows


def compute_expected_byte_rows(documents: list, window: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    return sort_rows(
        (*row, bytes(remaining_bytes))
        for *row, remaining_bytes in remove_repeated_spans(encoded, window)
    )


def compute_expected_word_rows(documents: list, window: int) -> list[tuple]:
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in documents]
    return sort_rows(
        (*row, " ".join(remaining_words))
        for *row, remaining_words in remove_repeated_spans(tokenized, window)
    )


def to_ragged(rows: list[bytes]) -> RaggedArray:
    return RaggedArray.of_bytes(pa.array(rows, pa.binary()))


@given(short_byte_strings)
@settings(deadline=None, database=None)
def test_suffix_array_is_sorted_lexicographically(text):
    symbols = [byte + 1 for byte in text] + [0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(
    st.lists(short_byte_strings, max_size=4),
    st.lists(short_byte_strings, max_size=4),
    st.integers(1, 12),
)
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_returns_longest_match_lengths(rows, queries, max_length):
    def get_longest_match_length(suffix: bytes) -> int:
        return max(
            (
                size
                for size in range(1, len(suffix) + 1)
                if any(suffix[:size] in row for row in rows)
            ),
            default=0,
        )

    expected = [
        get_longest_match_length(query[pos : pos + max_length])
        for query in queries
        for pos in range(len(query))
    ]
    assert (
        RunIndex(to_ragged(rows), max_length)
        .matching_statistics(to_ragged(queries))
        .tolist()
        == expected
    )


def test_word_hashes_are_consistent_and_do_not_collide():
    chunks = b"", b"\x00", b"a", b"a" * 7, b"a" * 8, b"b" * 8, b"\x00" * 8
    words = [b"".join(parts) + b" " for parts in product(chunks, repeat=5)]
    for hashes in hash_rows(to_ragged(words), 2):
        assert len(set(words)) == len(set(hashes >> 24)) == len(set(zip(words, hashes)))


@pytest.mark.parametrize(
    "fan_out, with_first_docs", [(3, True), (6, False)], ids=["three hops", "two hops"]
)
def test_multi_hop_shuffle_finds_expected_shared_keys(
    spark, monkeypatch, fan_out, with_first_docs
):
    monkeypatch.setattr(shared_keys, "FAN_OUT", fan_out)
    values_by_doc = {
        doc_id: [0, 0, doc_id // 3 + 1, doc_id + 1000, doc_id + 1000]
        for doc_id in range(400)
    }
    docs = create_documents_df(
        spark,
        [
            (doc_id, " ".join(map(str, doc_values)))
            for doc_id, doc_values in values_by_doc.items()
        ],
    )

    def extract_keys(passages: pa.Table) -> tuple:
        values = np.array(
            [
                int(word)
                for text in passages["text"].to_pylist()
                for word in text.split()
            ]
        )
        hashes = mix(values.astype(np.uint64), 1)
        doc_ids = np.repeat(passages["doc_id"].to_numpy(), 5)

        def build_output(is_shared: np.ndarray, first_docs: np.ndarray | None) -> dict:
            first_doc_ids = first_docs if with_first_docs else [None] * is_shared.sum()
            return {
                "doc_id": doc_ids[is_shared],
                "value": values[is_shared],
                "first": first_doc_ids,
            }

        return (
            shared_keys.BlockKeys(hashes, doc_ids, hashes if with_first_docs else None),
            build_output,
        )

    ddl = "doc_id long, value long, first long"
    expected_keys = 27 * shared_keys.BUCKET_KEYS
    result_df = shared_keys.find_shared_keys(
        blocks.build_document_blocks(docs, 1000),
        extract_keys,
        ddl,
        expected_keys,
        with_first_docs,
    )
    doc_ids_by_value = {
        value: [doc_id for doc_id in values_by_doc if value in values_by_doc[doc_id]]
        for value in range(1400)
    }
    shared_pairs = (
        (doc_id, value)
        for doc_id, doc_values in values_by_doc.items()
        for value in doc_values
        if len(doc_ids_by_value[value]) > 1
    )
    assert sort_rows(result_df) == sort_rows(
        (*pair, doc_ids_by_value[pair[1]][0] if with_first_docs else None)
        for pair in shared_pairs
    )


def test_duplicate_texts_add_at_most_two_index_runs():
    text = generate_text(0, 300).encode()
    baseline_runs, runs_with_duplicates = (
        len(RunIndex(to_ragged([text] * copies), 50).run_keys) for copies in (1, 40)
    )
    assert runs_with_duplicates <= baseline_runs + 2


@pytest.mark.parametrize(
    "window, block_bytes, shard_bytes",
    [(50, 1 << 21, 1 << 20), (50, 20_000, 4000), (7, 50_000, 50_000)],
)
def test_remove_repeated_bytes_matches_brute_force(
    cluster, monkeypatch, window, block_bytes, shard_bytes
):
    monkeypatch.setattr(shared_keys, "BUCKET_KEYS", block_bytes // 10)
    result_df = remove_repeated_bytes(
        create_documents_df(cluster, generate_edge_case_documents()),
        window,
        block_bytes,
        shard_bytes,
    )
    assert sort_rows(result_df) == compute_expected_byte_rows(
        generate_edge_case_documents(), window
    )


@pytest.mark.parametrize(
    "window, first_level, block_bytes", [(13, 4, 20_000), (50, 1, 1 << 21)]
)
def test_remove_repeated_words_matches_brute_force(
    spark, monkeypatch, window, first_level, block_bytes
):
    monkeypatch.setattr(shared_keys, "BUCKET_KEYS", block_bytes // 4)
    result_df = remove_repeated_words(
        create_documents_df(spark, generate_edge_case_documents()),
        window,
        first_level,
        block_bytes,
    )
    assert sort_rows(result_df.drop("longest_shared")) == compute_expected_word_rows(
        generate_edge_case_documents(), window
    )


def test_window_size_doubles_until_no_window_is_shared(spark):
    words = generate_text(0, 120).split()
    documents = [
        (0, words),
        (1, words[:12]),
        (2, words[:13]),
        (3, words[5:56]),
        (4, words[:104]),
        (5, ["again"] * 99),
    ]
    result_df = remove_repeated_words(
        create_documents_df(
            spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in documents]
        )
    )
    assert dict(sort_rows(result_df.select("doc_id", "longest_shared"))) == {
        0: 104,
        1: 0,
        2: 13,
        3: 26,
        4: 104,
        5: 0,
    }


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(0, 30)[:80]
    documents = [(1, text[:40]), (2, text[40:]), (3, text)]
    result_df = remove_repeated_bytes(create_documents_df(spark, documents).coalesce(1))
    assert sort_rows(result_df.select("removed")) == [([],)] * 3


@pytest.mark.parametrize(
    "remove, nothing",
    [(remove_repeated_bytes, (b"",)), (remove_repeated_words, ("", 0))],
)
def test_handles_empty_tables_and_null_or_empty_text(spark, remove, nothing):
    assert sort_rows(remove(create_documents_df(spark, []))) == []
    assert sort_rows(remove(create_documents_df(spark, [(1, None), (2, "")]))) == [
        (1, 0, [], *nothing),
        (2, 0, [], *nothing),
    ]
