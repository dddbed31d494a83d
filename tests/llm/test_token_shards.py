from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm.queries import BYTE_TOKENIZER_FILE, get_tokenizer_path
from earshot.llm.token_ids import TokenEncoder
from earshot.llm.token_shards import (
    TokenShard,
    count_tokens,
    find_tokens,
    read_manifest,
    read_tokens,
    read_token_range,
    write_tokens,
)
from earshot.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_edge_case_documents,
    rank_of,
)

EOS_TOKEN_ID = 2
FRAGMENTS = [
    *"aZ9.'é×漢🎵\u0301 \n\t\x1c\x7f\x85\u00a0\u2003",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizers(name: str = BYTE_TOKENIZER_FILE) -> tuple[Tokenizer, TokenEncoder]:
    return Tokenizer.from_file(get_tokenizer_path(name)), TokenEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def encode_text(text: str | None, name: str = BYTE_TOKENIZER_FILE) -> list[int]:
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def folder(cluster, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("with space") / "tokens")
    docs_df = create_documents_df(cluster, generate_edge_case_documents())
    write_tokens(
        docs_df,
        path,
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        EOS_TOKEN_ID,
        shard_tokens=1000,
    )
    return path


@pytest.fixture(scope="module")
def stored(spark, folder) -> list:
    return sorted(read_tokens(spark, folder).collect(), key=lambda row: row.start)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded = tokenizers(name)[1].encode(pa.array(texts, pa.string()))
    assert encoded.to_lists().to_pylist() == [encode_text(text, name) for text in texts]


@pytest.mark.parametrize(
    "size, ids", [(1, 1), (512, 2), (700, 1), (5000, 256), (20_000, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(size, ids):
    sequence = np.random.default_rng(size).zipf(1.2, size) % ids
    matrix = WaveletMatrix.of(sequence)
    assert (
        matrix.unpacked().tolist()
        == matrix.access(np.arange(size)).tolist()
        == sequence.tolist()
    )
    for token_id in {0, 1, 7, int(sequence[-1]), ids + 1}:
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(sequence == token_id).tolist()
        )
        assert matrix.count(token_id, size // 3, size // 2) == np.count_nonzero(
            sequence[size // 3 : size // 2] == token_id
        )


def test_shards_contain_all_documents_in_order(spark, folder, stored):
    expected = sort_rows(
        (doc_id, [*encode_text(text), EOS_TOKEN_ID])
        for doc_id, text in generate_edge_case_documents()
    )
    assert sort_rows((row.doc_id, row.ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == sorted(
        (doc_id for doc_id, _ in expected), key=rank_of
    )
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(len(row.ids) for row in stored)
    )
    assert (
        read_manifest(spark, folder).count()
        == len(list(Path(folder).glob("*.wavelet")))
        > 1
    )
    stored_bytes = sum(path.stat().st_size for path in Path(folder).glob("*.wavelet"))
    assert stored_bytes < 1.5 * sum(row.n_tokens for row in stored)


def test_find_count_and_range_read_match_stored_tokens(spark, folder, stored):
    tokens = [
        (token_id, row.doc_id, offset, row.start + offset)
        for row in stored
        for offset, token_id in enumerate(row.ids)
    ]
    query_ids = [EOS_TOKEN_ID, *encode_text(" the"), 50_000]
    occurrences = [token for token in tokens if token[0] in query_ids]
    assert sort_rows(find_tokens(spark, folder, query_ids)) == sort_rows(occurrences)
    assert dict(sort_rows(count_tokens(spark, folder, query_ids))) == Counter(
        token[0] for token in occurrences
    )
    assert sort_rows(read_token_range(spark, folder, 5, 30_000)) == sort_rows(
        (position, token_id) for token_id, *_, position in tokens[5:30_000]
    )


def test_detects_corrupted_shard(folder):
    # One byte is deliberately corrupted for the test.
    content = bytearray(next(Path(folder).glob("*.wavelet")).read_bytes())
    content[len(content) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        TokenShard.from_bytes(bytes(content))


def test_rejects_non_empty_output_dir(spark, folder):
    with pytest.raises(FileExistsError):
        write_tokens(
            create_documents_df(spark, []),
            folder,
            get_tokenizer_path(BYTE_TOKENIZER_FILE),
            EOS_TOKEN_ID,
        )


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_tokens(
        create_documents_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    assert read_tokens(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("special_as_text", [False, True])
def test_literal_eos_token_can_be_encoded_as_plain_text(
    spark, tmp_path, special_as_text
):
    text = "Files end in <|endoftext|>, they say."
    path = get_tokenizer_path(BYTE_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens, eos_id = special_as_text, tokenizer.token_to_id(
        "<|endoftext|>"
    )
    write_tokens(
        create_documents_df(spark, [(1, text)]),
        str(tmp_path),
        path,
        eos_id,
        special_as_text=special_as_text,
    )
    token_ids = read_tokens(spark, str(tmp_path)).first().ids
    assert token_ids == [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]
    assert token_ids.count(eos_id) == (1 if special_as_text else 2)
