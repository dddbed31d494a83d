import math
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from earshot.llm.piece_lattice import Vocabulary
from earshot.llm.pieces import (
    decode,
    encode_n_best,
    load_vocabulary,
    segment_batch,
    explode_segmentations,
)
from earshot.llm.queries import PIECE_MODEL_FILE, get_tokenizer_path
from earshot.llm.ragged import RaggedArray
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_edge_case_documents,
)
from tests.support import create_df


@cache
def model_bytes() -> bytes:
    return Path(get_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_bytes())


@cache
def unigram_model_bytes() -> bytes:
    # The model type is field 3 of the trainer spec, followed by the vocabulary size.
    return patch_model_field(b"\x18\x02\x20", b"\x18\x01\x20")


@cache
def piece_scores() -> dict[str, float]:
    normal_ids = (
        id_
        for id_ in range(3, library().get_piece_size())
        if not library().is_byte(id_)
    )
    return {
        library().id_to_piece(id_).replace("▁", " "): library().get_score(id_)
        for id_ in normal_ids
    }


@cache
def scores_by_rank() -> dict[str, float]:
    ranked = sorted(piece_scores(), key=piece_scores().get, reverse=True)
    weights = {piece: 1 / (rank + 100) for rank, piece in enumerate(ranked, 1)}
    total = sum(weights.values())
    return {
        piece: round(math.log(weight / total) * 2**20) / 2**20
        for piece, weight in weights.items()
    }


def compute_nbest_scores(
    scores: dict[str, float], text: str, n_best: int
) -> list[float]:
    """Compute the n-best segmentation scores by dynamic programming over prefixes."""
    prefixed_text = f" {text}" if text else ""
    unk_score = min(scores.values()) - 10
    best_scores = [[0.0]]
    for end in range(1, len(prefixed_text) + 1):
        edges = [
            (start, scores[prefixed_text[start:end]])
            for start in range(end)
            if prefixed_text[start:end] in scores
        ]
        edges += [] if prefixed_text[end - 1] in scores else [(end - 1, unk_score)]
        path_scores = (
            prefix_score + score
            for start, score in edges
            for prefix_score in best_scores[start]
        )
        best_scores.append(sorted(path_scores, reverse=True)[:n_best])
    return best_scores[-1]


def patch_model_field(old: bytes, new: bytes) -> bytes:
    """Return the serialized model with the last occurrence of ``old`` replaced by ``new``."""
    before, _, after = model_bytes().rpartition(old)
    return before + new + after


@pytest.mark.parametrize(
    "model, scores",
    [(unigram_model_bytes, piece_scores), (model_bytes, scores_by_rank)],
)
@given(
    st.lists(st.text("thein  é梦\n▁𐍈", max_size=24), min_size=1, max_size=4),
    st.integers(1, 9),
)
@settings(deadline=None, database=None)
def test_nbest_search_returns_top_scores_in_order(model, scores, texts, n_best):
    result = segment_batch(
        load_vocabulary(model()), RaggedArray.of_bytes(pa.array(texts)), n_best
    )
    for text, score, alternatives in zip(
        texts, result["score"], result["alternatives"]
    ):
        assert [
            score,
            *(alt_score for alt_score, _ in alternatives),
        ] == compute_nbest_scores(scores(), text, n_best)


def test_nbest_paths_match_sentencepiece(spark, tmp_path):
    unigram_processor = SentencePieceProcessor(model_proto=unigram_model_bytes())
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(unigram_model_bytes())
    texts = [
        "the weather in the north is rather nice",
        "internationalization",
        "segmentation of several words",
    ]
    paths = explode_segmentations(
        encode_n_best(create_documents_df(spark, enumerate(texts)), str(model_path))
    ).collect()
    for doc_id, text in enumerate(texts):
        assert [
            path.ids for path in sorted(paths) if path.doc_id == doc_id
        ] == unigram_processor.nbest_encode_as_ids(text, 5)


def test_bpe_model_preserves_whole_word_tokens():
    texts = [
        "The international committee recommended further investigation.",
        "Listeners played music all night.",
    ]
    result = segment_batch(
        load_vocabulary(model_bytes()), RaggedArray.of_bytes(pa.array(texts)), 1
    )
    assert result["ids"][0].as_py() == library().encode(texts[0])
    assert result["n_pieces"].sum() <= sum(map(len, library().encode(texts)))


def test_segmentations_are_distinct_and_round_trip(spark):
    documents = [
        *generate_edge_case_documents(),
        (3000, "  two  spaces, a sign ▁ and <s> <0x41> "),
        (3001, " " * 100),
    ]
    encoded_df = encode_n_best(
        create_documents_df(spark, documents),
        get_tokenizer_path(PIECE_MODEL_FILE),
        keep=["doc_id", "text"],
    )
    assert sort_rows(encoded_df.select("doc_id", "round_trip")) == sort_rows(
        (doc_id, True) for doc_id, _ in documents
    )
    decoded_df = decode(encoded_df, get_tokenizer_path(PIECE_MODEL_FILE))
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in documents
    )

    paths = explode_segmentations(encoded_df, ["text"]).distinct().collect()
    assert all(library().decode(path.ids) == (path.text or "") for path in paths)
    assert len({(path.text, path.rank) for path in paths}) == len(paths)
    assert len({(path.text, *path.ids) for path in paths}) == len(paths)
    assert {path.rank for path in paths} == {1, 2, 3, 4, 5}


def test_decode_handles_null_special_and_invalid_ids(spark):
    hello_ids = library().encode("hello")
    lead_byte_id = library().piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *hello_ids, 2]),
        (4, [*hello_ids, None, -7, 10**6]),
        (5, [lead_byte_id]),
    ]
    decoded_df = decode(
        create_df(spark, rows, "doc_id long, ids array<int>"),
        get_tokenizer_path(PIECE_MODEL_FILE),
    )
    assert sort_rows(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, "hello"),
        (4, "hello���"),
        (5, "�"),
    ]


@cache
def tiny_model(
    normalizer: bytes = b"", pieces: str = "▁ a b n ▁a ▁b an na ▁ban ana nan"
) -> bytes:
    """Build a synthetic unigram model without byte fallback as a manually serialized protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, kind: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, kind),
        )

    normal_pieces = (
        encode_piece(text, -1 - 2.0**-rank, kind=1)
        for rank, text in enumerate(pieces.split())
    )
    return b"".join(
        [encode_piece("<unk>", 0, kind=2), *normal_pieces, encode_field(3, normalizer)]
    )


# Normalizer spec fields 3 and 4 add a leading space and remove extra whitespace. Both are enabled by default.
@pytest.mark.parametrize(
    "normalizer", [b"", b"\x18\x00", b"\x20\x00", b"\x18\x00\x20\x00"]
)
@given(st.lists(st.text("aabn  é梦▁", max_size=7), min_size=1, max_size=4))
@settings(deadline=None, database=None)
def test_normalizing_models_without_byte_fallback_match_sentencepiece(
    normalizer, texts
):
    model = tiny_model(normalizer)
    processor = SentencePieceProcessor(model_proto=model)
    result = segment_batch(
        load_vocabulary(model), RaggedArray.of_bytes(pa.array(texts)), 200
    )
    for row, text in enumerate(texts):
        paths = [best_ids := result["ids"][row].as_py()]
        for _, edits in result["alternatives"][row]:
            paths.append(list(best_ids))
            for start, length, ids in reversed(edits):
                paths[-1][start : start + length] = ids
        assert sorted(paths) == sorted(processor.nbest_encode_as_ids(text, 200))
        assert sorted(best_ids) == sorted(processor.encode(text))
        assert result["round_trip"][row].as_py() == (processor.decode(best_ids) == text)


def test_unknown_run_decodes_to_one_replacement_character_without_byte_fallback(
    spark, tmp_path
):
    model_path = tmp_path / "tiny.model"
    model_path.write_bytes(tiny_model())
    encoded_df = encode_n_best(
        create_documents_df(spark, enumerate([" banana  梦é a", None, "  "])),
        str(model_path),
    )
    assert sort_rows(decode(encoded_df, str(model_path))) == [
        (0, "banana \ufffd a"),
        (1, ""),
        (2, ""),
    ]


def test_rejects_model_with_pieces_crossing_word_boundaries():
    with pytest.raises(ValueError):
        Vocabulary(tiny_model(pieces="▁ a a▁a"))


def test_encode_n_best_handles_empty_input(spark):
    assert encode_n_best(
        create_documents_df(spark, []), get_tokenizer_path(PIECE_MODEL_FILE)
    ).isEmpty()
