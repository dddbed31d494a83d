"""Test the pipeline on a corpus with one injected case per stage. The low-quality text and card number are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from earshot.llm.pieces import decode
from earshot.llm.queries import PSEUDONYM_KEY_CONF, PIECE_MODEL_FILE, get_tokenizer_path
from earshot.llm.tables import DOCUMENT_SCHEMA
from tests.llm.corpus import CONFLICTING_COLUMNS, sort_rows, generate_text
from tests.support import create_df, write_table

ITEM = generate_text(900, 30)
CARD = "4111111111111111"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 400) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 400).replace(" ", "$$$ ")
    for doc_id in range(100, 108)
}
INJECTED_DOCS = {
    200: "too short",
    201: CLEAN_DOCS[1],
    202: f"{CLEAN_DOCS[2]} end",
    203: f"{generate_text(203, 300)} {ITEM}",
    204: f"{generate_text(204, 300)} {CARD} paid",
    205: None,
}
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, CLEAN_DOCS[3]),
    (3, CLEAN_DOCS[3]),
    (None, CLEAN_DOCS[4]),
    (5, generate_text(5, 3000)),
]


@pytest.fixture(scope="module")
def session(spark):
    session_with_key = spark.newSession()
    session_with_key.conf.set(PSEUDONYM_KEY_CONF, "a key for the tests")
    return session_with_key


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [(doc_id, text, "en", None, None) for doc_id, text in texts.items()],
        ),
        "labels": (
            "doc_id long, quality int",
            [
                (doc_id, int(doc_id in CLEAN_DOCS))
                for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][::2]
            ],
        ),
        "benchmark": ("item_id long, text string", [(1, ITEM)]),
    }
    for name, (ddl, rows) in tables.items():
        write_table(corpus_dir / f"{name}.parquet", rows, StructType.fromDDL(ddl))
    return str(corpus_dir)


def test_pipeline_handles_injected_cases_and_preserves_clean_documents(
    session, data_dir
):
    texts = dict(
        sort_rows(
            decode(
                corpus_pipeline.run(session, data_dir),
                get_tokenizer_path(PIECE_MODEL_FILE),
            )
        )
    )
    pseudonymized_text = texts.pop(204)
    assert texts == CLEAN_DOCS
    assert (
        CARD not in pseudonymized_text
        and len(pseudonymized_text) == len(INJECTED_DOCS[204])
        and pseudonymized_text.startswith(generate_text(204, 300))
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, 5, None]),
        ("simhash_near_dedup", [1, 3, 5, None]),
        ("benchmark_decontamination", [1, 2, 3, 3, 5, None]),
        ("pii_pseudonyms", [1, 2, 3, 3, 5, None]),
        ("sentencepiece_encoding", [1, 2, 3, 3, 5, None]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(session, data_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = create_df(
        session, [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENT_SCHEMA
    )
    result_df = stage(
        session,
        docs.withColumns({column: F.lit("other") for column in CONFLICTING_COLUMNS}),
        data_dir,
    )
    assert [doc_id for (doc_id,) in sort_rows(result_df.select("doc_id"))] == kept
    assert stage is corpus_pipeline.STAGES[-1][1] or result_df.dtypes == docs.dtypes
    assert stage(session, create_df(session, [], DOCUMENT_SCHEMA), data_dir).isEmpty()


def test_n_chars_is_recomputed_after_pseudonymization(session, data_dir):
    texts = [f"born on July {day}, 1976" for day in range(1, 9)]
    docs = create_df(
        session,
        [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    rows = corpus_pipeline.pseudonyms(session, docs, data_dir).collect()
    assert (
        [row.n_chars for row in rows]
        == [len(row.text) for row in rows]
        != list(map(len, texts))
    )
