"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "block",
        "home",
        "offset",
        "size",
        "length",
        "start",
        "words",
        "position",
        "fingerprint",
        "count",
    ),
    *(
        "kept",
        "ids",
        "score",
        "spans",
        "secrets",
        "pseudonyms",
        "n_words",
        "is_good",
        "item_id",
        "input_0",
        "_lane",
    ),
)
_SYLLABLES = "ta ri mon el su ka vo den ul pre zi né ho bar quo ül fa gi lem or".split()
_COMMON_WORDS = "the of and to in is".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words, determined by ``seed``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(num_words)
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.randrange(10**6), 1)
    return " ".join(words)


def generate_edge_case_documents() -> list[Document]:
    """Generate documents with exact duplicates, near-duplicates and shared passages.

    Also includes null, empty, repetitive, non-Latin and long texts, and duplicate, null and very large IDs.
    """
    passage = generate_text(1, 70)
    line = generate_text(2, 15)
    original = generate_text(3, 400)
    texts = [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r ",
            "one",
            "Two words",
            "TWO  WORDS",
            "nul\x00byte and\u00a0no\u2003break\x85here",
        ),
        *(
            "漢字かな交じり文" * 20,
            "前" + "漢字かな交じり文" * 9,
            "🎵 " * 40,
            "🎵 " * 39 + "🎶",
            "a" * 3000,
            "a" * 49,
            "a" * 50,
        ),
        *("la " * 200, "la " * 13, "la " * 12, f"{line}\n" * 12),
        *(generate_text(10 + i, 20 + 9 * i) for i in range(25)),
        *(
            f"{generate_text(100 + i, i % 30)} {passage} {generate_text(200 + i % 7, 25)}"
            for i in range(40)
        ),
        *(
            f"{generate_text(300 + i, 60)}\n{line}\n{generate_text(400 + i % 3, 9)}"
            for i in range(20)
        ),
        *[original] * 30,
        *(apply_random_edits(original, i, 1 + i % 12) for i in range(30)),
        f"{generate_text(4, 20_000)} {passage}",
    ]
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    duplicate_row_text = generate_text(5, 80)
    null_id_text = generate_text(6, 80)
    id_edge_cases = [
        (2000, duplicate_row_text),
        (2000, duplicate_row_text),
        (2001, generate_text(7, 60)),
        (2001, passage),
    ]
    id_edge_cases += [(None, null_id_text), (None, None), (2**62, null_id_text)]
    return [*zip(ids, texts), *id_edge_cases]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = create_df(spark, documents, "doc_id long, text string")
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as plain tuples in a deterministic order, even if they contain nulls, lists or structs."""

    def structs_to_tuples(value):
        if isinstance(value, dict):
            return tuple(map(structs_to_tuples, value.values()))
        return list(map(structs_to_tuples, value)) if isinstance(value, list) else value

    return sorted(
        (
            map(structs_to_tuples, rows.toArrow().to_pylist())
            if isinstance(rows, DataFrame)
            else rows
        ),
        key=repr,
    )


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    flagged = set(positions)
    starts = (pos for pos in flagged if pos - 1 not in flagged)
    ends = (pos + 1 for pos in flagged if pos + 1 not in flagged)
    return list(zip(sorted(starts), sorted(ends)))


def rank_of(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
