"""SentencePiece N-best encoding and decoding of whole documents.

A segmentation's score is the sum of its pieces' log probabilities. For a unigram model, this matches the model's own
ranking. A BPE model stores only merge ranks, so probabilities are estimated from those. The resulting best path is
about as short as the standard BPE encoding and segments most words, though not all, the same way.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.piece_lattice import Lattice, Vocabulary
from earshot.llm.ragged import RaggedArray, dictionary_encode_rows
from earshot.llm.tasks import Columns, map_column

N_BEST = 5

_ENCODED_SCHEMA = (
    "ids array<int>, n_pieces long, score double, round_trip boolean, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"
)
_SPACE_BYTE = ord(" ")

# A lattice uses roughly 100x the memory of its input texts.
_LATTICE_TEXT_BYTES = 256 << 10


def encode_n_best(
    docs: DataFrame,
    model_path: str,
    n_best: int = N_BEST,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each text as its best segmentation and up to ``n_best - 1`` alternatives.

    Returns the ``keep`` columns and the best segmentation's ``ids``, ``n_pieces``, ``score`` and ``round_trip``
    (whether it decodes to the original text). Each entry in ``alternatives`` holds a score and ``edits`` relative to
    the best segmentation, which :func:`explode_segmentations` applies. Tie-breaking is deterministic and independent
    of partitioning. A text does not round-trip if normalization changes it or if it contains characters with neither
    a piece nor a byte fallback; each run of such characters becomes a single unknown id.

    Null and empty texts have no pieces or alternatives. Texts are processed independently, so duplicate rows and null
    ids are preserved. Empty input returns no rows. Other columns are ignored, and output columns overwrite ``keep``
    columns of the same name.
    """
    if n_best < 1:
        raise ValueError("At least the best segmentation is needed.")
    model = Path(model_path).read_bytes()

    def encode_batch(texts: pa.Array) -> Columns:
        return segment_batch(
            load_vocabulary(model), RaggedArray.of_bytes(texts), n_best
        )

    return map_column(
        docs,
        F.make_valid_utf8("text"),
        encode_batch,
        _ENCODED_SCHEMA,
        keep,
        _LATTICE_TEXT_BYTES,
    )


def explode_segmentations(
    encoded_df: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Explode :func:`encode_n_best` output to one row per segmentation, with 1-based ``rank``, ``score`` and ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        edit_end = edit["start"] + edit["length"]
        return F.concat(
            F.slice(ids, 1, edit["start"]),
            edit["ids"],
            F.slice(ids, edit_end + 1, F.size(ids) - edit_end),
        )

    def expand_alternative(alternative: Column) -> Column:
        ids = F.aggregate(F.reverse(alternative["edits"]), "ids", apply_edit)
        return F.struct(alternative["score"].alias("score"), ids.alias("ids"))

    segmentations = F.array_prepend(
        F.transform("alternatives", expand_alternative), F.struct("score", "ids")
    )
    exploded_df = encoded_df.select(
        *keep, F.posexplode(segmentations).alias("_place", "_path")
    )
    return exploded_df.select(*keep, (F.col("_place") + 1).alias("rank"), "_path.*")


def decode(
    encoded_df: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` and return the ``keep`` columns with the resulting ``text``.

    Null or empty arrays decode to an empty string, and control ids are skipped. Null ids, out-of-vocabulary ids and
    invalid UTF-8 bytes become the Unicode replacement character.
    """
    model = Path(model_path).read_bytes()

    def decode_batch(ids: pa.Array) -> Columns:
        return {
            "text": _decode_ids(
                load_vocabulary(model), RaggedArray.of_lists(ids)
            ).to_binary()
        }

    non_null_ids = F.transform("ids", lambda token_id: F.coalesce(token_id, F.lit(-1)))
    decoded_df = map_column(encoded_df, non_null_ids, decode_batch, "text binary", keep)
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


@lru_cache(maxsize=1)
def load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def segment_batch(vocabulary: Vocabulary, texts: RaggedArray, n_best: int) -> Columns:
    """Encode a batch of texts. Pieces never cross word boundaries, so the lattice is built on distinct words only."""
    normalized = vocabulary.normalized(texts)
    is_space = normalized.values == _SPACE_BYTE
    words, word_bounds = normalized.cut(is_space & ~np.roll(is_space, 1))
    distinct_words, word_codes = dictionary_encode_rows(words)
    lattice = Lattice(vocabulary, RaggedArray.of_bytes(distinct_words))
    ids_per_word = lattice.best.take(word_codes)
    ids = ids_per_word.joined(word_bounds)

    codes_per_text = RaggedArray(word_codes, word_bounds)
    piece_starts = RaggedArray(ids_per_word.bounds, word_bounds)
    scores = np.bincount(
        codes_per_text.row_numbers(), lattice.scores[word_codes], len(texts)
    ).astype(float)
    alternatives = [
        list(
            _iter_next_best_paths(
                lattice,
                codes_per_text[row],
                piece_starts[row] - ids.bounds[row],
                score,
                n_best - 1,
            )
        )
        for row, score in enumerate(scores.tolist())
    ]
    round_trip = pc.equal(_decode_ids(vocabulary, ids).to_binary(), texts.to_binary())
    best_columns = {
        "ids": ids.to_lists(),
        "n_pieces": ids.lengths,
        "score": scores,
        "round_trip": round_trip,
    }
    return {**best_columns, "alternatives": alternatives}


def _iter_next_best_paths(
    lattice: Lattice,
    word_codes: np.ndarray,
    piece_starts: np.ndarray,
    best_score: float,
    n_paths: int,
) -> Iterator[tuple]:
    """Yield the score and edits for each of a text's ``n_paths`` next-best paths.

    Only the ``n_paths`` words with the smallest score margins are searched: a path that changes any other word cannot
    outscore any of the ``n_paths`` paths that change just one of those words.
    """
    positions = np.sort(
        np.argsort(lattice.margins[word_codes], kind="stable")[:n_paths]
    )
    if not len(positions):
        return
    candidate_words = word_codes[positions].tolist()
    best_path = [lattice.best[word].tolist() for word in candidate_words]
    for loss, path in islice(lattice.search(candidate_words, n_paths + 1), 1, None):
        aligned_words = zip(piece_starts[positions].tolist(), best_path, path)
        yield best_score - loss, [
            (start, len(old_ids), new_ids)
            for start, old_ids, new_ids in aligned_words
            if new_ids != old_ids
        ]


def _decode_ids(vocabulary: Vocabulary, ids: RaggedArray) -> RaggedArray:
    in_vocabulary = (ids.values >= 0) & (ids.values < vocabulary.size)
    texts = vocabulary.spellings.take(
        np.where(in_vocabulary, ids.values, vocabulary.unknown_id)
    ).joined(ids.bounds)
    if not vocabulary.drops_first_space:
        return texts
    text_starts = texts.bounds[:-1][texts.lengths > 0]
    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[text_starts] = texts.values[text_starts] != _SPACE_BYTE
    return texts.where(keep_mask)
