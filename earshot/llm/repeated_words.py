"""Word n-gram deduplication across documents, doubling the n-gram length at each level.

Two documents can share an n-gram only if they share all the shorter n-grams within it. Each level therefore finds
the shared n-grams of one length and passes only the spans they cover to the next level, which doubles the length,
until no span is long enough. One step is shortened to hit the removal threshold exactly; the levels above it
distinguish short overlaps from long ones. The default lengths are 4, 8, 13, 26, 52 and so on.

An n-gram's hash is computed from the hashes of its halves (Karp, Miller and Rosenberg, 1972). Below the removal
threshold the hashes are short, since a collision only adds a false candidate. From the threshold on they have over
96 bits.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import blocks
from earshot.llm.hashing import mix, reduce_sliding_windows, hash_rows
from earshot.llm.ragged import RaggedArray, split_words
from earshot.llm.shared_keys import Continuation, BlockKeys, find_shared_keys
from earshot.llm.tasks import Columns

WINDOW_WORDS = 13
FIRST_LEVEL = 4

# Approximate bytes per word, only used to estimate word counts from byte sizes.
_WORD_BYTES = 6

_LEVEL_SCHEMA = (
    "block long, passages binary, size long, sharing array<long>, "
    "marks array<struct<row: long, offset: long, length: long>>"
)


def remove_repeated_words(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    first_level: int = FIRST_LEVEL,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Remove word sequences that also occur in an earlier document.

    Return each row's ``doc_id``, ``n_words``, maximal ``removed`` word spans, remaining text (``kept``) and
    ``longest_shared``: the highest level of at least ``window`` words at which the row shares an n-gram with any
    other document, or zero.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a ``window``-word
    sequence that also occurs in the original text of a document with a smaller id. The remaining words are joined
    with single spaces. Larger corpora repeat more short n-grams by chance, so they benefit more from a higher
    ``first_level``.

    Null and empty texts have zero words. A text larger than a block gets its own block. Rows with the same id count
    as one document, and each gets an output row. Null ids sort last. Empty input returns no rows, and other columns
    are ignored.
    """
    if min(window, first_level) < 1:
        raise ValueError("A window needs at least one word.")
    doc_blocks_df = blocks.build_document_blocks(docs, block_bytes)
    candidates_df = doc_blocks_df
    candidate_bytes = blocks.sum_block_sizes(doc_blocks_df)
    length = min(first_level, window)
    level_results = []
    while candidate_bytes or not level_results:
        next_length = min(2 * length, window) if length < window else 2 * length
        extract_keys = partial(
            _extract_window_keys, length=length, longer=next_length, window=window
        )
        level_df = find_shared_keys(
            candidates_df,
            extract_keys,
            _LEVEL_SCHEMA,
            candidate_bytes / _WORD_BYTES,
            with_first_docs=length >= window,
        )
        level_results.append(
            level_df.select("block", F.lit(length).alias("length"), "sharing", "marks")
        )
        candidates_df = level_df.where("size > 0")
        candidate_bytes = blocks.sum_block_sizes(level_df)
        length = next_length

    ddl = f"doc_id long, n_words long, removed {blocks.SPANS_TYPE}, kept binary, longest_shared long"
    result_df = blocks.map_blocks(
        doc_blocks_df, reduce(DataFrame.unionByName, level_results), _cut, ddl
    )
    return result_df.withColumn("kept", F.rtrim(F.col("kept").cast("string")))


def _extract_window_keys(
    passages: pa.Table, length: int, longer: int, window: int
) -> tuple[BlockKeys, Continuation]:
    """Return a key per n-gram of ``length`` words, and a callback that builds the level's result from the shared keys."""
    words, bounds = split_words(RaggedArray.of_bytes(passages["text"]))
    word_hashes = hash_rows(words, 2 if length >= window else 1)
    tokens = RaggedArray(word_hashes[0], bounds)
    starts = np.flatnonzero(tokens.fits(length))
    rows = tokens.row_numbers()[starts]
    doc_ids = blocks.get_sortable_doc_ids(passages)[rows]
    ngram_hashes = [
        reduce_sliding_windows(hashes, length, mix)[starts] for hashes in word_hashes
    ]

    def merge_ngrams(ngram_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.zeros(len(words), bool)
        mask[ngram_starts] = True
        run_starts, run_ends = tokens.runs(mask)
        return run_starts, run_ends + length - 1

    def build_level_result(
        is_shared: np.ndarray, first_docs: np.ndarray | None
    ) -> Columns:
        span_starts, span_ends = merge_ngrams(starts[is_shared])
        span_starts, span_ends = (
            span_starts[span_ends - span_starts >= longer],
            span_ends[span_ends - span_starts >= longer],
        )
        texts = RaggedArray.of_spans(
            words.values, words.bounds[span_starts], words.bounds[span_ends]
        )
        next_candidates = pa.table(
            {
                **blocks.locate_positions(passages, tokens, span_starts),
                "text": texts.to_binary(),
            }
        )

        span_starts, span_ends = merge_ngrams(
            starts[is_shared][first_docs < doc_ids[is_shared]]
            if length == window
            else starts[:0]
        )
        match_locations = blocks.locate_positions(passages, tokens, span_starts)
        return {
            "block": passages["home"][:1],
            "passages": [blocks.pack(next_candidates)],
            "size": [len(texts.values)],
            "sharing": [
                (
                    passages["row"].take(pc.unique(rows[is_shared])).unique().to_numpy()
                    if length >= window
                    else []
                )
            ],
            "marks": [
                list(
                    zip(
                        match_locations["row"].to_pylist(),
                        match_locations["offset"].tolist(),
                        (span_ends - span_starts).tolist(),
                    )
                )
            ],
        }

    return BlockKeys(ngram_hashes[0], doc_ids, *ngram_hashes[1:]), build_level_result


def _cut(documents: pa.Table, findings: pa.Table) -> Columns:
    words, bounds = split_words(RaggedArray.of_bytes(documents["text"]))
    tokens = RaggedArray(words.lengths, bounds)
    matches = pa.Table.from_struct_array(findings["marks"].combine_chunks().flatten())
    is_removed, spans = blocks.compute_mask_and_spans(documents, tokens, matches)
    deduplicated_texts = (
        words.joined(bounds).where(np.repeat(~is_removed, words.lengths)).to_binary()
    )

    matched_rows = RaggedArray.of_lists(findings["sharing"].combine_chunks())
    ngram_lengths = findings["length"].to_numpy()[matched_rows.row_numbers()]
    longest_shared = np.zeros(len(tokens), np.int64)
    np.maximum.at(
        longest_shared, matched_rows.values - documents["row"][0].as_py(), ngram_lengths
    )
    columns = {
        "n_words": tokens.lengths,
        "removed": spans,
        "kept": deduplicated_texts,
        "longest_shared": longest_shared,
    }
    return {"doc_id": documents["doc_id"], **columns}
