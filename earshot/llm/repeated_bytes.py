"""Exact substring deduplication across documents, using matching statistics on run-length compressed indexes.

An index of the whole corpus does not fit on one machine, and querying every index shard with every document would
be quadratic. Instead, each window is first assigned a single document to be compared against:

1. A window's anchor is its minimizer, the minimum hash of its shorter substrings. Its owner is the first document
   containing that anchor, so identical windows have the same owner. A window whose anchor appears in no other
   document is not a duplicate.
2. Consecutive windows with the same owner form a candidate passage, and candidates are sharded by owner. Each shard
   indexes the passages from the owners themselves, queries the index with the rest, and records full-window matches.
3. A window not found in its owner may still occur in another earlier document. These windows are resharded, using
   the whole window as the anchor, until none remain. Each round resolves the owners' windows, so the loop terminates.

Hashes are only used to select candidates. Every removed byte is verified by an exact match in an index.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import blocks
from earshot.llm.hashing import mix, reduce_sliding_windows
from earshot.llm.ragged import RaggedArray, dictionary_encode_rows, merge_spans
from earshot.llm.run_index import RunIndex
from earshot.llm.shared_keys import Continuation, BlockKeys, find_shared_keys
from earshot.llm.tasks import Columns, ddl_to_arrow_schema
from earshot.operators.joins import join_skewed
from earshot.sources.storage import materialize, release

WINDOW_BYTES = 50
SHARD_BYTES = 1 << 20

# An owner whose candidates exceed 1 / _LANES_PER_SHARD of a shard is salted across several lanes to limit skew.
_LANES_PER_SHARD = 8
# Number of windows per chunk when computing anchors, so that the hashes stay in the CPU cache.
_CHUNK_WINDOWS = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = blocks.BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    anchor: int | None = None,
) -> DataFrame:
    """Remove byte sequences that also occur in an earlier document.

    Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans and remaining bytes (``kept``).

    A byte of the UTF-8 text is removed if it is part of a ``window``-byte sequence that also occurs in the original
    text of a document with a smaller id. Removal may split a multi-byte character. ``block_bytes`` and
    ``shard_bytes`` only control partitioning. ``anchor`` (half a window by default) does not affect the result
    either; a longer anchor shuffles more keys but produces fewer false candidates.

    Null and empty texts have zero bytes. A text larger than a block gets its own block. Rows with the same id are
    not deduplicated against each other, and each gets an output row. Null ids sort last. Empty input returns no
    rows, and other columns are ignored.
    """
    anchor = anchor or math.ceil(window / 2)
    if not 1 <= anchor <= window:
        raise ValueError("An anchor needs at least one byte and must fit the window.")
    doc_blocks_df = blocks.build_document_blocks(docs, block_bytes)
    pending_df = doc_blocks_df
    pending_bytes = blocks.sum_block_sizes(doc_blocks_df)
    round_results = []
    while pending_bytes or not round_results:
        extract_keys = partial(
            _extract_anchor_keys, window=window, anchor=anchor, seed=len(round_results)
        )
        expected_keys = 2 * pending_bytes / (window - anchor + 2)
        candidates_df = find_shared_keys(
            pending_df,
            extract_keys,
            f"{blocks.PASSAGE_SCHEMA}, owner long",
            expected_keys,
        )
        if round_results:
            release(pending_df)
        round_results.append(
            materialize(_match_excerpts(candidates_df, window, shard_bytes))
        )
        release(candidates_df)
        # Later rounds produce a key for nearly every byte, so use smaller blocks.
        pending_df = blocks.build_passage_blocks(
            round_results[-1].where("text is not null").drop("length"), block_bytes // 2
        )
        pending_bytes = blocks.sum_block_sizes(pending_df)
        anchor = window

    matches_df = reduce(DataFrame.unionByName, round_results).where("text is null")
    matches_df = matches_df.select(
        F.col("home").alias("block"), "row", "offset", "length"
    )
    return blocks.map_blocks(
        doc_blocks_df,
        matches_df,
        _cut,
        f"doc_id long, n_bytes long, removed {blocks.SPANS_TYPE}, kept binary",
    )


def _extract_anchor_keys(
    passages: pa.Table, window: int, anchor: int, seed: int
) -> tuple[BlockKeys, Continuation]:
    """Return one key per run of windows with the same anchor, and a callback that builds candidates from their owners."""
    texts = RaggedArray.of_bytes(passages["text"])
    minimizers = np.zeros(len(texts.values), np.uint64)
    for start in range(0, len(minimizers) - window + 1, _CHUNK_WINDOWS):
        chunk = texts.values[start : start + _CHUNK_WINDOWS + window - 1] + np.uint64(
            1 + 256 * seed
        )
        chunk_minimizers = reduce_sliding_windows(
            reduce_sliding_windows(chunk, anchor, mix), window - anchor + 1, np.minimum
        )
        minimizers[start : start + len(chunk_minimizers)] = chunk_minimizers
    starts, ends = texts.runs(texts.fits(window), minimizers)
    rows = texts.row_at(starts)

    def build_candidates(is_shared: np.ndarray, owners: np.ndarray) -> Columns:
        first_indices, merged_ends = merge_spans(
            starts[is_shared], ends[is_shared], rows[is_shared], owners
        )
        merged_starts = starts[is_shared][first_indices]
        text = RaggedArray.of_spans(
            texts.values, merged_starts, merged_ends + window - 1
        ).to_binary()
        return {
            **blocks.locate_positions(passages, texts, merged_starts),
            "text": text,
            "owner": owners[first_indices],
        }

    # Minimizers are biased toward small values, so rehash them for a uniform distribution.
    keys = BlockKeys(
        mix(minimizers[starts], 1),
        blocks.get_sortable_doc_ids(passages)[rows],
        minimizers[starts] if anchor == window else None,
    )
    return keys, build_candidates


def _match_excerpts(
    candidates_df: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Match candidates against their owners. Return passages with a ``length``; only unmatched ones keep their text."""
    is_from_owner = F.coalesce("doc_id", F.lit(blocks.MAX_DOC_ID)) == F.col("owner")
    owner_bytes = F.sum(F.when(is_from_owner, F.length("text")))
    total_bytes = F.sum(F.length("text"))
    # The owner's passages are replicated to each of its lanes, so size each lane to hold at least that much.
    num_lanes = F.ceil(
        total_bytes / F.greatest(2 * owner_bytes, F.lit(shard_bytes / _LANES_PER_SHARD))
    )
    owner_stats_df = materialize(
        candidates_df.groupBy("owner").agg(
            num_lanes.alias("lanes"), total_bytes.alias("size")
        )
    )
    num_shards = math.ceil(blocks.sum_block_sizes(owner_stats_df) / shard_bytes) or 1

    skewed_owners_df = materialize(owner_stats_df.where("lanes > 1").drop("size"))
    salted_df = join_skewed(candidates_df, skewed_owners_df, "owner", "left").fillna(
        {"lanes": 1}
    )
    hashed_lane = F.array(F.pmod(F.xxhash64("row", "offset"), "lanes"))
    salted_df = salted_df.withColumn(
        "lane",
        F.explode(
            F.when(is_from_owner, F.expr("sequence(0L, lanes - 1)")).otherwise(
                hashed_lane
            )
        ),
    )
    shard = F.pmod(F.xxhash64("owner", "lane"), num_shards).alias("shard")
    ddl = f"{blocks.PASSAGE_SCHEMA}, length long"
    schema = ddl_to_arrow_schema(ddl)

    def match_candidates(candidates: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.Table.from_pydict(columns, schema)
            for columns in _match_shard(candidates, window)
        )

    sharded_df = salted_df.select(
        *candidates_df.drop("owner").columns, is_from_owner.alias("is_own"), shard
    )
    return sharded_df.groupBy("shard").applyInArrow(match_candidates, ddl)


def _match_shard(candidates: pa.Table, window: int) -> list[Columns]:
    is_from_owner = candidates["is_own"].to_numpy()
    index = RunIndex(
        RaggedArray.of_bytes(candidates["text"].filter(is_from_owner).unique()), window
    )
    query_passages = candidates.filter(~is_from_owner)
    texts = RaggedArray.of_bytes(query_passages["text"])
    distinct_texts, text_indices = dictionary_encode_rows(texts)
    queries = RaggedArray.of_bytes(distinct_texts)
    is_full_match = (
        RaggedArray(index.matching_statistics(queries) == window, queries.bounds)
        .take(text_indices)
        .values
    )

    def build_passages(mask: np.ndarray, with_text: bool) -> Columns:
        starts, ends = texts.runs(mask)
        ends = ends + window - 1
        text = (
            RaggedArray.of_spans(texts.values, starts, ends).to_binary()
            if with_text
            else [None] * len(starts)
        )
        return {
            **blocks.locate_positions(query_passages, texts, starts),
            "text": text,
            "length": ends - starts,
        }

    return [
        build_passages(is_full_match, False),
        build_passages(texts.fits(window) & ~is_full_match, True),
    ]


def _cut(documents: pa.Table, marks: pa.Table) -> Columns:
    texts = RaggedArray.of_bytes(documents["text"])
    is_removed, spans = blocks.compute_mask_and_spans(documents, texts, marks)
    deduplicated_texts = texts.where(~is_removed).to_binary()
    return {
        "doc_id": documents["doc_id"],
        "n_bytes": texts.lengths,
        "removed": spans,
        "kept": deduplicated_texts,
    }
