"""Near-duplicate clustering with SimHash fingerprints and exact, tiled Hamming distance comparison.

A tile holds distinct fingerprints with the same popcount. The Hamming distance between two fingerprints is at least
the difference of their popcounts, so only tiles whose popcounts are within the maximum distance are paired. Each
pair is compared using XOR and popcount, and emits a spanning forest instead of every matching edge.

Popcount filtering alone would still leave half of all pairs to compare. Fingerprints are therefore also assigned to
buckets of bounded size (the ``sheet`` column), such that any two within the maximum distance share a bucket, and
tiles are only compared within a bucket.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from earshot.executors import ship_package
from earshot.llm.ragged import RaggedArray, lengths_to_bounds, expand_spans, split_words
from earshot.llm.tables import document_join_key
from earshot.llm.tasks import map_column
from earshot.operators.graph import connected_components
from earshot.operators.joins import broadcast_if_fits, join_skewed
from earshot.session import get_shuffle_partitions
from earshot.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

TILE_SIZE = 4096
BUCKET_SIZE = 32_768

# Number of tile rows compared at a time, so that the XOR results stay in the CPU cache.
_STRIP_ROWS = 16
_TILE_KEYS = ["sheet", "ones", "part"]


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep_cols`` and its 64-bit SimHash ``fingerprint`` as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the ASCII-lowercased shingles, counting
    duplicates. A text shorter than a shingle is treated as one shingle. Null texts and texts without words have a
    fingerprint of zero.
    """

    def compute_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"fingerprint": _majority_bits(_hash_shingles(texts, shingle_words))}

    return map_column(docs, F.col("text"), compute_batch, "fingerprint long", keep_cols)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two fingerprints are connected if they differ in at most ``max_distance`` bits. ``tile_size`` and ``bucket_size``
    only control partitioning. Null and empty texts fall in the same cluster. Rows with the same id are each clustered
    by their own text, and a null id is only chosen if the cluster has no other id. Empty input returns no rows, and
    other columns are ignored.
    """
    members_df = _assign_clusters(
        docs, shingle_words, max_distance, tile_size, bucket_size
    )
    return members_df.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. Duplicate rows are kept only once."""
    members_df = _assign_clusters(
        docs, shingle_words, max_distance, TILE_SIZE, BUCKET_SIZE
    )
    key_counts_df = members_df.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys_df = materialize(key_counts_df.where("not leads or count > 1"))
    repeated_leaders_df = materialize(duplicate_keys_df.where("leads"))
    unique_rows_df = docs.join(
        broadcast_if_fits(duplicate_keys_df),
        document_join_key(docs) == duplicate_keys_df["key"],
        "left_anti",
    )
    if repeated_leaders_df.isEmpty():
        return unique_rows_df
    repeated_rows_df = docs.join(
        broadcast_if_fits(repeated_leaders_df),
        document_join_key(docs) == repeated_leaders_df["key"],
        "left_semi",
    )
    return unique_rows_df.unionByName(
        repeated_rows_df.dropDuplicates(["doc_id", "text"])
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int, bucket_size: int
) -> DataFrame:
    """Return (``source``, ``target``) edges that connect near-duplicates among the given distinct fingerprints.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    spark = fingerprints_df.sparkSession
    ship_package(spark)
    bucketed_df = _assign_buckets(
        fingerprints_df, max_distance, bucket_size
    ).withColumn("ones", F.bit_count("fingerprint"))
    tile_counts_df = materialize(
        bucketed_df.groupBy("sheet", "ones").agg(
            F.ceil(F.count("*") / tile_size).alias("parts")
        )
    )
    assigned_df = join_skewed(
        bucketed_df, tile_counts_df, ["sheet", "ones"]
    ).withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
    tiles_df = materialize(
        assigned_df.groupBy(*_TILE_KEYS).agg(
            F.sort_array(F.collect_list("fingerprint")).alias("tile")
        )
    )

    candidate_popcounts = F.explode(
        F.sequence("ones", F.col("ones") + max_distance)
    ).alias("ones")
    source_tile_key = F.struct("ones", "part").alias("home")
    probe_tiles_df = tiles_df.select(
        "sheet", source_tile_key, F.col("tile").alias("visitor"), candidate_popcounts
    )
    candidate_pairs_df = probe_tiles_df.join(
        tile_counts_df, ["sheet", "ones"]
    ).withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    unique_pairs_df = candidate_pairs_df.where(
        F.col("home") <= F.struct("ones", "part")
    )
    # Comparison is CPU-heavy relative to the data size, so repartition explicitly to prevent size-based coalescing.
    tile_pairs_df = (
        unique_pairs_df.repartition(get_shuffle_partitions(spark), *_TILE_KEYS)
        .join(tiles_df, _TILE_KEYS)
        .select("visitor", "tile")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = map(RaggedArray.of_lists, batch.columns)
            for i in range(batch.num_rows):
                yield pa.record_batch(
                    _find_spanning_edges(left[i], right[i], max_distance),
                    ["source", "target"],
                )

    # Tiles are sorted, so fingerprints that share several buckets tend to produce the same edges in each.
    return tile_pairs_df.mapInArrow(
        compare_tiles, "source long, target long"
    ).distinct()


def _assign_clusters(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    tile_size: int,
    bucket_size: int,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its cluster's representative (``leader``)."""
    fingerprints_df = materialize(
        compute_fingerprints(
            docs.select(document_join_key(docs).alias("key"), "text"),
            shingle_words,
            ["key"],
        )
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    # Deduplicate by fingerprint so that any number of exact copies becomes a single node.
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, tile_size, bucket_size)
    )
    connected_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    leaders_df = join_skewed(
        connected_df,
        connected_df.groupBy("component").agg(min_key.alias("leader")),
        "component",
    )
    clusters_df = distinct_df.join(
        leaders_df.select("fingerprint", "leader"), "fingerprint", "left"
    )
    leader_lookup_df = clusters_df.select(
        "fingerprint", F.coalesce("leader", "key").alias("leader")
    )
    return join_skewed(fingerprints_df, leader_lookup_df, "fingerprint")


def _hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    words, bounds = split_words(RaggedArray.of_bytes(pc.ascii_lower(texts)))
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = expand_spans(bounds[:-1], bounds[:-1] + shingle_counts)
    ends = (
        words.bounds[
            np.minimum(
                first_words + shingle_words, np.repeat(bounds[1:], shingle_counts)
            )
        ]
        - 1
    )
    shingles = map(
        words.values.tobytes().__getitem__,
        map(slice, words.bounds[first_words].tolist(), ends.tolist()),
    )
    return RaggedArray(
        np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(ends)
        ),
        lengths_to_bounds(shingle_counts),
    )


def _majority_bits(hashes: RaggedArray) -> np.ndarray:
    hash_bytes = np.ascontiguousarray(hashes.values.view(np.uint8).reshape(-1, 8).T)
    fingerprints = np.zeros(len(hashes), np.uint64)
    for bit in range(64):
        set_bit_counts = hashes.sums((hash_bytes[bit // 8] >> bit % 8) & 1)
        fingerprints |= (2 * set_bit_counts > hashes.lengths).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def _assign_buckets(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return one row for each ``fingerprint`` and each bucket (``sheet``) it belongs to.

    The bits are split into bands, so two fingerprints within ``max_distance`` differ in at most that many bands.
    There is one hash table per combination of ignored bands, and the remaining bits select the bucket in that table.
    Uses the fewest bands that leave enough bits to address every bucket.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The radius must be from 0 to 63 bits.")
    num_buckets = math.ceil(fingerprints_df.count() / bucket_size) or 1
    num_bands = next(
        (
            n
            for n in range(max_distance + 1, 64)
            if 2 ** (64 * (n - max_distance) // n) >= num_buckets
        ),
        64,
    )
    band_combinations = combinations(range(num_bands), max_distance)
    masks = (
        sum(1 << bit for bit in range(64) if bit % num_bands not in ignored)
        for ignored in band_combinations
    )
    masked_bits = (
        F.col("fingerprint").bitwiseAND(int(np.uint64(mask).view(np.int64)))
        for mask in masks
    )
    bucket_ids = (
        F.pmod(F.xxhash64(bits, F.lit(table_id)), num_buckets) + table_id * num_buckets
        for table_id, bits in enumerate(masked_bits)
    )
    return fingerprints_df.select(
        "fingerprint", F.explode(F.array(*bucket_ids)).alias("sheet")
    )


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Compare two tiles and return one edge from each non-root fingerprint to the root of its connected component."""
    fingerprints = np.concatenate((left, right))
    roots = np.arange(len(fingerprints))
    right_bits = right.view(np.uint64)
    for start in range(0, len(left), _STRIP_ROWS):
        is_match = (
            np.bitwise_count(
                left[start : start + _STRIP_ROWS, None].view(np.uint64) ^ right_bits
            )
            <= max_distance
        )
        left_indices, right_indices = np.divmod(np.flatnonzero(is_match), len(right))
        if len(left_indices):
            is_distinct = left[start + left_indices] != right[right_indices]
            roots = _union_components(
                roots,
                start + left_indices[is_distinct],
                len(left) + right_indices[is_distinct],
            )
    is_non_root = fingerprints != fingerprints[roots]
    return [fingerprints[is_non_root], fingerprints[roots[is_non_root]]]


def _union_components(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return each node's root. Each union keeps the smaller root."""
    while (needs_union := roots[sources] != roots[targets]).any():
        sources = roots[sources[needs_union]]
        targets = roots[targets[needs_union]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
