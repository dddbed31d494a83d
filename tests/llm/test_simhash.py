import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from earshot.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    compute_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_edge_case_documents,
    rank_of,
    split_words,
)
from tests.support import create_df


def compute_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def find_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in components[source]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(
    fingerprints: set[int], radius: int
) -> list[tuple[int, int]]:
    values = np.array(sorted(fingerprints))
    rows, columns = np.nonzero(
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    )
    return list(zip(values[rows].tolist(), values[columns].tolist()))


def compute_expected_clusters(documents: list) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_fingerprint(text)) for doc_id, text in documents
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    members = {
        fp: [
            doc_id
            for doc_id, other_fp in doc_fingerprints
            if other_fp in components[fp]
        ]
        for fp in fingerprints
    }
    canonical_ids = {fp: min(doc_ids, key=rank_of) for fp, doc_ids in members.items()}
    return sort_rows((doc_id, fp, canonical_ids[fp]) for doc_id, fp in doc_fingerprints)


def generate_fingerprint_chains(seed: int) -> set[int]:
    """Generate fingerprint chains from all-zero, all-one and random values, flipping one to six bits per step."""
    rng, fingerprints = random.Random(seed), set()
    for bits in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(15):
            fingerprints.add(bits - (bits >> 63 << 64))
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
    return fingerprints


def test_clusters_match_brute_force(cluster):
    expected = compute_expected_clusters(generate_edge_case_documents())
    assert (
        len({fp for _, fp, _ in expected})
        > len({canonical_id for *_, canonical_id in expected}) + 5
    )
    assert (
        sort_rows(
            cluster_near_duplicates(
                create_documents_df(cluster, generate_edge_case_documents()),
                tile_size=4,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "radius, tile_size, sheet_size",
    [(4, 4096, 10_000), (4, 8, 10_000), (4, 3, 20), (2, 5, 1)],
)
def test_connected_components_match_brute_force_for_any_tiling(
    spark, radius, tile_size, sheet_size
):
    fingerprints = generate_fingerprint_chains(tile_size)
    edges_df = find_near_duplicate_edges(
        create_df(spark, [(fp,) for fp in fingerprints], "fingerprint long"),
        radius,
        tile_size,
        sheet_size,
    )
    assert find_connected_components(
        fingerprints, sort_rows(edges_df)
    ) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_dense_cluster_edge_count_is_linear_in_cluster_size(spark):
    fingerprints = {
        1 << first_bit | 1 << second_bit
        for first_bit in range(63)
        for second_bit in range(63)
    }
    edges_df = find_near_duplicate_edges(
        create_df(spark, [(fp,) for fp in fingerprints], "fingerprint long"),
        4,
        4096,
        10_000,
    )
    assert len(fingerprints) - 1 <= edges_df.count() <= 4 * len(fingerprints)


def test_shingle_hashes_match_spark_xxhash64(spark):
    docs = create_documents_df(spark, [(1, "Just\tFOUR  wörds here")])
    assert (
        compute_fingerprints(docs)
        .select(F.col("fingerprint") == F.xxhash64(F.lit("just four wörds here")))
        .first()[0]
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = create_documents_df(spark, generate_edge_case_documents())
    deduplicated_df = drop_near_duplicates(docs)
    expected = {
        (doc_id, fp)
        for doc_id, fp, canonical_id in compute_expected_clusters(
            generate_edge_case_documents()
        )
        if doc_id == canonical_id
    }
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(
        (row.doc_id, compute_fingerprint(row.text)) for row in deduplicated_df.collect()
    ) == sort_rows(expected)


def test_cluster_near_duplicates_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()
