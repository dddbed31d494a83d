"""Iterative graph algorithms on edge tables with the columns ``source`` and ``target``.

Each step is checkpointed to shared storage, so losing an executor recomputes at most the current step.
Checkpoints are deleted once no later step depends on them.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from earshot.executors import ship_package
from earshot.operators.joins import join_skewed
from earshot.operators.ordering import with_row_index
from earshot.sources.storage import materialize, release

# Target number of outgoing edges per salt bucket (``lane``) of a single node, and per block of nodes.
LANE_EDGES = 100_000
BLOCK_EDGES = 500_000
_BLOCKS_PER_TASK = 4
_LEVELS_PER_TABLE = 4

_LINK_SCHEMA = "block long, lane long, sources binary, shares binary, targets binary"
_CONTRIBUTION_SCHEMA = "block long, places binary, flows binary"
_CONTRIBUTION_SUM_SCHEMA = "block long, inflows array<double>, total double"


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` for a fixed number of iterations, using the edge ``weight``.

    Dangling nodes distribute their score evenly across all nodes. That mass and the teleport term are the same
    for every node, so they are tracked as one scalar and only the ``inflow`` along edges is stored.

    Nodes are partitioned into blocks. Each iteration shuffles packed arrays between blocks instead of a row per edge.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    nodes = _index_nodes(edges)
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))

    ship_package(spark)
    n_blocks = min(math.ceil(edges.count() / BLOCK_EDGES), n_nodes)
    width = math.ceil(n_nodes / n_blocks)
    salt_counts = [
        n
        for _, n in sorted(
            nodes.groupBy(F.col("number") % n_blocks).agg(F.max("lanes")).collect()
        )
    ]
    salt_col = F.explode(
        F.sequence(F.lit(0), F.lit(salt_counts)[F.col("block")].cast("long") - 1)
    ).alias("lane")
    n_tasks = max(
        min(sum(salt_counts), spark.sparkContext.defaultParallelism),
        math.ceil(n_blocks / _BLOCKS_PER_TASK),
    )

    def sum_contribs(block_contribs: pa.Table) -> pa.Table:
        offsets, values = (
            b"".join(block_contribs[name].to_pylist()) for name in ("places", "flows")
        )
        inflows = damping * np.bincount(
            np.frombuffer(offsets, "<i4"), np.frombuffer(values, "<f8"), width
        )
        inflows_array = pa.ListArray.from_arrays([0, width], inflows)
        return pa.table(
            {
                "block": block_contribs["block"][:1],
                "inflows": inflows_array,
                "total": [inflows.sum()],
            }
        )

    state = spark.range(n_blocks).select(
        F.col("id").alias("block"), F.array_repeat(F.lit(0.0), width).alias("inflows")
    )
    base_score = 1 / n_nodes
    # Partition and cache the large side once, so each iteration shuffles only scores.
    links = (
        _build_salted_links(edges, nodes, n_blocks, width)
        .repartition(n_tasks, "block", "lane")
        .persist()
    )
    try:
        for _ in range(iterations):
            scores = state.select("block", salt_col, "inflows").repartition(
                n_tasks, "block", "lane"
            )
            joined = links.join(scores.hint("shuffle_hash"), ["block", "lane"])
            contribs = joined.mapInArrow(
                partial(_compute_contributions, everyone=base_score, width=width),
                _CONTRIBUTION_SCHEMA,
            )
            sums = (
                contribs.repartition(n_tasks, "block")
                .groupBy("block")
                .applyInArrow(sum_contribs, _CONTRIBUTION_SUM_SCHEMA)
            )
            observation = Observation()
            prev_state, state = state, materialize(
                sums.observe(observation, F.sum("total").alias("total"))
            )
            release(prev_state)
            base_score = (1 - observation.get["total"]) / n_nodes
    finally:
        links.unpersist()
    exploded = state.select("block", F.posexplode("inflows").alias("place", "inflow"))
    indexed = exploded.withColumn(
        "number", F.col("place").cast("long") * n_blocks + F.col("block")
    )
    return indexed.join(nodes.hint("merge"), "number").select(
        "node", (F.col("inflow") + base_score).alias("score")
    )


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Materialize each ``node`` with its ``total`` out-weight, salt count (``lanes``) and dense index (``number``)."""
    targets = edges.select(F.col("target").alias("node"))
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        targets, allowMissingColumns=True
    )
    salt_count = F.greatest(F.ceil(F.count("weight") / LANE_EDGES), F.lit(1))
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("total"), salt_count.alias("lanes")
    )
    return with_row_index(materialize(nodes), "number", ["node"])


def _build_salted_links(
    edges: DataFrame, nodes: DataFrame, n_blocks: int, width: int
) -> DataFrame:
    """Pack edges into one row per ``block`` and salt (``lane``), sorted by target block and offset within it.

    Each block also gets a zero-weight self-loop so that it appears in every iteration.
    """

    def pack_edges(links: pa.Table) -> pa.Table:
        sources, weights, target_indices = (
            links[name].to_numpy() for name in ("source", "share", "number")
        )
        targets = target_indices % n_blocks * width + target_indices // n_blocks
        order = np.lexsort((sources, targets))
        arrays = (
            (sources // n_blocks).astype("<i4"),
            weights.astype("<f8"),
            targets.astype("<i8"),
        )
        packed = {
            name: [array[order].tobytes()]
            for name, array in zip(("sources", "shares", "targets"), arrays)
        }
        return pa.table(
            {"block": links["block"][:1], "lane": links["lane"][:1], **packed}
        )

    salted = join_skewed(
        edges, nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "target",
        F.col("number").alias("source"),
        F.pmod(F.xxhash64("target"), "lanes").alias("lane"),
        (F.col("weight") / F.col("total")).alias("share"),
    )
    indexed = join_skewed(
        salted,
        nodes.select(F.col("node").alias("target"), "number"),
        "target",
        like=edges,
    )
    loops = edges.sparkSession.range(n_blocks).selectExpr(
        "id AS source", "0L AS lane", "0D AS share", "id AS number"
    )
    links = (
        indexed.drop("target")
        .unionByName(loops)
        .withColumn("block", F.col("source") % n_blocks)
    )
    return links.groupBy("block", "lane").applyInArrow(pack_edges, _LINK_SCHEMA)


def _compute_contributions(
    batches: Iterator[pa.RecordBatch], everyone: float, width: int
) -> Iterator[pa.RecordBatch]:
    """Sum each salt bucket's PageRank contributions by target node, yielding one row per target block.

    ``everyone`` is the base score shared by all nodes, and ``width`` is the block size in nodes.
    """
    for batch in batches:
        columns = (batch[name] for name in ("sources", "shares", "targets", "inflows"))
        for sources, weights, targets, inflows in zip(*columns):
            scores = (inflows.values.to_numpy() + everyone)[
                np.frombuffer(sources.as_buffer(), "<i4")
            ]
            target_positions = np.frombuffer(targets.as_buffer(), "<i8")
            group_starts = np.flatnonzero(np.diff(target_positions, prepend=-1))
            contribs = np.add.reduceat(
                scores * np.frombuffer(weights.as_buffer(), "<f8"), group_starts
            )
            blocks, offsets = np.divmod(target_positions[group_starts], width)
            splits = np.flatnonzero(np.diff(blocks, prepend=-1))
            arrays = {"places": offsets.astype("<i4"), "flows": contribs.astype("<f8")}
            packed = {
                name: [part.tobytes() for part in np.split(array, splits[1:])]
                for name, array in arrays.items()
            }
            yield pa.record_batch({"block": blocks[splits], **packed})


def find_shortest_paths(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the minimum ``steps`` and the ``next`` hop for every ``node`` that is in ``goals`` or can reach one.

    Runs a breadth-first search over the reversed edges. Ties are broken by choosing the smallest next hop.
    """
    edges = materialize(
        edges.select(F.col("source").alias("node"), F.col("target").alias("next"))
    )
    null_hop = F.lit(None).cast(edges.schema["next"].dataType)
    frontier = visited = materialize(
        goals.select("node", F.lit(0).alias("steps"), null_hop.alias("next")).distinct()
    )
    to_release = [visited, edges]
    for depth in count(1):
        in_edges = join_skewed(
            edges, frontier.select(F.col("node").alias("next")), "next", "left_semi"
        )
        candidates = in_edges.groupBy("node").agg(
            F.lit(depth).alias("steps"), F.min("next").alias("next")
        )
        frontier = materialize(candidates.join(visited, "node", "left_anti"))
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if depth % _LEVELS_PER_TABLE == 0:
            # Most nodes are visited early, so pruning their edges keeps the remaining levels cheap.
            visited = materialize(visited)
            edges = materialize(
                join_skewed(edges, visited.select("node"), "node", "left_anti")
            )
            release(*to_release)
            to_release = [visited, edges]
        to_release.append(frontier)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with the smallest node in its connected ``component``.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014). The number of
    iterations grows logarithmically rather than linearly with path length.
    """
    links = _canonicalize_edges(edges)
    while not _is_star_forest(links):
        bidirectional = links.unionByName(links.toDF("target", "source"))
        large_star = _with_min_neighbor(bidirectional).where(
            F.col("target") > F.col("source")
        )
        large_star_links = _canonicalize_edges(
            large_star.select("target", "lowest").toDF("source", "target")
        )
        release(links)
        small_star = _with_min_neighbor(large_star_links).select(
            F.explode(F.array("source", "target")), "lowest"
        )
        links = _canonicalize_edges(small_star.toDF("source", "target"))
        release(large_star_links)
    centers = links.select("target", "target").toDF("node", "component").distinct()
    return links.toDF("node", "component").unionByName(centers)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop self-loops and deduplicate."""
    endpoints = F.greatest("source", "target").alias("source"), F.least(
        "source", "target"
    ).alias("target")
    return materialize(
        edges.where(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add a ``lowest`` column with the minimum of each edge's source and all of that source's targets."""
    min_neighbors = edges.groupBy("source").agg(
        F.least("source", F.min("target")).alias("lowest")
    )
    return join_skewed(edges, min_neighbors, "source")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a star center or a leaf with a single edge to its center."""
    endpoints = links.select(
        F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("is_target").alias("only_target")
    )
    return degrees.where((F.col("only_target") == 0) & (F.col("edges") > 1)).isEmpty()
