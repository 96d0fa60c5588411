"""Approximate nearest-neighbour graph by inner product, built with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour too. Each iteration joins every node's forward and reverse
neighbours with their vectors, scores them pairwise, and keeps the top-k edges per node. Identical vectors share one
node and neighbourhood size is bounded, so neither duplicates nor hubs cause task skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.llm.groups import assign_chunks
from starmart.llm.tasks import apply_arrow_udf, workspace
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import top_per_group
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize, materialize_with_metrics

EDGE_SCHEMA = "node bigint, neighbour bigint, score double"
EDGE_COLUMNS = ["node", "neighbour", "score"]

# Number of random-hyperplane partitionings used to build the initial edges, and the target number of nodes per cell.
_DIVISIONS, _CELL_NODES = 3, 1000

# An extra cell containing all nodes. Like any large cell it is split at random, which ensures that outliers get edges.
WHOLE_SPACE = -1

_PIVOTS_PER_GROUP = 512
_CANDIDATES_PER_MEMBER = 4
_NUMBERS_PER_BLOCK = 2**18


@dataclass(frozen=True)
class NNDescentConfig:
    """Each node keeps ``neighbours`` edges. Iteration stops when the fraction of new edges falls below ``tolerance``."""

    neighbours: int = 32
    most_steps: int = 10
    tolerance: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class IndexLayout:
    """Assigns vectors to cells and nodes to blocks, based on the node count and dimensionality."""

    size: int
    dimensions: int
    blocks: int
    seed: int

    def block_of(self, nodes):
        """Return the block that stores each node's vector. Accepts a NumPy array or a Spark column."""
        return arrays.scatter(nodes, self.blocks)

    def with_cells(self, rows: DataFrame) -> DataFrame:
        """Emit each row once per hyperplane partitioning, with the ``cell`` that contains its ``vector``."""
        num_bits = math.ceil(math.log2(max(self.size / _CELL_NODES, 1)))
        hyperplanes = np.random.default_rng(self.seed).normal(
            size=(_DIVISIONS, self.dimensions, num_bits)
        )

        def compute_cells(vectors: pa.Array) -> pa.Array:
            signatures = (as_matrix(vectors) @ hyperplanes > 0) @ (
                1 << np.arange(num_bits)
            )
            cells = signatures.T * _DIVISIONS + np.arange(_DIVISIONS)
            return pa.FixedSizeListArray.from_arrays(cells.ravel(), _DIVISIONS).cast(
                pa.list_(pa.int64())
            )

        cells = apply_arrow_udf(
            rows.sparkSession, compute_cells, F.col("vector"), "array<bigint>"
        )
        return rows.withColumn("cell", F.explode_outer(cells))


@dataclass(frozen=True)
class GraphIndex:
    """Materialized index tables. A ``node`` is a distinct vector, identified by its smallest id in ``rows``.

    ``links`` holds the adjacency lists, ``blocks`` the vectors in groups of bounded size, and ``entries`` one entry
    point per cell.
    """

    layout: IndexLayout
    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    blocks: DataFrame
    entries: DataFrame


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a non-zero vector of finite components."""
    element_type = (
        "float"
        if embeddings.schema["embedding"].dataType.elementType.typeName() == "float"
        else "double"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    ).filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)")


def deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Keep the greatest vector per id, truncated or zero-padded to ``dimensions``."""
    zeros = F.array_repeat(
        F.lit(0).cast(vectors.schema["vector"].dataType.elementType), dimensions
    )
    return vectors.groupBy("vec_id").agg(
        F.slice(F.concat(F.max("vector"), zeros), 1, dimensions).alias("vector")
    )


def build_index(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> GraphIndex:
    """Build a graph index from ``vec_id`` and ``embedding``; other columns are not read.

    Rows with a null id are ignored, as are vectors that are null, empty, zero or have a null or non-finite component.
    Shorter vectors are zero-padded. For duplicate ids, the greatest vector is used. Empty input produces an index
    that returns no results.
    """
    with workspace(embeddings.sparkSession, "descent") as scratch:
        valid_vectors = filter_valid_vectors(embeddings)
        dimensions = valid_vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        rows = materialize(deduplicate_vectors(valid_vectors, dimensions))
        nodes, metrics = materialize_with_metrics(
            rows.groupBy("vector").agg(F.min("vec_id").alias("node")), size="count(*)"
        )
        layout = IndexLayout(
            metrics["size"],
            dimensions,
            metrics["size"] * dimensions // _NUMBERS_PER_BLOCK + 1,
            config.seed,
        )

        cells = (
            layout.with_cells(nodes)
            .select("node", "cell")
            .union(nodes.select("node", F.lit(WHOLE_SPACE)))
        )
        cells = materialize(cells, scratch / "cells")
        graph, _ = merge_top_k_edges(
            None,
            _build_initial_edges(cells, nodes, config, scratch),
            config.neighbours,
            scratch,
        )
        for _ in range(config.most_steps if layout.size > _CELL_NODES else 0):
            graph, update_rate = merge_top_k_edges(
                graph,
                _generate_candidate_edges(graph, nodes, layout, config),
                config.neighbours,
                scratch,
            )
            if update_rate < config.tolerance:
                break

        blocks = materialize(
            nodes.groupBy(layout.block_of(F.col("node")).alias("block"))
            .agg(F.expr("sort_array(collect_list(struct(node, vector))) AS members"))
            .selectExpr(
                "block", "members.node AS nodes", "flatten(members.vector) AS vector"
            )
        )
        # A low-norm vector may not be in any node's top k. Linking each block in a ring keeps every node reachable.
        ring_edges = blocks.selectExpr(
            "inline(arrays_zip(nodes, concat(slice(nodes, 2, size(nodes)), slice(nodes, 1, 1))))"
        )
        edges = ring_edges.toDF("node", "neighbour").union(
            _build_neighbourhoods(graph, config).drop("fresh")
        )
        links = edges.groupBy("node").agg(
            F.collect_list("neighbour").alias("neighbours")
        )
        entry_points = (
            cells.groupBy("cell").agg(F.min("node").alias("node")).join(nodes, "node")
        )
        return GraphIndex(
            layout, rows, nodes, materialize(links), blocks, materialize(entry_points)
        )


def merge_top_k_edges(
    existing: DataFrame | None, candidates: DataFrame, k: int, scratch: Folder
) -> tuple[DataFrame, float]:
    """Return each node's top ``k`` edges, ranked by ``place`` and flagged ``fresh`` if new, and the new-edge fraction."""
    edges = candidates.withColumn("fresh", F.lit(True))
    if existing is not None:
        edges = edges.union(existing.selectExpr("node", "neighbour", "score", "false"))
    # Duplicates of an edge may have scores that differ in the last bit, so the first filter allows two ranks per edge.
    top_edges = top_per_group(
        _top_k_distinct_edges(edges, 2 * k),
        ["node"],
        [F.desc("score"), F.asc("neighbour")],
        k,
    )
    top_edges, metrics = materialize_with_metrics(
        top_edges, scratch.unique("edges"), fresh="coalesce(avg(int(fresh)), 0)"
    )
    return top_edges, metrics["fresh"]


def with_score_thresholds(vectors: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, the minimum score a new edge needs to enter the top ``k`` of each ``node``."""
    kth_scores = edges.filter(f"place = {k}").select("node", "score")
    return (
        vectors.join(kth_scores, "node", "left")
        .withColumn("floor", F.coalesce("score", _no_threshold()))
        .drop("score")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a float64 matrix."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _no_threshold() -> Column:
    return F.lit(-math.inf)


def _build_initial_edges(
    cells: DataFrame, nodes: DataFrame, config: NNDescentConfig, scratch: Folder
) -> DataFrame:
    chunked = assign_chunks(
        cells, ["cell"], "node", F.lit(1 / (_CELL_NODES + 1)), scratch
    )
    members = chunked.selectExpr(
        "xxhash64(cell, chunk) AS pivot", "node", "true AS fresh"
    ).join(nodes, "node")
    groups = members.withColumn("floor", _no_threshold()).groupBy("pivot")
    return groups.applyInArrow(
        lambda group: _score_member_pairs(group, config.neighbours), EDGE_SCHEMA
    )


def _build_neighbourhoods(graph: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return the top forward and reverse neighbours of each ``pivot``, up to ``2 * config.neighbours`` in total."""
    both_directions = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    top_edges = _top_k_distinct_edges(
        graph.selectExpr(both_directions, "score", "fresh"), 2 * config.neighbours
    )
    return top_edges.selectExpr("node AS pivot", "neighbour AS node", "fresh")


def _top_k_distinct_edges(edges: DataFrame, k: int) -> DataFrame:
    """Return each node's top ``k`` edges, deduplicated, in a single shuffle.

    Spark also applies the rank limit before the shuffle, which reduces skew from hub nodes.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    )
    top_edges = edges.withColumn("rank", rank).filter(f"rank <= {k}")
    return top_edges.groupBy("node", "neighbour").agg(
        F.expr("max(score) AS score"), F.expr("min(fresh) AS fresh")
    )


def _generate_candidate_edges(
    graph: DataFrame, nodes: DataFrame, layout: IndexLayout, config: NNDescentConfig
) -> DataFrame:
    """Generate candidate edges between nodes that share a neighbour."""
    vectors = with_score_thresholds(nodes, graph, config.neighbours)
    edge_targets = graph.selectExpr("neighbour AS node")
    members = lookup_join(
        _build_neighbourhoods(graph, config),
        vectors,
        ["node"],
        "inner",
        keys_from=edge_targets,
    )
    group_id = F.pmod(
        F.xxhash64("pivot"), F.lit(math.ceil(layout.size / _PIVOTS_PER_GROUP))
    )
    groups = members.withColumn("group", group_id).groupBy("group")
    return groups.applyInArrow(
        lambda group: _score_member_pairs(group, _CANDIDATES_PER_MEMBER), EDGE_SCHEMA
    )


def _score_member_pairs(members: pa.Table, k: int) -> pa.Table:
    """Score each pivot's members pairwise and return each member's top ``k`` edges above its ``floor``.

    Pairs where neither member is ``fresh`` are skipped because they have already been compared.
    """
    members = members.sort_by([("pivot", "ascending"), ("node", "ascending")])
    nodes, thresholds, is_new = (
        members[name].to_numpy() for name in ("node", "floor", "fresh")
    )
    vectors = as_matrix(members["vector"])
    offsets = arrays.get_run_offsets(members["pivot"].to_numpy())
    edges = []
    for start, end in zip(offsets, offsets[1:]):
        scores = vectors[start:end] @ vectors[start:end].T
        scores[np.outer(~is_new[start:end], ~is_new[start:end])] = -np.inf
        np.fill_diagonal(scores, -np.inf)
        top_idx = np.argpartition(-scores, min(k, end - start - 1), axis=1)[:, :k]
        scores = np.take_along_axis(scores, top_idx, axis=1)
        member_idx, candidate_idx = np.nonzero(scores > thresholds[start:end, None])
        edges.append(
            (
                nodes[start + member_idx],
                nodes[start + top_idx[member_idx, candidate_idx]],
                scores[member_idx, candidate_idx],
            )
        )
    return pa.table(list(map(np.concatenate, zip(*edges))), EDGE_COLUMNS)
