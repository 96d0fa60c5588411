"""Batched greedy beam search over a nearest-neighbour graph, with recall measured against brute force.

Each query keeps a beam of the best nodes so far. Each iteration joins the beam's new nodes with their adjacency lists
and routes the query to the blocks that store those neighbours' vectors. Neither the graph nor the queries need to fit
on one machine.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.llm.neighbour_graph import (
    EDGE_COLUMNS,
    EDGE_SCHEMA,
    WHOLE_SPACE,
    GraphIndex,
    as_matrix,
    merge_top_k_edges,
    deduplicate_vectors,
    filter_valid_vectors,
    with_score_thresholds,
)
from starmart.llm.tasks import prepare_executors, workspace
from starmart.operators.joins import (
    SALT,
    SaltCounts,
    lookup_join,
    add_salt,
    estimate_salt_counts,
)
from starmart.operators.ordering import top_per_group
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize

_INNER_PRODUCT_SQL = "aggregate(zip_with(vector, other, (a, b) -> a * double(b)), 0D, (total, product) -> total + product)"

# Blocks beyond this limit each receive under 0.1% of the links, so one task handles each of them.
_MAX_REPLICATED_BLOCKS = 1000

# Brute force sends its queries to every task, so it processes them in passes of about this many vector components.
_QUERY_NUMBERS_PER_PASS = 2**19

_log = logging.getLogger("starmart")


@dataclass(frozen=True)
class BeamSearchConfig:
    """Each query keeps ``beam`` nodes. Iteration stops when the fraction of new beam entries is at most ``tolerance``.

    Recall is measured on a sample of ``probes`` queries. While it is below ``least_recall``, the search is retried
    with double the beam width, up to ``widest_beam``. If recall is still too low, all queries fall back to brute force.
    """

    beam: int = 256
    tolerance: float = 0.02
    probes: int = 200
    least_recall: float = 0.92
    widest_beam: int = 4096


class SearchResult(NamedTuple):
    """``rows`` has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ``recall`` is the measured recall."""

    rows: DataFrame
    recall: float


def find_nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    config: BeamSearchConfig = BeamSearchConfig(),
) -> SearchResult:
    """Find the approximate top ``k`` indexed rows by inner product for each query (``vec_id``, ``embedding``).

    The indexed row with the query's own id is excluded. Scores are exact in double precision, and ties are broken by
    the smaller id. Queries are validated and deduplicated like indexed rows; with no valid queries the result is empty.
    """
    prepare_executors(queries.sparkSession)
    queries = deduplicate_vectors(
        filter_valid_vectors(queries), index.layout.dimensions
    )
    queries = materialize(
        queries.selectExpr("vec_id AS node", "CAST(vector AS array<double>) AS vector")
    )
    probes = materialize(
        queries.orderBy(F.xxhash64("node"), "node").limit(config.probes)
    )
    ground_truth = materialize(
        _rank_results(index, probes, _brute_force_top_k(index, probes, k + 1), k)
    )
    config = replace(config, beam=max(config.beam, k + 1))
    while True:
        rows = _beam_search(index, queries, k, config)
        recall = _compute_recall(rows, ground_truth)
        meets_target = recall >= config.least_recall
        _log.log(
            logging.INFO if meets_target else logging.WARNING,
            "recall %.3f with a beam of %d",
            recall,
            config.beam,
        )
        if meets_target:
            return SearchResult(rows, recall)
        if config.beam >= min(config.widest_beam, index.layout.size):
            _log.warning(
                "the widest beam falls short, so every query is compared with every node"
            )
            rows = _exact_search(index, queries, k)
            return SearchResult(rows, _compute_recall(rows, ground_truth))
        config = replace(config, beam=2 * config.beam)


def _compute_recall(rows: DataFrame, ground_truth: DataFrame) -> float:
    hits = ground_truth.join(
        rows.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


def _exact_search(index: GraphIndex, queries: DataFrame, k: int) -> DataFrame:
    """Run brute-force search for any number of queries, in passes of bounded size. Duplicate vectors are scored once."""
    with workspace(queries.sparkSession, "exact") as scratch:
        distinct_queries = materialize(
            queries.groupBy("vector").agg(F.min("node").alias("node")),
            scratch / "distinct",
        )
        num_passes = max(
            math.ceil(
                distinct_queries.count()
                * index.layout.dimensions
                / _QUERY_NUMBERS_PER_PASS
            ),
            1,
        )
        path = (scratch / "best").path
        for pass_idx in range(num_passes):
            query_batch = distinct_queries.filter(
                f"pmod(xxhash64(node), {num_passes}) = {pass_idx}"
            )
            _brute_force_top_k(index, query_batch, k + 1).write.parquet(
                path, mode="append"
            )
        return _expand_to_all_queries(
            index, queries, distinct_queries, queries.sparkSession.read.parquet(path), k
        )


def _beam_search(
    index: GraphIndex, queries: DataFrame, k: int, config: BeamSearchConfig
) -> DataFrame:
    """Run beam search until convergence. Queries with identical vectors share one beam."""
    with workspace(queries.sparkSession, "search") as scratch:
        distinct_queries = materialize(
            queries.groupBy("vector").agg(F.min("node").alias("node")),
            scratch / "distinct",
        )
        beams, update_rate = merge_top_k_edges(
            None,
            _build_entry_edges(index, distinct_queries, scratch),
            config.beam,
            scratch,
        )
        links = index.links.withColumnRenamed("node", "neighbour")
        (salt_counts,) = estimate_salt_counts(
            index.links.selectExpr("explode(neighbours) AS neighbour"),
            [(links, ["neighbour"])],
        )
        hot_blocks = _find_hot_blocks(index)
        while update_rate > config.tolerance:
            frontier = lookup_join(
                beams.filter("fresh"), links, ["neighbour"], "inner", spread=salt_counts
            )
            edges = _score_candidates(
                index,
                with_score_thresholds(distinct_queries, beams, config.beam),
                frontier,
                hot_blocks,
            )
            beams, update_rate = merge_top_k_edges(beams, edges, config.beam, scratch)
        return _expand_to_all_queries(index, queries, distinct_queries, beams, k)


def _expand_to_all_queries(
    index: GraphIndex,
    queries: DataFrame,
    distinct_queries: DataFrame,
    edges: DataFrame,
    k: int,
) -> DataFrame:
    """Join the ``edges`` found for ``distinct_queries`` back to all ``queries`` and materialize the ranked results."""
    top_neighbours = (
        edges.filter(f"place <= {k + 1}")
        .groupBy("node")
        .agg(F.collect_list("neighbour").alias("best"))
    )
    query_neighbours = lookup_join(
        queries,
        top_neighbours.join(distinct_queries, "node").drop("node"),
        ["vector"],
        "inner",
    )
    return materialize(
        _rank_results(
            index,
            queries,
            query_neighbours.selectExpr("node", "explode(best) AS neighbour"),
            k,
        )
    )


def _build_entry_edges(
    index: GraphIndex, queries: DataFrame, scratch: Folder
) -> DataFrame:
    """Link each query to its entry points: its own vector if indexed, otherwise one node per cell that contains it."""
    indexed_vectors = index.nodes.selectExpr(
        "CAST(vector AS array<double>) AS vector", "node AS neighbour"
    )
    joined = materialize(
        queries.join(indexed_vectors, "vector", "left"), scratch / "matched"
    )
    entry_edges = joined.filter("neighbour IS NOT NULL").selectExpr(
        "node", "vector", "neighbour", "vector AS other"
    )
    unmatched = joined.filter("neighbour IS NULL").drop("neighbour")
    if not unmatched.isEmpty():
        cells = lookup_join(
            index.layout.with_cells(unmatched),
            index.entries.selectExpr("cell", "cell AS filled"),
            ["cell"],
        )
        entry_points = index.entries.selectExpr(
            "cell", "node AS neighbour", "vector AS other"
        )
        cells = cells.withColumn("cell", F.coalesce("filled", F.lit(WHOLE_SPACE)))
        entry_edges = entry_edges.union(
            lookup_join(cells, entry_points, ["cell"], "inner").select(
                *entry_edges.columns
            )
        )
    return entry_edges.selectExpr("node", "neighbour", f"{_INNER_PRODUCT_SQL} AS score")


def _find_hot_blocks(index: GraphIndex) -> SaltCounts:
    """Find blocks with at least twice the mean number of incoming links, and return that multiple as their salt count.

    Nearly every query reaches a hub, so its block is replicated to that many tasks. This at most doubles the number
    of blocks.
    """
    layout = index.layout
    if layout.blocks == 1:
        return {}
    targets = index.links.selectExpr("explode(neighbours) AS node")
    counts = (
        targets.select(F.xxhash64(layout.block_of(F.col("node"))).alias("key"))
        .rollup("key")
        .count()
    )
    top_counts = counts.orderBy(F.desc("count"), F.asc_nulls_first("key")).take(
        _MAX_REPLICATED_BLOCKS + 1
    )
    salt_counts = {
        key: num_links * layout.blocks // top_counts[0]["count"]
        for key, num_links in top_counts[1:]
    }
    return {
        key: salt_count for key, salt_count in salt_counts.items() if salt_count > 1
    }


def _score_candidates(
    index: GraphIndex, queries: DataFrame, frontier: DataFrame, hot_blocks: SaltCounts
) -> DataFrame:
    """Score each query against its ``neighbours`` in ``frontier`` and return the edges at or above its ``floor``."""
    layout = index.layout

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, nodes in enumerate(batch["nodes"]):
                nodes = nodes.values.to_numpy()
                blocks = layout.block_of(nodes)
                order = np.lexsort((nodes, blocks))
                offsets = arrays.get_run_offsets(blocks[order])
                query = batch.select(["node", "vector", "floor"]).take(
                    np.full(len(offsets) - 1, row_idx)
                )
                nodes_by_block = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), nodes[order]
                )
                yield query.append_column(
                    "block", pa.array(blocks[order[offsets[:-1]]])
                ).append_column("nodes", nodes_by_block)

    candidates = frontier.groupBy("node").agg(
        F.expr("array_distinct(flatten(collect_list(neighbours))) AS nodes")
    )
    requests = queries.join(candidates, "node").mapInArrow(
        split_by_block,
        "node bigint, vector array<double>, floor double, block bigint, nodes array<bigint>",
    )
    blocks, partition_keys = index.blocks, ["block"]
    if hot_blocks:
        requests, blocks = add_salt(requests, blocks, partition_keys, hot_blocks)
        partition_keys.append(SALT)
    # A block's row has a null node and sorts before its requests, so any number of them can be streamed against it.
    combined = requests.unionByName(blocks, allowMissingColumns=True)
    return (
        combined.repartition(*partition_keys)
        .sortWithinPartitions("block", "node")
        .mapInArrow(_score_batches, EDGE_SCHEMA)
    )


def _score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        columns = (
            batch["node"].to_pylist(),
            batch["floor"].to_pylist(),
            batch["nodes"],
            batch["vector"],
        )
        for query_id, threshold, nodes, vector in zip(*columns):
            nodes = nodes.values.to_numpy()
            vector = vector.values.to_numpy()
            if query_id is None:
                block_nodes = nodes
                block_vectors = vector.reshape(len(nodes), -1)
                continue
            scores = np.einsum(
                "ij,j->i",
                block_vectors.take(np.searchsorted(block_nodes, nodes), axis=0),
                vector,
            )
            passing_idx = np.flatnonzero(scores >= threshold)
            edges.append(
                (
                    np.full(len(passing_idx), query_id),
                    nodes[passing_idx],
                    scores[passing_idx],
                )
            )
        if edges:
            yield pa.record_batch(list(map(np.concatenate, zip(*edges))), EDGE_COLUMNS)


def _brute_force_top_k(index: GraphIndex, probes: DataFrame, k: int) -> DataFrame:
    """Find the exact top ``k`` nodes for a small query set, which is sent to every task to avoid shuffling the nodes."""
    query_table = probes.toArrow()

    def select_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by("node")
            nodes = batch["node"].to_numpy()
            vectors = as_matrix(batch["vector"])
            for query_id, vector in zip(
                query_table["node"].to_pylist(), query_table["vector"]
            ):
                scores = np.einsum("ij,j->i", vectors, vector.values.to_numpy())
                top_idx = np.argsort(-scores, kind="stable")[:k]
                yield pa.record_batch(
                    [np.full(len(top_idx), query_id), nodes[top_idx], scores[top_idx]],
                    EDGE_COLUMNS,
                )

    edges = index.nodes.mapInArrow(select_top_k_per_batch, EDGE_SCHEMA)
    return top_per_group(edges, ["node"], [F.desc("score"), F.asc("neighbour")], k)


def _rank_results(
    index: GraphIndex, queries: DataFrame, edges: DataFrame, k: int
) -> DataFrame:
    """Expand nodes to their indexed rows and return the top ``k`` per query.

    Ties are broken by the smaller id, so only the first ``k + 1`` duplicates of a vector can appear in the results.
    """
    first_duplicates = top_per_group(index.rows, ["vector"], [F.col("vec_id")], k + 1)
    node_rows = first_duplicates.select(
        F.min("vec_id").over(Window.partitionBy("vector")).alias("neighbour"),
        "vec_id",
        F.col("vector").alias("other"),
    )
    scored = (
        lookup_join(
            materialize(edges.select("node", "neighbour")),
            node_rows,
            ["neighbour"],
            "inner",
        )
        .filter("vec_id <> node")
        .join(queries, "node")
        .selectExpr("node AS query_id", "vec_id", f"{_INNER_PRODUCT_SQL} AS score")
    )
    ranked = top_per_group(scored, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")
