"""Connected components of members that are transitively connected by shared links."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize, materialize_with_metrics

# Approximate maximum number of edges that a task contracts at once, which bounds its memory use.
_EDGES_AT_A_TIME = 2_000_000


def find_connected_components(links: DataFrame, member: str, link: str) -> DataFrame:
    """Return each ``member`` that shares a ``link`` value with another, labelled with its ``component``.

    ``links`` must not contain nulls and should be materialized, as it is read more than once. Members are strings
    or numbers.

    Each iteration contracts the edges within each partition. Members whose edges span partitions then link their
    local components, giving the same problem on a graph that is expected to be at least a quarter smaller. The
    iteration count therefore grows with the logarithm of the graph size, not with its diameter. Once the remaining
    graph fits in one chunk, a single task runs the final iteration.
    """
    remaining = links.selectExpr(f"{member} AS member", f"{link} AS link")
    mappings, fits_one_task = [], False
    for iteration in itertools.count():
        hubs = remaining.groupBy("link").agg(F.expr("min(member) AS hub"))
        if iteration:
            mappings.append(hubs.selectExpr("link AS member", "hub AS component"))
        edges = (
            lookup_join(remaining, hubs, ["link"], "inner")
            .filter("member <> hub")
            .select("member", "hub")
        )
        contracted, metrics = materialize_with_metrics(
            _contract_edges(edges, iteration, fits_one_task),
            first="min(piece)",
            last="max(piece)",
            members="count(*)",
        )
        fits_one_task = metrics["members"] < _EDGES_AT_A_TIME
        if metrics["first"] == metrics["last"]:
            break
        remaining = contracted.selectExpr("component AS member", "member AS link")

    components = contracted.select("member", "component")
    for mapping in reversed(mappings):
        final_labels = components.selectExpr(
            "member AS component", "component AS merged_into"
        )
        components = materialize(
            lookup_join(mapping, final_labels, ["component"]).selectExpr(
                "member", "coalesce(merged_into, component) AS component"
            )
        )
    return components.withColumnRenamed("member", member)


def with_component(members: DataFrame, components: DataFrame, member: str) -> DataFrame:
    """Add the ``component`` from ``find_connected_components``. An unlinked member is its own component."""
    return lookup_join(members, components, [member]).withColumn(
        "component", F.coalesce("component", member)
    )


def _contract_edges(edges: DataFrame, iteration: int, fits_one_task: bool) -> DataFrame:
    """Label each edge endpoint with its local ``component`` within the chunk (``piece``) that a task processed.

    Members are ranked by a hash that changes every iteration, and edges are partitioned by the endpoint with the
    higher hash. A member can then remain a component root only if it is another member's lowest-hash neighbour.
    """
    endpoints = [
        f"struct(xxhash64({column}, {iteration}) AS rank, {column} AS member)"
        for column in ("member", "hub")
    ]
    directed = (
        edges.selectExpr(
            f"greatest({', '.join(endpoints)}) AS worse",
            f"least({', '.join(endpoints)}) AS better",
        )
        .selectExpr(
            "worse.member AS worse",
            "better.member AS better",
            "better.rank AS better_rank",
        )
        .distinct()
    )
    partitioned = (
        directed.repartition(1)
        if fits_one_task
        else directed.hint("rebalance", "worse")
    )
    member_type = edges.schema["member"].dataType.simpleString()
    schema = f"member {member_type}, component {member_type}, piece bigint"
    return partitioned.withColumn("task", F.spark_partition_id()).mapInArrow(
        _make_contraction_func(), schema
    )


def _make_contraction_func() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function as a closure, so executors need only numpy and Arrow, not this package."""
    max_edges = _EDGES_AT_A_TIME

    def find_roots(
        left: np.ndarray, right: np.ndarray, num_vertices: int
    ) -> np.ndarray:
        """Return the smallest index in each vertex's component, using hooking and pointer jumping."""
        parent = np.arange(num_vertices)
        while not np.array_equal(left, right):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            left, right = parent[left], parent[right]
        return parent

    def contract_chunk(edges: pa.Table, chunk_index: int) -> Iterator[pa.RecordBatch]:
        # Members are encoded in order of first appearance, so lower hashes get smaller indices and become roots.
        edges = edges.sort_by("better_rank")
        endpoints = pa.concat_arrays(
            edges["better"].chunks + edges["worse"].chunks
        ).dictionary_encode()
        members = endpoints.dictionary
        roots = find_roots(*np.split(endpoints.indices.to_numpy(), 2), len(members))
        chunk_ids = np.full(
            len(members), (edges["task"][0].as_py() << 32) + chunk_index
        )
        yield pa.record_batch(
            {"member": members, "component": members.take(roots), "piece": chunk_ids}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        num_edges = 0
        chunk_counter = itertools.count()
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= max_edges:
                yield from contract_chunk(
                    pa.Table.from_batches(buffer), next(chunk_counter)
                )
                buffer, num_edges = [], 0
        if num_edges:
            yield from contract_chunk(
                pa.Table.from_batches(buffer), next(chunk_counter)
            )

    return contract_partition
