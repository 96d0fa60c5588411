"""Test graph-based nearest neighbour search against brute force."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from starmart.llm import neighbour_graph, neighbour_search
from starmart.llm.neighbour_graph import NNDescentConfig, build_index
from starmart.llm.neighbour_search import BeamSearchConfig, find_nearest_neighbours
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, make_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def random_vectors(count: int, seed: int, first_id: int = 0) -> dict[int, list[float]]:
    """Generate vectors with varying norms, so that inner product and cosine similarity rank them differently."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 16)) * rng.uniform(0.7, 1.3, (count, 1))
    return dict(enumerate(vectors.astype(np.float32).tolist(), first_id))


def recall(neighbours_df, expected: list[tuple]) -> float:
    retrieved_pairs = set(to_multiset(neighbours_df, "query_id", "vec_id"))
    return sum(
        (query_id, vec_id) in retrieved_pairs for query_id, _, vec_id, _ in expected
    ) / len(expected)


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(neighbour_graph, "_CELL_NODES", 50)
    monkeypatch.setattr(neighbour_graph, "_NUMBERS_PER_BLOCK", 5000)


def test_nn_descent_finds_edges_missed_by_initial_cells(spark, small_cells):
    vectors = random_vectors(2000, seed=1)
    expected = brute_force.nearest(
        vectors, {vec_id: vectors[vec_id] for vec_id in range(100)}, 10
    )

    def edge_recall(max_steps: int) -> float:
        links = build_index(
            make_df(spark, vectors.items(), EMBEDDINGS_SCHEMA),
            NNDescentConfig(16, most_steps=max_steps),
        ).links
        return recall(
            links.selectExpr("node AS query_id", "explode(neighbours) AS vec_id"),
            expected,
        )

    assert edge_recall(0) < 0.6 and edge_recall(4) > 0.85


def test_indexed_and_unseen_queries_achieve_reported_recall(wide_spark, small_cells):
    vectors = random_vectors(3000, seed=2)
    queries = {
        vec_id: vectors[vec_id] for vec_id in range(0, 3000, 50)
    } | random_vectors(60, seed=3, first_id=5000)
    index = build_index(
        make_df(wide_spark, vectors.items(), EMBEDDINGS_SCHEMA), NNDescentConfig(16)
    )
    result = find_nearest_neighbours(
        index,
        make_df(wide_spark, queries.items(), EMBEDDINGS_SCHEMA),
        10,
        BeamSearchConfig(beam=48),
    )
    assert result.recall == pytest.approx(
        recall(result.rows, brute_force.nearest(vectors, queries, 10))
    )
    assert result.recall >= 0.92 and to_multiset(result.rows, "rank") == {
        (rank,): 120 for rank in range(1, 11)
    }
    for row in result.rows.collect():
        assert row.score == pytest.approx(
            math.sumprod(queries[row.query_id], vectors[row.vec_id]), rel=1e-12
        )


def test_outliers_in_isolated_cells_get_k_neighbours(spark, small_cells):
    rows = [
        (vec_id, [value + (-50 if vec_id < 2 else 50) for value in vector])
        for vec_id, vector in random_vectors(300, seed=5).items()
    ]
    embeddings = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    result = find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id < 3"), 20
    )
    assert (
        to_multiset(result.rows, "query_id") == {(0,): 20, (1,): 20, (2,): 20}
        and result.recall >= 0.92
    )


def test_hot_block_is_replicated_without_losing_results(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "_NUMBERS_PER_BLOCK", 500)
    layout = neighbour_graph.IndexLayout(size=300, dimensions=16, blocks=10, seed=0)
    vectors = {
        vec_id: [
            float(round(100 * abs(value))) * (64 if layout.block_of(vec_id) == 3 else 1)
            for value in vector
        ]
        for vec_id, vector in random_vectors(300, seed=6).items()
    }
    embeddings = make_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings)
    (n_replicas,) = neighbour_search._find_hot_blocks(index).values()
    assert index.layout == layout and n_replicas >= 5
    assert to_multiset(
        find_nearest_neighbours(index, embeddings, 20).rows
    ) == to_multiset(brute_force.nearest(vectors, vectors, 20))


def test_falls_back_to_exact_search_when_recall_is_low_at_max_beam_width(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_search, "_QUERY_NUMBERS_PER_PASS", 400)
    vectors = {
        vec_id: [float(round(100 * value)) for value in vector]
        for vec_id, vector in random_vectors(300, seed=7).items()
    }
    vectors[300] = vectors[0]
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 301, 5)} | {
        900: [1.0] * 16
    }
    index = build_index(make_df(spark, vectors.items(), EMBEDDINGS_SCHEMA))
    self_loop_index = replace(
        index, links=index.links.selectExpr("node", "array(node) AS neighbours")
    )
    search_config = BeamSearchConfig(beam=16, probes=10, widest_beam=32)
    result = find_nearest_neighbours(
        self_loop_index,
        make_df(spark, queries.items(), EMBEDDINGS_SCHEMA),
        10,
        search_config,
    )
    assert result.recall == 1
    assert to_multiset(result.rows) == to_multiset(
        brute_force.nearest(vectors, queries, 10)
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_vectors = {vec_id: [float(vec_id % 3), 1.0] for vec_id in range(90)} | {
        90: [-1.0, -1.0],
        91: [1e30, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (5, valid_vectors[5]),
        (92, [2.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 100),
    ]
    embeddings = with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    valid_vectors[92] = [2.0, 0.0]
    result = find_nearest_neighbours(build_index(embeddings), embeddings, 20)
    valid_vectors[91] = [float(np.float32(1e30)), 0.0]
    assert to_multiset(result.rows) == to_multiset(
        brute_force.nearest(valid_vectors, valid_vectors, 20)
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_returns_all_other_vectors_when_index_is_smaller_than_k(spark, count):
    vectors = random_vectors(count, seed=4)
    embeddings = make_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    result = find_nearest_neighbours(build_index(embeddings), embeddings, 20)
    expected = brute_force.nearest(vectors, vectors, 20)
    assert (
        to_multiset(result.rows, "query_id", "rank", "vec_id")
        == to_multiset(row[:3] for row in expected)
        and result.recall == 1
    )
