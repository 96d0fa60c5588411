"""Test that sequence packing places every token exactly once and that local search improves on best-fit decreasing."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations, permutations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_lengths,
    pack_pieces,
)
from starmart.llm.queries import build_training_pieces
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def sequence_count(placements, capacity: int) -> int:
    """Count the sequences in (sequence, offset, length) rows, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence] <= capacity - length
        end_offsets[sequence] += length
    return len(end_offsets)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 30), max_size=25))
def test_local_search_converges_to_local_optimum(lengths):
    bins = pack_lengths(lengths, 30)
    assert sorted(piece for members in bins for piece in members) == list(
        range(len(lengths))
    )
    assert len(bins) <= len(best_fit_decreasing(lengths, 30))
    lengths_by_bin = [[lengths[piece] for piece in members] for members in bins]
    assert all(0 < sum(bin_lengths) <= 30 for bin_lengths in lengths_by_bin)
    for target_bin, source_bin in permutations(lengths_by_bin, 2):
        for n_removed, n_added in (
            ((0, 1), (1, 1), (1, 2), (2, 1))
            if sum(target_bin) > sum(source_bin)
            else ()
        ):
            gains = {
                sum(added) - sum(removed)
                for removed in combinations(target_bin, n_removed)
                for added in combinations(source_bin, n_added)
            }
            assert not any(0 < gain <= 30 - sum(target_bin) for gain in gains)


def test_swap_saves_one_bin_over_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert (len(best_fit_decreasing(lengths, 10)), len(pack_lengths(lengths, 10))) == (
        3,
        2,
    )


def test_local_search_removes_most_excess_bins_on_triplet_instances():
    random = Random(1)
    pairs = [(random.randint(380, 490), random.randint(250, 280)) for _ in range(1000)]
    lengths = [length for pair in pairs for length in (*pair, 1024 - sum(pair))]
    best_fit_excess, local_search_excess = (
        len(pack(lengths, 1024)) - len(pairs)
        for pack in (best_fit_decreasing, pack_lengths)
    )
    assert local_search_excess < 0.4 * best_fit_excess


def test_documents_are_split_packed_and_assembled_without_loss(spark):
    random = Random(2)
    boundary_texts = [" a" * n_tokens for n_tokens in (1022, 1023, 1024, 2047)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(generate_prose(random, random.randrange(900)) for _ in range(60)),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    packed_df = pack_pieces(
        build_training_pieces(docs.union(docs.filter("doc_id = 20"))), 1024
    )
    expected = [
        piece
        for doc_id in (*range(len(texts)), 20)
        for piece in brute_force.pieces(doc_id, texts[doc_id])
    ]
    assert to_multiset(
        packed_df.selectExpr("doc_id", "piece", "start", "length", "crc32(ids)")
    ) == to_multiset(expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )
    assert len(sequences) <= math.ceil(sum(piece[3] for piece in expected) / 1024) + 2


def test_partitioned_packing_is_near_optimal(wide_spark):
    random = Random(3)
    rows = [
        (None, random.choice([50, 50, random.randint(1, 100)]), "stale", "stale")
        for _ in range(6000)
    ]
    pieces = make_df(
        wide_spark, rows, "doc_id bigint, length bigint, offset string, group string"
    )
    placements = (
        pack_pieces(pieces, 100, pieces_per_task=1000)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert (
        len(placements) == 6000
        and sequence_count(placements, 100) < 1.02 * sum(row[1] for row in rows) / 100
    )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(build_training_pieces(documents(spark, [])), 1024).collect() == []
    )
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_pieces(make_df(spark, [(5,), (11,), (None,)], "length bigint"), 10)
