"""Tests for dealer entity resolution, using fictional dealers with known expected matches."""

from __future__ import annotations

import pytest

from starmart.matching.master import resolve_dealers
from starmart.schemas import DIM_DEALER
from tests.support import make_df, make_sale, make_sales_df


def make_dealer_sales(
    dealer_id: str, name: str | None, branch_id: str, *days: int
) -> list[dict]:
    return [
        make_sale(
            dealer_id=dealer_id,
            dealer_name=name,
            branch_id=branch_id,
            date_id=f"DT{day:05d}",
        )
        for day in days
    ]


@pytest.fixture(scope="module")
def resolved(spark):
    sales = [
        *make_dealer_sales("A1", "Quillon Motors", "B1", 1, 50, 100),
        *make_dealer_sales("a1 ", None, "B1", 60),
        *make_dealer_sales("A2", "QUILLON  Mötors", "B1", 110, 200),
        *make_dealer_sales("A3", "Quillon Motors", "B1", 210, 250, 300),
        *make_dealer_sales("A3", "Quilon Motors", "B1", 301),
        *make_dealer_sales("T1", "Varnholt Trading", "B2", 1, 100),
        *make_dealer_sales("T2", "Varnhold Trading", "B3", 120, 300),
        *make_dealer_sales("N1", "City Cars", "B4", 1, 150, 300),
        *make_dealer_sales("N2", "City Cars", "B5", 2, 140),
        *make_dealer_sales("N3", "City Cars", "B5", 150, 299),
        *make_dealer_sales("P1", "Orsk Import", "B6", 1, 100),
        *make_dealer_sales("P1", "Belmar Fleet", "B6", 150, 300),
        *make_dealer_sales("P2", "Tessin Vehicles", "B6", 2, 140),
        *make_dealer_sales("P2", "Orsk Import", "B6", 160, 299),
        *(
            row
            for branch in ("B10", "B11", "B12")
            for row in make_dealer_sales("W1", "Wexmoor Cars", branch, 1, 300)
        ),
        *(
            row
            for branch in ("B12", "B13", "B14")
            for row in make_dealer_sales("W2", "Wexmoor Cars", branch, 2, 299)
        ),
        *make_dealer_sales("S1", "Yarrow Autos", "B7", 1, 100),
        *make_dealer_sales("S2", "Dunmore Autos", "B7", 101, 200),
        *make_dealer_sales("H1", "Harrow Vans", "B20", 1, 100),
        *make_dealer_sales("H2", "Harrow Vans", "B21", 110, 300),
        *make_dealer_sales("H3", "Harrow Vans", "B22", 1, 50, 105, 200, 300),
        *make_dealer_sales("U1", "Ulmen Cars", "B23", 1, 100),
        make_sale(
            dealer_id="U2", dealer_name="Ulmen Cars", branch_id="B24", date_id="pending"
        ),
        *make_dealer_sales("K1", "Autohub", "B25", 1, 100),
        *make_dealer_sales("K2", "Autohab", "B25", 101, 200),
        *make_dealer_sales("L1", "ABC", "B26", 1, 100),
        *make_dealer_sales("L2", "ABD", "B26", 101, 200),
        *make_dealer_sales("L3", "ABE", "B27", 201, 300),
        *make_dealer_sales("", "Yarrow Autos", "B7", 400),
        *make_dealer_sales("", "Dunmore Autos", "B7", 401),
    ]
    dimension_rows = [
        ("A1", "Quillon Motors", 7),
        ("A3", None, 9),
        ("OLD", "Yarrow Autos", 1),
        (None, "Nobody", 2),
    ]
    rows = resolve_dealers(
        make_sales_df(spark, sales), make_df(spark, dimension_rows, DIM_DEALER.schema)
    ).collect()
    return {row.dealer_id: row for row in rows}


def get_matched_dealer_ids(resolved, dealer_id: str) -> set[str]:
    return {
        other_id
        for other_id, row in resolved.items()
        if row.master_dealer_id == resolved[dealer_id].master_dealer_id
    }


def test_matches_dealer_across_id_changes_and_name_variants(resolved):
    assert {
        dealer_id: resolved[dealer_id].matched_by
        for dealer_id in get_matched_dealer_ids(resolved, "A1")
    } == {
        "A1": "evidence",
        "a1 ": "evidence",
        "A2": "evidence",
        "A3": "master",
    }


def test_master_record_uses_most_common_name_and_first_surrogate_key(resolved):
    record = resolved["A2"]
    assert (record.master_name, record.master_dim_dealer_id, record.group_size) == (
        "Quillon Motors",
        7,
        4,
    )


def test_successor_with_name_typo_matches_without_shared_branch(resolved):
    assert get_matched_dealer_ids(resolved, "T1") == {"T1", "T2"}


def test_same_name_dealers_are_not_merged_unless_one_is_a_successor(resolved):
    assert (
        get_matched_dealer_ids(resolved, "N1"),
        get_matched_dealer_ids(resolved, "N2"),
    ) == ({"N1"}, {"N2", "N3"})


def test_name_transfer_does_not_merge_active_dealers(resolved):
    assert get_matched_dealer_ids(resolved, "P1") == {"P1"}


def test_merges_concurrent_ids_with_same_name_and_overlapping_branches(resolved):
    assert get_matched_dealer_ids(resolved, "W1") == {"W1", "W2"}


def test_only_ambiguous_pairs_are_flagged_as_possible_matches(resolved):
    possible_matches = {
        dealer_id: row.possible_match
        for dealer_id, row in resolved.items()
        if row.possible_match
    }
    expected_pairs = {"P1": "P2", "U1": "U2", "L1": "L2", "OLD": "S1"}
    assert possible_matches == expected_pairs | {
        right: left for left, right in expected_pairs.items()
    }


def test_shared_branch_or_blank_id_does_not_merge_different_names(resolved):
    assert (
        get_matched_dealer_ids(resolved, "S2"),
        get_matched_dealer_ids(resolved, ""),
    ) == ({"S2"}, {""})


def test_dealer_without_dates_is_not_merged_on_name_alone(resolved):
    assert (
        get_matched_dealer_ids(resolved, "U2"),
        get_matched_dealer_ids(resolved, "OLD"),
    ) == ({"U2"}, {"OLD"})
    assert resolved["OLD"].source_rows == 0


def test_successor_matches_despite_higher_volume_dealer_with_same_name(resolved):
    assert (
        get_matched_dealer_ids(resolved, "H1"),
        get_matched_dealer_ids(resolved, "H3"),
    ) == ({"H1", "H2"}, {"H3"})


def test_typos_are_penalised_more_in_shorter_names(resolved):
    assert (
        get_matched_dealer_ids(resolved, "K1"),
        get_matched_dealer_ids(resolved, "L2"),
    ) == ({"K1", "K2"}, {"L2"})
