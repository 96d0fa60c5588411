"""Test source data quality checks on small inputs with hand-calculated expected results."""

from __future__ import annotations

import pytest

from starmart.operators import sizes
from starmart.quality.source import find_key_variants, deduplicate_sales
from starmart.quality.timeline import compute_late_row_lag, suggest_date_codes
from starmart.schemas import DIM_BRANCH
from starmart.sources.dataset import read_sales
from tests.support import (
    to_multiset,
    get_physical_plan,
    count_rows_per_partition,
    make_sale,
    make_sales_df,
    write_tables,
)


def test_date_code_suggestions_use_spelling_calendar_date_or_both(spark):
    valid_rows = [
        make_sale(date_id="DT00100"),
        make_sale(date_id="DT00100"),
        make_sale(date_id="DT00103"),
    ]
    invalid_code_rows = [
        make_sale(date_id=code) for code in ("dt102 ", "DT900", "pending")
    ]
    invalid_date_rows = [make_sale(date_id=code, sale_day=32) for code in ("417", None)]
    suggestions_df = suggest_date_codes(
        make_sales_df(spark, valid_rows + invalid_code_rows + invalid_date_rows)
    )
    assert to_multiset(
        suggestions_df, "date_id", "proposed_date_id", "evidence"
    ) == to_multiset(
        [
            ("dt102 ", "DT00102", "both"),
            ("DT900", "DT00100", "calendar"),
            ("pending", "DT00100", "calendar"),
            ("417", "DT00417", "spelling"),
            (None, None, None),
        ]
    )


def test_late_row_lag_is_relative_to_watermark_of_all_prior_deliveries(spark):
    days_by_delivery = {1: [10, 4], 2: [10, 7, 20], 3: [17, 17], 4: [21]}
    rows = [
        make_sale(delivery_no=delivery, date_id=f"DT{day:05d}", revenue=day)
        for delivery in days_by_delivery
        for day in days_by_delivery[delivery]
    ]
    assert to_multiset(compute_late_row_lag(make_sales_df(spark, rows))) == to_multiset(
        [(0, 1, 10, 0.25), (3, 3, 41, 1.0)]
    )


def test_key_variants_map_to_most_frequent_spelling_with_lexicographic_tiebreak(spark):
    rows = [
        make_sale(branch_id=key)
        for key in ("b1", "b1", "b1", "B1", "B1", "b1\t", "b2", "B2", "B 2", None)
    ]
    assert to_multiset(
        find_key_variants(make_sales_df(spark, rows), [DIM_BRANCH])
    ) == to_multiset(
        [
            ("branch", "B1", "b1", 2, 200),
            ("branch", "b1\t", "b1", 1, 100),
            ("branch", "b2", "B2", 1, 100),
        ]
    )


@pytest.mark.parametrize("copies", [1, 20_000])
def test_deduplicate_sales_scales_parallelism_with_source_size(
    spark, tmp_path, monkeypatch, copies
):
    duplicate_rows = [
        make_sale(revenue=revenue, delivery_no=delivery)
        for revenue in range(3000)
        for delivery in (2, 5)
    ]
    source_df = read_sales(
        spark,
        write_tables(
            tmp_path,
            {"source_cars": duplicate_rows + [make_sale(branch_name=None)] * copies},
        ),
    )
    monkeypatch.setattr(sizes, "scanned_bytes", lambda df: 100 * 2**20)
    deduplicated_df = deduplicate_sales(source_df)
    assert ("Union" in get_physical_plan(deduplicated_df)) == (copies > 1)
    assert max(count_rows_per_partition(deduplicated_df)) < 200
    assert to_multiset(
        deduplicated_df,
        "revenue",
        "branch_name",
        "copies",
        "first_delivery",
        "last_delivery",
    ) == to_multiset(
        [
            (100, None, copies, 1, 1),
            *((revenue, "North", 2, 2, 5) for revenue in range(3000)),
        ]
    )


def test_deduplicate_sales_handles_unknown_source_size(spark):
    source_df = make_sales_df(spark, [make_sale(), make_sale()])
    assert to_multiset(
        deduplicate_sales(spark.createDataFrame(source_df.rdd, source_df.schema)),
        "copies",
    ) == to_multiset([(2,)])
