"""End-to-end load tests on two small increments with hand-computed gold tables."""

from __future__ import annotations

import itertools
import re

import pytest

from starmart.plans import fact
from starmart.plans.adoption import bootstrap_mart
from starmart.plans.corrections import (
    reload_date_range,
    repair_duplicate_members,
    replace_date_range,
)
from starmart.plans.dimensions import upsert_dimension
from starmart.plans.fact import upsert_fact
from starmart.plans.mart import Mart
from starmart.plans.silver import build_silver, compact_silver, read_year
from starmart.plans.summary import refresh_summary, get_summary_table
from starmart.runlog import read_reports
from starmart.schemas import (
    DIM_BRANCH,
    DIM_DATE,
    DIM_DEALER,
    DIM_MODEL,
    FACT_MEASURES,
    SALES,
)
from tests.support import (
    to_multiset,
    list_data_files,
    make_df,
    make_sale,
    make_sales_df,
)


def make_delivery_rows(delivery_no: int, rows: list[tuple]) -> list[dict]:
    return [dict(zip(SALES.names, row), delivery_no=delivery_no) for row in rows]


FIRST_DELIVERY = make_delivery_rows(
    1,
    [
        (
            "B1",
            "D1",
            "AA-M1",
            100,
            2,
            "DT00001",
            1,
            1,
            2020,
            "North",
            "Alpha",
            "Acme, Inc",
        ),
        (
            "B2",
            "D1",
            "AA-M2",
            90,
            3,
            "DT00001",
            3,
            1,
            2020,
            "South",
            "Beta",
            "Acme, Inc",
        ),
        ("B1", "D2", "ZZM3", 50, 0, "DT00002", 2, 1, 2020, "North", "Gamma", "Zed"),
        ("B9", "D9", "ZZM3", 1, 1, "pending", 2, 1, 2020, "Nowhere", "Gamma", "Zed"),
    ],
)
# Covers a renamed branch, a new branch with two rows sharing a fact key, a null key,
# a late-arriving row and two more invalid date codes.
SECOND_DELIVERY = make_delivery_rows(
    2,
    [
        (
            "B1",
            "D1",
            "AA-M1",
            300,
            4,
            "DT00003",
            3,
            1,
            2020,
            "Main",
            "Alpha",
            "Acme, Inc",
        ),
        ("B3", "D2", "AA-M1", 70, 7, "DT00004", 4, 1, 2021, "West", "Alpha", "Zed"),
        (None, "D1", "AA-M2", 10, 1, "DT00004", 4, 1, 2021, None, "Beta", "Acme, Inc"),
        ("B3", "D2", "AA-M1", 30, 3, "DT00004", 4, 1, 2021, "West", "Alpha", "Zed"),
        ("B1", "D2", "ZZM3", 5, 1, "DT00002", 2, 1, 2020, "Old North", "Gamma", "Zed"),
        ("B9", "D9", "ZZM3", 1, 1, "pending", 2, 1, 2020, "Nowhere", "Gamma", "Zed"),
        ("B9", "D9", "ZZM3", 1, 1, None, 2, 1, 2020, "Nowhere", "Gamma", "Zed"),
    ],
)

# Revenue, units, unit price, then the date, model, branch and dealer surrogate keys.
FIRST_FACT = [
    (100, 2, 50.0, 1, 1, 1, 1),
    (90, 3, 30.0, 1, 2, 2, 1),
    (50, 0, None, 2, 3, 1, 2),
]
SECOND_FACT = [
    (300, 4, 75.0, 3, 1, 1, 1),
    (100, 10, 10.0, 4, 1, 3, 2),
    (10, 1, 10.0, 4, 2, None, 1),
]


@pytest.fixture
def first(spark):
    return make_sales_df(spark, FIRST_DELIVERY)


@pytest.fixture
def both(spark):
    return make_sales_df(spark, FIRST_DELIVERY + SECOND_DELIVERY)


@pytest.fixture
def adopted(spark, mart):
    """Bootstrap a legacy mart where B1 has two surrogate keys and the fact table has an orphaned branch key (9)."""
    dimension_rows = {
        DIM_DATE: [("DT00001", 1), ("DT00002", 600), ("DT00003", 1200)],
        DIM_MODEL: [("AA-M1", "old label", 1)],
        DIM_BRANCH: [
            ("B1", "Stale", 8),
            ("B1", None, 3),
            (None, "Keyless", 5),
            (None, "Keyless", 6),
        ],
        DIM_DEALER: [("D1", "Acme", 1)],
    }
    fact_rows = [
        (1, 1, 8, 1, 10, 1),
        (1, 1, 8, 1, 10, 1),
        (600, 1, 9, 1, 20, 2),
        (None, 1, 6, 1, 30, 3),
    ]
    dimension_dfs = {
        dimension: make_df(spark, dimension_rows[dimension], dimension.schema)
        for dimension in dimension_rows
    }
    mart.days_per_partition = 1
    return bootstrap_mart(
        mart, dimension_dfs, make_df(spark, fact_rows, FACT_MEASURES), mark="DT00002"
    )


def members(mart, dimension):
    return to_multiset(
        mart.spark.table(mart.dimensions[dimension].name), *dimension.schema.names
    )


def test_upsert_is_idempotent(adopted, both):
    snapshots = []
    for _ in range(2):
        upsert_dimension(adopted, DIM_BRANCH, both)
        upsert_fact(adopted, both)
        snapshots.append(
            (members(adopted, DIM_BRANCH), to_multiset(adopted.read_fact()))
        )
    assert snapshots[0] == snapshots[1]


def test_replace_date_range_is_idempotent(spark, adopted):
    # DT00004 has no surrogate key in the date dimension, and the source no longer has rows for DT00002.
    sales_df = make_sales_df(
        spark, [make_sale(date_id=f"DT0000{day}") for day in (1, 3, 3, 4, 5)]
    )
    for _ in range(2):
        replace_date_range(adopted, sales_df, "DT00002", "DT00004")
        assert to_multiset(
            adopted.read_fact(), "dim_date_id", "dim_branch_id", "revenue"
        ) == to_multiset(
            [(1, 8, 10), (1, 8, 10), (None, 6, 30), (1200, 3, 200), (None, 3, 100)]
        )
    assert all(table.current().number == 1 for table in adopted.dimensions.values())


def test_repair_keeps_lowest_surrogate_key_and_records_mapping(
    spark, adopted, tmp_path
):
    repaired_rows = to_multiset(
        repair_duplicate_members(adopted), "dim_branch_id", "repointed"
    )
    assert repaired_rows == to_multiset([(3, True), (3, True), (9, False), (6, False)])
    assert to_multiset(adopted.read_fact(), "dim_branch_id") == to_multiset(
        [(3,), (3,), (9,), (6,)]
    )
    assert members(adopted, DIM_BRANCH) == to_multiset(
        [("B1", None, 3), (None, "Keyless", 5), (None, "Keyless", 6)]
    )
    (id_map_path,) = (tmp_path / "repairs").iterdir()
    assert spark.read.parquet(str(id_map_path)).collect() == [("B1", 8, 3, "branch")]
    assert repair_duplicate_members(adopted).filter("repointed").collect() == []
    assert adopted.fact.current().partitions == {fact.UNDATED_PARTITION: 1, 1: 2, 2: 1}


def test_silver_reads_legacy_bronze_files_without_dealer_name(spark, mart, first):
    first.drop("dealer_name", "delivery_no").write.parquet(
        f"{mart.bronze.folder.path}/load_id=a-old"
    )
    mart.bronze.add("b-new", make_sales_df(spark, [make_sale()]))
    assert build_silver(mart) == ["a-old", "b-new"]
    assert to_multiset(mart.silver.read(), "dealer_name") == {(None,): 4, ("Acme",): 1}


def test_silver_backfills_missing_load_without_rewriting_others(spark, mart, tmp_path):
    mart.bronze.add("2", make_sales_df(spark, [make_sale(revenue=2)]))
    build_silver(mart, run_no=1)
    files_before = list_data_files(tmp_path / "silver")
    mart.bronze.add("1", make_sales_df(spark, [make_sale(revenue=1)]))
    assert (build_silver(mart, run_no=2), build_silver(mart, run_no=3)) == (["1"], [])
    assert to_multiset(mart.silver.read(), "revenue", "run_no") == to_multiset(
        [(2, 1), (1, 2)]
    )
    assert files_before < list_data_files(tmp_path / "silver")


def test_compaction_partitions_by_year_and_preserves_invalid_years(spark, mart):
    years = [2020, 2021, None, 0, -7]
    for load_no in range(3):
        mart.bronze.add(
            f"{load_no}",
            make_sales_df(
                spark, [make_sale(sale_year=year) for year in years]
            ).repartition(2),
        )
    build_silver(mart)
    rows_before = to_multiset(mart.silver.read().drop("load_id"))
    assert compact_silver(mart) == {"rows": 15, "files_before": 6, "files_after": 3}
    assert compact_silver(mart) == {"rows": 15, "files_before": 3, "files_after": 3}
    assert [
        metrics["files_before"] for metrics in read_reports(mart.root, "compaction")
    ] == [6, 3]
    assert (
        to_multiset(mart.silver.read().drop("load_id")) == rows_before
        and build_silver(mart) == []
    )
    assert to_multiset(read_year(mart, 2021), "sale_year", "load_id") == {
        (2021, "year-2021"): 3
    }
    assert read_year(mart, -7).count() == 3


def test_summary_refresh_is_incremental_and_idempotent(spark, mart):
    table = get_summary_table(mart.set_up())
    refresh_summary(
        table,
        make_sales_df(spark, [make_sale(), make_sale(sale_year=2019, revenue=None)]),
    )
    for _ in range(2):
        refresh_summary(
            table,
            make_sales_df(
                spark,
                [make_sale(delivery_no=2), make_sale(delivery_no=3, sale_year=None)],
            ),
        )
    assert to_multiset(
        table.read(), "sale_year", "row_count", "revenue", "last_delivery"
    ) == to_multiset([(2019, 1, None, 1), (2020, 2, 200, 2), (None, 1, 100, 3)])
    assert table.current().partitions == {19: 1, 20: 2, -1: 2}


def test_summary_refresh_completes_partially_processed_delivery(spark, mart):
    table = get_summary_table(mart.set_up())
    rows = [
        make_sale(revenue=1),
        make_sale(delivery_no=2, revenue=None),
        make_sale(delivery_no=2, revenue=10),
    ]
    rows += [
        make_sale(delivery_no=2, revenue=100),
        make_sale(delivery_no=3, revenue=1000),
    ]
    for row_count, expected_revenue in ((2, 1), (3, 11), (3, 11), (5, 1111)):
        refresh_summary(table, make_sales_df(spark, rows[:row_count]))
        assert to_multiset(table.read(), "row_count", "revenue") == {
            (row_count, expected_revenue): 1
        }


def test_reload_rejects_empty_source(adopted):
    with pytest.raises(ValueError, match="no rows"):
        reload_date_range(adopted, adopted.source.read(), "DT00001", "DT00002")
    assert adopted.read_fact().count() == 4


def snapshot_mart(mart: Mart) -> list:
    tables = [
        mart.bronze,
        mart.silver,
        mart.invalid_dates,
        *mart.gold_tables().values(),
    ]
    return [
        mart.mark.read(),
        *(to_multiset(table.read().drop("load_id")) for table in tables),
    ]
