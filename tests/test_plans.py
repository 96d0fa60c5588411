"""Test the physical plan properties that jobs need to scale: pruned scans and no unnecessary shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from starmart.functions.dates import has_date_within
from starmart.operators.mapping import apply_mapping, to_silver
from starmart.operators.members import get_latest_members
from starmart.operators.merge import merge_additive
from starmart.operators.sampling import stratified_sample
from starmart.operators.sizes import estimate_parallelism
from starmart.operators.star import lookup_surrogate_keys
from starmart.quality.source import find_duplicate_grains
from starmart.reports.branches import (
    compute_daily_running_totals,
    get_top_branches,
    sum_units_by_year_and_branch_name,
)
from starmart.schemas import DIM_BRANCH, GRAIN_KEYS, MEASURES
from starmart.sources.dataset import read_dimensions, read_sales, read_table
from starmart.sources.folders import Folder
from starmart.sources.replay import replay_sales
from tests.support import (
    to_multiset,
    executed_plans,
    get_physical_plan,
    make_sale,
    make_sales_df,
)


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def sales(spark, data_dir) -> DataFrame:
    return read_sales(spark, data_dir)


def steps(df: DataFrame, node_name: str) -> int:
    """Count the physical plan nodes with the given name."""
    return len(
        re.findall(rf"^\(\d+\) {node_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def get_scanned_columns(df: DataFrame) -> set[str]:
    """Return the columns read by the first scan in the physical plan."""
    return set(
        re.findall(
            r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", get_physical_plan(df))[1]
        )
    )


def test_both_date_bounds_are_pushed_down_to_scan(sales):
    pushed_filters = re.search(
        r"PushedFilters: .*",
        get_physical_plan(sales.filter(has_date_within("DT00010", "DT00020"))),
    )[0]
    assert (
        "GreaterThan(date_id,DT00010)" in pushed_filters
        and "LessThanOrEqual(date_id,DT00020)" in pushed_filters
    )


def test_mapping_and_silver_do_not_shuffle(spark, data_dir):
    assert (
        steps(
            to_silver(apply_mapping(read_table(spark, data_dir, "raw_records"))),
            "Exchange",
        )
        == 0
    )


def test_dimension_scan_prunes_unused_columns(sales):
    assert get_scanned_columns(get_latest_members(to_silver(sales), DIM_BRANCH)) == {
        "branch_id",
        "branch_name",
        "date_id",
    }


def test_star_join_prunes_name_columns_and_broadcasts_small_dimensions(
    spark, data_dir, sales
):
    fact_df = lookup_surrogate_keys(sales, read_dimensions(spark, data_dir))
    assert get_scanned_columns(fact_df) == {*GRAIN_KEYS, *MEASURES}
    assert steps(fact_df, "BroadcastHashJoin") == 4


def test_units_report_partially_aggregates_before_single_shuffle(sales):
    report_df = sum_units_by_year_and_branch_name(sales)
    assert (steps(report_df, "HashAggregate"), steps(report_df, "Exchange")) == (2, 1)


def test_top_branches_applies_group_limit_before_and_after_shuffle(sales):
    assert steps(get_top_branches(sales), "WindowGroupLimit") == 2


def test_both_running_totals_share_a_shuffle(sales):
    totals_df = compute_daily_running_totals(sales)
    assert (steps(totals_df, "Window"), steps(totals_df, "Exchange")) == (2, 2)


def test_parallelism_scales_with_input_size(spark):
    small_input_tasks, large_input_tasks = (
        estimate_parallelism(spark.range(row_count)) for row_count in (10, 10**12)
    )
    assert small_input_tasks == 1 and large_input_tasks > 10_000


def test_star_join_without_broadcast_detects_hot_keys_once(wide_spark, data_dir):
    sales_df = read_sales(wide_spark, data_dir)
    dimensions = read_dimensions(wide_spark, data_dir)
    with executed_plans(wide_spark) as plans:
        fact_df = lookup_surrogate_keys(sales_df, dimensions)
    assert len(plans) == 1 and steps(fact_df, "SortMergeJoin") == 4


def test_merge_additive_shuffles_existing_rows_once(wide_spark):
    existing_df, updates_df = (
        wide_spark.range(size).selectExpr("id AS key", "id * 2 AS value")
        for size in (100, 10)
    )
    merged_df = merge_additive(existing_df, updates_df, ["key"], ["value"])
    merged_df.collect()
    assert steps(merged_df, "ReusedExchange") == 2


def test_audit_sample_shuffles_input_once_then_only_sampled_rows(sales):
    sample_df = stratified_sample(sales, "dealer_id", 100, seed=1)
    assert (steps(sample_df, "Scan"), steps(sample_df, "Exchange")) == (
        1,
        2,
    ) and "Join" not in get_physical_plan(sample_df)


def test_find_duplicate_grains_uses_single_scan_without_join(spark, sales):
    with executed_plans(spark) as plans:
        duplicates_df = find_duplicate_grains(sales)
    assert plans == [] and (
        steps(duplicates_df, "Scan"),
        steps(duplicates_df, "Exchange"),
    ) == (1, 2)


def test_sales_are_replayed_incrementally_without_sorting(spark, tmp_path):
    source_df = make_sales_df(
        spark,
        [make_sale(revenue=number, delivery_no=number) for number in (1, 2, 2, 3, 5)],
    )
    snapshots = []

    def capture_snapshot(path: str, files_per_batch: int) -> None:
        snapshots.append(
            to_multiset(spark.read.parquet(path, recursiveFileLookup=True))
        )

    with executed_plans(spark) as plans:
        replay_sales(
            source_df, ["revenue"], Folder(spark, str(tmp_path)), capture_snapshot
        )
    assert snapshots == [to_multiset([(1,), (3,)]), to_multiset(source_df, "revenue")]
    assert plans and not any(") Sort" in plan for plan in plans)
