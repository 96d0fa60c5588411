"""Approximate aggregations that use bounded-size sketches to avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import IS_PRICED, model_category, row_count
from starmart.schemas import Dimension

# 2^12 registers take 4 KB at most and have a standard error of 1.6%.
_HLL_PRECISION = 12
_DISTINCT_COUNT_KEYS = {"branches": "branch_id", "dealers": "dealer_id"}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Merge per-task sketches into this many groups first, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def member_sketches(source: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of branches and dealers per category and delivery."""
    # Hash the keys first because the sketch ignores empty strings.
    sketches = (
        F.expr(
            f"hll_sketch_agg(IF({key} IS NULL, NULL, xxhash64({key})), {_HLL_PRECISION}) AS {name}"
        )
        for name, key in _DISTINCT_COUNT_KEYS.items()
    )
    grouped = source.filter("model_id IS NOT NULL").groupBy(
        model_category(), "delivery_no"
    )
    return grouped.agg(row_count(), *sketches)


def estimate_active_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct branches and dealers from ``member_sketches``; a null ``delivery_no`` means all deliveries."""
    estimates = (
        F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in _DISTINCT_COUNT_KEYS
    )
    grouped = sketches.groupingSets(
        [["model_category", "delivery_no"], ["model_category"]],
        "model_category",
        "delivery_no",
    )
    return grouped.agg(F.expr("sum(row_count) AS row_count"), *estimates)


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of unit price per category and year."""
    quantiles = f"percentile_approx(revenue / units_sold, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY})"
    return (
        sales.filter(IS_PRICED)
        .groupBy(model_category(), "sale_year")
        .agg(row_count(), F.expr(f"{quantiles} AS prices"))
        .selectExpr(
            "* EXCEPT (prices)",
            "prices[0] AS p05",
            "prices[1] AS p50",
            "prices[2] AS p95",
        )
    )


def find_heavy_hitters(
    sales: DataFrame, dimensions: Sequence[Dimension], support: float = 0.01
) -> DataFrame:
    """Find all business keys with a row share of at least ``support``; keys below half of that are never returned.

    A single scan builds a frequent-items sketch per dimension. Its count error is at most 2.7 * total rows /
    tracked keys, so tracking 16 / support keys keeps the error in row share under a quarter of ``support``.
    """
    max_tracked = int(16 / support)
    top_k = int(2 / support) + 1
    merge_group = F.expr(f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group")
    partial_sketches = (
        sales.select(merge_group, *(dim.key for dim in dimensions))
        .groupBy("merge_group")
        .agg(
            row_count(),
            *(
                F.expr(
                    f"approx_top_k_accumulate({dim.key}, {max_tracked}) AS {dim.name}"
                )
                for dim in dimensions
            ),
        )
    )
    # Sketches cannot be combined over empty input; grouping by a constant returns no rows in that case.
    merged_sketches = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr("sum(row_count) AS all_rows"),
        *(
            F.expr(f"approx_top_k_combine({dim.name}, {max_tracked}) AS {dim.name}")
            for dim in dimensions
        ),
    )
    stack_args = ", ".join(
        f"'{dim.name}', approx_top_k_estimate({dim.name}, {top_k})"
        for dim in dimensions
    )
    return (
        merged_sketches.selectExpr(
            "all_rows",
            f"stack({len(dimensions)}, {stack_args}) AS (dimension, frequent)",
        )
        .selectExpr(
            "all_rows", "dimension", "inline(frequent) AS (member_key, estimated_rows)"
        )
        .filter(
            f"member_key IS NOT NULL AND estimated_rows >= all_rows * {support * 0.75}"
        )
        .drop("all_rows")
    )
