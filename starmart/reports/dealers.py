"""Dealer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.sales import measure_sums, revenue_per_unit
from starmart.operators.ordering import top_per_group
from starmart.schemas import MEASURES


def get_top_models(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` models by revenue for each dealer."""
    totals = (
        sales.filter(
            "dealer_id IS NOT NULL AND model_id IS NOT NULL AND revenue IS NOT NULL"
        )
        .groupBy("dealer_id", "model_id")
        .agg(*measure_sums())
    )
    top_models = top_per_group(
        totals, ["dealer_id"], [F.desc("revenue"), F.asc("model_id")], k
    )
    return top_models.select("dealer_id", "place", "model_id", *MEASURES)


def compute_year_over_year(sales: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth per dealer. Growth is null unless prior-year revenue is positive."""
    yearly = (
        sales.filter(
            "dealer_id IS NOT NULL AND sale_year IS NOT NULL AND revenue IS NOT NULL"
        )
        .groupBy("dealer_id", "sale_year")
        .agg(F.expr("sum(revenue) AS revenue"))
    )
    year_window = Window.partitionBy("dealer_id").orderBy("sale_year")
    is_consecutive = F.lag("sale_year").over(year_window) + 1 == F.col("sale_year")
    return yearly.withColumn(
        "previous_revenue", F.when(is_consecutive, F.lag("revenue").over(year_window))
    ).selectExpr(
        "*",
        "IF(previous_revenue > 0, (revenue - previous_revenue) / previous_revenue, NULL) AS growth",
    )


def build_category_report(enriched_fact: DataFrame) -> DataFrame:
    """Aggregate the dimension-joined fact by dealer and category: totals, unit price, branch count and last date."""
    totals = enriched_fact.groupBy("dealer_id", "model_category").agg(
        *measure_sums(),
        F.expr("count(DISTINCT branch_id) AS branches"),
        F.expr("max(date_id) AS last_date_id"),
    )
    return totals.select(
        "dealer_id",
        "model_category",
        *MEASURES,
        revenue_per_unit(),
        "branches",
        "last_date_id",
    )
