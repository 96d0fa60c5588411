"""Model category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.sales import (
    measure_sums,
    model_category,
    revenue_per_unit,
    row_count,
)
from starmart.schemas import MEASURES, SALES

# Example ad hoc query for ``run_sql_on_files``.
PRICE_SUMMARY_SQL = """
    SELECT model_category,
           count(*) AS row_count,
           count(DISTINCT model_id) AS models,
           sum(units_sold) AS units_sold,
           min(revenue_per_unit) AS min_price,
           max(revenue_per_unit) AS max_price
    FROM {silver}
    GROUP BY model_category
"""

_ROLLUP_COLUMNS = ["sale_year", "sale_month", "model_category"]


def with_units_as_text(sales: DataFrame) -> DataFrame:
    """Add the model category and cast ``units_sold`` to string for export."""
    return sales.withColumn("units_sold", F.expr("string(units_sold)")).select(
        *SALES.names, model_category()
    )


def rollup(sales: DataFrame) -> DataFrame:
    """Roll up totals by year, month and category. ``depth`` distinguishes subtotals from null grouping values."""
    # Pre-aggregate, because a rollup duplicates each input row once per grouping level.
    base_totals = sales.groupBy("sale_year", "sale_month", model_category()).agg(
        row_count(), *measure_sums()
    )
    rollup_totals = base_totals.rollup(*_ROLLUP_COLUMNS).agg(
        F.expr(f"{len(_ROLLUP_COLUMNS)} - bit_count(grouping_id()) AS depth"),
        F.expr("sum(row_count) AS row_count"),
        *measure_sums(),
    )
    return rollup_totals.select("depth", *_ROLLUP_COLUMNS, "row_count", *MEASURES)


def compute_monthly_shares(sales: DataFrame) -> DataFrame:
    """Compute each category's monthly totals, average unit price and share of units sold."""
    totals = (
        sales.dropna(subset=["sale_year", *MEASURES])
        .filter("sale_month BETWEEN 1 AND 12")
        .groupBy("sale_year", "sale_month", model_category())
        .agg(*measure_sums())
    )
    month_units = F.sum("units_sold").over(
        Window.partitionBy("sale_year", "sale_month")
    )
    return totals.select(
        "*",
        revenue_per_unit(),
        F.try_divide("units_sold", month_units).alias("unit_share"),
    )
