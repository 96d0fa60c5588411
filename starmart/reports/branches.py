"""Branch reports. All window functions here run on rows pre-aggregated by day or month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import has_valid_date, sale_date
from starmart.functions.sales import row_count
from starmart.operators.ordering import with_running_totals, top_per_group

# A branch qualifies for a class if higher-ranked branches account for less than this percentage of total revenue.
_ABC_THRESHOLDS = {"A": 80, "B": 95}
_TRAILING_DAYS = 30


def sum_units_by_year_and_branch_name(sales: DataFrame) -> DataFrame:
    """Sum units by year and source branch name. Also supports streaming DataFrames."""
    return sales.groupBy("sale_year", "branch_name").agg(
        F.expr("sum(units_sold) AS total_units")
    )


def rank_branch_names_by_year(sales: DataFrame) -> DataFrame:
    """Return ``sum_units_by_year_and_branch_name`` sorted by year, then by total units descending."""
    return sum_units_by_year_and_branch_name(sales).orderBy(
        "sale_year", F.desc("total_units"), "branch_name"
    )


def get_top_branches(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` branches by units sold per year, with their share of the yearly total."""
    totals = (
        sales.filter(
            "sale_year IS NOT NULL AND branch_id IS NOT NULL AND units_sold IS NOT NULL"
        )
        .groupBy("sale_year", "branch_id")
        .agg(F.expr("sum(units_sold) AS total_units"))
    )
    yearly_totals = totals.groupBy("sale_year").agg(
        F.expr("sum(total_units) AS year_units")
    )
    top_branches = top_per_group(
        totals, ["sale_year"], [F.desc("total_units"), F.asc("branch_id")], k
    )
    return top_branches.join(yearly_totals, "sale_year").selectExpr(
        "sale_year",
        "place",
        "branch_id",
        "total_units",
        "try_divide(total_units, year_units) AS unit_share",
    )


def compute_daily_running_totals(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per branch, with year-to-date and trailing 30-day totals."""
    daily_totals = (
        sales.select("branch_id", "revenue", sale_date().alias("sale_date"))
        .filter("branch_id IS NOT NULL AND sale_date IS NOT NULL")
        .groupBy("branch_id", "sale_date")
        .agg(F.expr("coalesce(sum(revenue), 0) AS revenue"))
    )
    date_window = Window.partitionBy("branch_id").orderBy(F.unix_date("sale_date"))
    ytd_window = Window.partitionBy("branch_id", F.year("sale_date")).orderBy(
        "sale_date"
    )
    # In this order the second window reuses the shuffle of the first.
    return (
        daily_totals.withColumn(
            "revenue_30d",
            F.sum("revenue").over(date_window.rangeBetween(1 - _TRAILING_DAYS, 0)),
        )
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
        .select("branch_id", "sale_date", "revenue", "revenue_ytd", "revenue_30d")
    )


def classify_branches_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank branches with positive revenue and assign ABC classes by cumulative revenue share."""
    totals = (
        sales.filter("branch_id IS NOT NULL")
        .groupBy("branch_id")
        .agg(F.expr("sum(revenue) AS revenue"))
        .filter("revenue > 0")
    )
    value_exprs = {"branches": "1L", "revenue": "CAST(revenue AS DECIMAL(20))"}
    ranked = with_running_totals(totals, value_exprs, [F.desc("revenue"), "branch_id"])
    when_clauses = " ".join(
        f"WHEN (running_revenue - revenue) * 100 < total_revenue * {threshold} THEN '{name}'"
        for name, threshold in _ABC_THRESHOLDS.items()
    )
    return ranked.selectExpr(
        "branch_id",
        "revenue",
        "running_branches AS place",
        "double(running_revenue) / double(total_revenue) AS cumulative_share",
        f"CASE {when_clauses} ELSE 'C' END AS revenue_class",
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of branches grouped by their first month of sales."""
    active_months = (
        sales.filter(
            "branch_id IS NOT NULL AND sale_year BETWEEN 1 AND 9999 AND sale_month BETWEEN 1 AND 12"
        )
        .selectExpr("branch_id", "sale_year * 12 + sale_month - 1 AS month")
        .distinct()
    )
    counts = (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("branch_id"))
        )
        .groupBy("cohort", "month")
        .agg(row_count("active_branches"))
    )
    # Every branch is active in its cohort's first month, so the maximum count equals the cohort size.
    cohort_size = F.max("active_branches").over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", cohort_size).selectExpr(
        "int(cohort div 12) AS cohort_year",
        "cohort % 12 + 1 AS cohort_month",
        "month - cohort AS months_since",
        "active_branches",
        "active_branches / cohort_size AS retention",
    )


def build_name_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of branch names, with date code ranges ``[valid_from, valid_to)``.

    If a branch has multiple names for a date code, the maximum is used. Reverting to a name starts a new version.
    """
    names = (
        sales.filter(
            has_valid_date()
            & F.expr("branch_id IS NOT NULL AND branch_name IS NOT NULL")
        )
        .groupBy("branch_id", "date_id")
        .agg(F.expr("max(branch_name) AS branch_name"))
    )
    date_window = Window.partitionBy("branch_id").orderBy("date_id")
    changes = names.withColumn(
        "name_before", F.lag("branch_name").over(date_window)
    ).filter("branch_name IS DISTINCT FROM name_before")
    return changes.select(
        "branch_id",
        F.row_number().over(date_window).alias("version_no"),
        "branch_name",
        F.col("date_id").alias("valid_from"),
        F.lead("date_id").over(date_window).alias("valid_to"),
    )
