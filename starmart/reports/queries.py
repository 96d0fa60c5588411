"""Query entry points that run the reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.star import join_dimensions
from starmart.plans.mart import Mart
from starmart.plans.silver import add_to_silver
from starmart.reports import branches, categories, dealers, estimates
from starmart.schemas import DIM_BRANCH, DIM_DEALER, DIM_MODEL
from starmart.sources.adhoc import run_sql_on_files
from starmart.sources.dataset import read_dimensions, read_fact, read_sales
from starmart.sources.scratch import scratch_folder, materialize


def units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per year and branch name, sorted by year, then by units descending."""
    return branches.rank_branch_names_by_year(read_sales(spark, data_dir))


def top_branches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten branches by units sold per year, with their share of the yearly total."""
    return branches.get_top_branches(read_sales(spark, data_dir))


def branch_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per branch, with year-to-date and trailing 30-day totals."""
    return branches.compute_daily_running_totals(read_sales(spark, data_dir))


def branch_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by revenue and classify them as A (first 80% of revenue), B (next 15%) or C."""
    return branches.classify_branches_by_revenue(read_sales(spark, data_dir))


def branch_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for cohorts of branches grouped by their first month of sales."""
    return branches.compute_cohort_retention(read_sales(spark, data_dir))


def branch_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an SCD Type 2 history of the names that the branch dimension overwrites."""
    return branches.build_name_history(read_sales(spark, data_dir))


def top_models_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models by revenue for each dealer."""
    return dealers.get_top_models(read_sales(spark, data_dir))


def dealer_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's annual revenue and year-over-year growth."""
    return dealers.compute_year_over_year(read_sales(spark, data_dir))


def star_dealer_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units, unit price and branch count per dealer and category from the stored star schema."""
    return dealers.build_category_report(
        join_dimensions(read_fact(spark, data_dir), read_dimensions(spark, data_dir))
    )


def units_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with their category and ``units_sold`` cast to string; the stored type is unchanged."""
    return categories.with_units_as_text(read_sales(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units by year, month and category, with subtotals and a grand total."""
    return categories.rollup(read_sales(spark, data_dir))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly share of units and average unit price."""
    return categories.compute_monthly_shares(read_sales(spark, data_dir))


def sql_on_silver_files(
    spark: SparkSession, data_dir: str, statement: str = categories.PRICE_SUMMARY_SQL
) -> DataFrame:
    """Run ad hoc SQL directly on the silver files. Defaults to a price summary per category."""
    mart = Mart.scratch(spark)
    source = read_sales(spark, data_dir)
    add_to_silver(mart, "full", source, source.count())
    return run_sql_on_files(spark, statement, silver=mart.silver.folder.path)


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct branches and dealers per category, by delivery and overall, from stored sketches."""
    sketches = estimates.member_sketches(read_sales(spark, data_dir))
    return estimates.estimate_active_members(
        materialize(sketches, scratch_folder(spark, "member-sketches"))
    )


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of unit price per category and year."""
    return estimates.estimate_price_quantiles(read_sales(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the branches, dealers and models that account for at least 1% of rows, with estimated counts."""
    return estimates.find_heavy_hitters(
        read_sales(spark, data_dir), [DIM_BRANCH, DIM_DEALER, DIM_MODEL]
    )
