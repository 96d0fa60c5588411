"""Entry points that run the data quality checks on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.merge import union_all
from starmart.operators.sampling import stratified_sample
from starmart.quality import files, gold, source, timeline
from starmart.schemas import DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, SALES
from starmart.sources.dataset import read_dimensions, read_fact, read_sales, read_table
from starmart.sources.scratch import scratch_folder, materialize


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header against the mapping and count its malformed lines."""
    return files.audit_files(read_table(spark, data_dir, "csv_lines"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate files resent under another name, which would be ingested twice."""
    return files.find_duplicate_files(read_table(spark, data_dir, "csv_lines"))


def conversion_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that are not integers or are out of range for their column type."""
    return files.rejected_values(read_table(spark, data_dir, "raw_records"))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each business column: null count, distinct count, value range and length."""
    return source.profile_columns(read_sales(spark, data_dir), SALES.names)


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid source rows separately, and return the invalid rows with all their rule violations."""
    folder = scratch_folder(spark, "validation")
    return source.split_valid(
        read_sales(spark, data_dir), folder / "clean", folder / "quarantine"
    )


def source_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove source duplicates caused by repeated ingests and write the result as a separate table."""
    return materialize(
        source.deduplicate_sales(read_sales(spark, data_dir)),
        scratch_folder(spark, "cleaned-source"),
    )


def grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grains with multiple source rows and report whether their measures match."""
    return source.find_duplicate_grains(read_sales(spark, data_dir))


def distinct_member_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's distinct business key and attribute pairs for the dimensions."""
    return source.get_key_attribute_pairs(read_sales(spark, data_dir))


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model, branch and dealer keys that differ only in case or whitespace, creating duplicate members."""
    return source.find_key_variants(
        read_sales(spark, data_dir), [DIM_MODEL, DIM_BRANCH, DIM_DEALER]
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with a unit price over four times, or under a quarter of, the median for their model and year."""
    return source.find_price_outliers(read_sales(spark, data_dir))


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Draw a reproducible 1% sample for manual review, stratified by dealer with at least one sale each."""
    sales = read_sales(spark, data_dir).select(*SALES.names)
    return stratified_sample(sales, "dealer_id", one_in=100, seed=seed)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the watermark advances with each delivery and how many late-arriving rows it skips."""
    return timeline.compute_watermark_history(read_sales(spark, data_dir))


def late_row_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late-arriving rows lag the watermark, to help size the reload lookback window."""
    return timeline.compute_late_row_lag(read_sales(spark, data_dir))


def date_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loads quarantine for an invalid date code, each with a suggested correction."""
    return timeline.suggest_date_codes(read_sales(spark, data_dir))


def date_code_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of date codes with no rows, which may indicate missing deliveries."""
    return timeline.missing_codes(read_sales(spark, data_dir))


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each date code's calendar date by majority vote and report how much its rows disagree."""
    return timeline.infer_calendar_by_majority(read_sales(spark, data_dir))


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each dimension for null and duplicate business keys, unreferenced members and ids that exceed 32 bits."""
    return gold.audit_dimensions(
        read_dimensions(spark, data_dir), read_fact(spark, data_dir)
    )


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact table that are null or match no dimension member."""
    return gold.find_orphan_ids(
        read_fact(spark, data_dir), read_dimensions(spark, data_dir)
    )


def fact_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fact table totals against the source by date code and dealer."""
    dimensions = read_dimensions(spark, data_dir, [DIM_DATE, DIM_DEALER])
    return gold.reconcile(
        read_sales(spark, data_dir), read_fact(spark, data_dir), dimensions
    )


def dimension_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the branch and dealer upserts, showing which members are new, renamed, unchanged or absent."""
    sales = read_sales(spark, data_dir)
    dimensions = read_dimensions(spark, data_dir, [DIM_BRANCH, DIM_DEALER])
    return union_all(
        gold.preview_changes(sales, dimension_df, dimension)
        for dimension, dimension_df in dimensions.items()
    )
