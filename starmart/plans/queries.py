"""Entry points that run the load jobs on the tables in a data folder.

Each runs a job in a scratch mart and returns its output, so the input tables are never modified.
Those that take delivery numbers replay the source history to simulate multiple runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sales import measure_sums, row_count
from starmart.operators.joins import join_null_safe
from starmart.operators.mapping import apply_mapping, to_silver
from starmart.operators.members import assign_ids
from starmart.operators.merge import union_all
from starmart.operators.star import find_changed_grains, lookup_surrogate_keys
from starmart.plans.adoption import bootstrap_mart
from starmart.plans.backfill import backfill_late_rows
from starmart.plans.corrections import repair_duplicate_members, replace_date_range
from starmart.plans.dimensions import upsert_dimension
from starmart.plans.fact import rebuild_fact, upsert_fact
from starmart.plans.ingest import ingest_files
from starmart.plans.mart import Mart
from starmart.plans.silver import add_to_silver, build_silver, compact_silver
from starmart.plans.summary import (
    SUMMARY_KEYS,
    SUMMARY_MEASURES,
    refresh_summary,
    get_summary_table,
)
from starmart.plans.undo import rollback_load
from starmart.schemas import (
    DIM_BRANCH,
    DIM_DATE,
    DIM_DEALER,
    DIM_MODEL,
    FACT_MEASURES,
    GRAIN_KEYS,
    MEASURES,
    SALES,
    SILVER,
    Dimension,
)
from starmart.session import run_concurrently
from starmart.sources.dataset import (
    read_dimensions,
    read_fact,
    read_watermark,
    read_sales,
    read_table,
)
from starmart.sources.loads import LOAD_ID
from starmart.sources.relational import DatabaseMark, RelationalSource, get_jdbc_url
from starmart.sources.replay import as_of, with_delivery_load_id, restore_files
from starmart.sources.scratch import checkpoint_frame, scratch_folder, materialize

_GRAIN_PRICE_COLUMNS = [*GRAIN_KEYS, *MEASURES, "revenue_per_unit"]
_GRAIN_MEMBER_COLUMNS = [
    *(
        column
        for dim in (DIM_DATE, DIM_MODEL, DIM_BRANCH, DIM_DEALER)
        for column in dim.member_columns
    ),
    *MEASURES,
    "revenue_per_unit",
]


def typed_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the raw text columns, counting the failed conversions in each row."""
    return apply_mapping(read_table(spark, data_dir, "raw_records"))


def ingest_csv_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every archived CSV delivery and return the source table."""
    return _build_mart_from_files(spark, data_dir).source.read().select(*SALES.names)


def relational_source_extract(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Load all source rows into a new database table, then extract those above the watermark over JDBC."""
    database = RelationalSource(
        url or get_jdbc_url(spark), f"sales_{uuid.uuid4().hex[:12]}"
    )
    database.append(read_sales(spark, data_dir))
    return database.extract_above(spark, read_watermark(spark, data_dir))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from a full bronze load. The job runs twice to show that it is idempotent."""
    mart = Mart.scratch(spark)
    source = read_sales(spark, data_dir)
    mart.bronze.add("full", source, row_count=source.count())
    for run_no in (1, 2):
        build_silver(mart, run_no)
    return mart.silver.read().select(*SILVER.names)


def silver_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_run_cutoff: int = 48,
    late_delivery: int = 40,
) -> DataFrame:
    """Report which silver run added each delivery when ``late_delivery`` reaches bronze after the first run."""
    mart = Mart.scratch(spark)
    source = read_sales(spark, data_dir)
    on_time = F.expr(
        f"delivery_no <= {first_run_cutoff} AND delivery_no <> {late_delivery}"
    )
    for run_no, batch_filter in enumerate((on_time, ~on_time), start=1):
        mart.bronze.add_each(with_delivery_load_id(source.filter(batch_filter)))
        build_silver(mart, run_no)
    delivery_no = F.expr(f"int(substring_index({LOAD_ID}, '_', -1)) AS delivery_no")
    return (
        mart.silver.read()
        .groupBy(delivery_no, "run_no")
        .agg(
            row_count(),
            F.expr("count(DISTINCT model_category) AS categories"),
            F.expr("count(revenue_per_unit) AS priced_rows"),
        )
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the per-delivery silver files into a few files per year and return the silver rows."""
    mart = Mart.scratch(spark)
    loads = with_delivery_load_id(read_sales(spark, data_dir))
    mart.silver.add_each(to_silver(loads, keep=[LOAD_ID, "delivery_no AS run_no"]))
    compact_silver(mart)
    return mart.silver.read().select(*SILVER.names)


def dim_date_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial date dimension, with a surrogate key for every date code, including malformed ones."""
    return _run_initial_dimension_load(spark, data_dir, DIM_DATE)


def dim_model_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial model dimension, with a surrogate key and a category for every model."""
    return _run_initial_dimension_load(spark, data_dir, DIM_MODEL)


def dim_branch_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial branch dimension, with a surrogate key and the latest name for every branch."""
    return _run_initial_dimension_load(spark, data_dir, DIM_BRANCH)


def dim_dealer_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial dealer dimension, with a surrogate key and the latest name for every dealer."""
    return _run_initial_dimension_load(spark, data_dir, DIM_DEALER)


def dim_date_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new date codes into the date dimension; ``stored_id`` identifies existing rows."""
    return _run_incremental_dimension_load(spark, data_dir, DIM_DATE)


def dim_model_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new models and current categories into the model dimension; ``stored_id`` identifies existing rows."""
    return _run_incremental_dimension_load(spark, data_dir, DIM_MODEL)


def dim_branch_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new branches and latest names into the branch dimension; ``stored_id`` identifies existing rows."""
    return _run_incremental_dimension_load(spark, data_dir, DIM_BRANCH)


def dim_dealer_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new dealers and latest names into the dealer dimension; ``stored_id`` identifies existing rows."""
    return _run_incremental_dimension_load(spark, data_dir, DIM_DEALER)


def surrogate_keys_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source business key to its existing surrogate key, or the one the next upsert would assign."""
    source = read_sales(spark, data_dir)
    dimensions = read_dimensions(spark, data_dir)

    def build_key_mapping(dimension: Dimension) -> DataFrame:
        business_keys = source.select(dimension.key).dropna().distinct()
        return assign_ids(business_keys, dimensions[dimension], dimension).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS member_key",
            f"{dimension.id} AS surrogate_id",
            "is_new",
        )

    return union_all(
        run_concurrently(
            spark, *(partial(build_key_mapping, dimension) for dimension in dimensions)
        )
    )


def fact_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from silver and the existing dimensions, with one row per sale."""
    mart = Mart.scratch(spark)
    source = read_sales(spark, data_dir)
    run_concurrently(
        spark,
        lambda: bootstrap_mart(mart, read_dimensions(spark, data_dir)),
        lambda: add_to_silver(mart, "full", source, source.count()),
    )
    rebuild_fact(mart, mart.silver.read())
    return mart.read_fact()


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source totals for each grain into the fact table and return the result."""
    mart = _build_mart_from_gold(spark, data_dir)
    upsert_fact(mart, read_sales(spark, data_dir))
    return mart.read_fact()


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the grains that an upsert would insert or update, with their old and new totals."""
    incoming = lookup_surrogate_keys(
        read_sales(spark, data_dir), read_dimensions(spark, data_dir)
    )
    return materialize(
        find_changed_grains(read_fact(spark, data_dir), incoming),
        scratch_folder(spark, "fact-changes"),
    )


def fact_reload_date_range(
    spark: SparkSession,
    data_dir: str,
    start_code: str = "DT01097",
    end_code: str = "DT01461",
) -> DataFrame:
    """Reload a range of date codes (the year 2023 by default) and return the fact table."""
    mart = _build_mart_from_gold(spark, data_dir)
    replace_date_range(mart, read_sales(spark, data_dir), start_code, end_code)
    return mart.read_fact().select(*FACT_MEASURES.names)


def duplicate_member_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dimension members by business key and return the fact table; ``repointed`` flags updated rows."""
    return repair_duplicate_members(_build_mart_from_gold(spark, data_dir))


def catalog_setup_and_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each gold table's rows before and after resetting the dealer dimension and rebuilding the fact table."""
    mart = _build_mart_from_gold(spark, data_dir)
    silver = to_silver(read_sales(spark, data_dir))
    tables = mart.gold_tables()
    initial_snapshots = {
        name: table.read_version(table.current()) for name, table in tables.items()
    }
    for _ in range(2):
        mart.set_up(create=[DIM_MODEL], drop=[DIM_DEALER])
    exists_after_setup = {
        name: spark.catalog.tableExists(table.name) for name, table in tables.items()
    }
    upsert_dimension(mart, DIM_DEALER, silver)
    rebuild_fact(mart, silver)

    def compare_row_counts(name: str) -> DataFrame:
        rows = (
            initial_snapshots[name]
            .selectExpr("true AS is_old")
            .union(tables[name].read().selectExpr("false"))
        )
        return rows.selectExpr(
            f"'{name}' AS table_name",
            "count_if(is_old) AS rows_before",
            f"{exists_after_setup[name]} AS exists_after_setup",
            "count_if(NOT is_old) AS rows_after",
        )

    return union_all(map(compare_row_counts, tables))


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, first_run_cutoff: int = 48
) -> DataFrame:
    """Build the monthly branch summary as of delivery ``first_run_cutoff``, then refresh it once."""
    table = get_summary_table(Mart.scratch(spark).set_up())
    source = read_sales(spark, data_dir)
    refresh_summary(table, as_of(source, first_run_cutoff))
    refresh_summary(table, source)
    return table.read().selectExpr(
        *SUMMARY_KEYS,
        *SUMMARY_MEASURES,
        f"last_delivery > {first_run_cutoff} AS refreshed",
    )


def _build_mart_from_files(spark: SparkSession, data_dir: str) -> Mart:
    mart = Mart.scratch(spark)
    landing = mart.root / "landing"
    restore_files(read_table(spark, data_dir, "csv_lines"), landing)
    ingest_files(mart, landing.path)
    return mart


def _build_mart_from_gold(
    spark: SparkSession, data_dir: str, watermark: str = ""
) -> Mart:
    return bootstrap_mart(
        Mart.scratch(spark),
        read_dimensions(spark, data_dir),
        read_fact(spark, data_dir),
        watermark,
    )


def _reopen_mart(mart: Mart) -> Mart:
    """Reopen a scratch mart from storage with no in-memory state, as a new run would."""
    return Mart(mart.spark, mart.root.path, mart.schema_prefix)


def _run_initial_dimension_load(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    mart = Mart.scratch(spark).set_up()
    upsert_dimension(mart, dimension, to_silver(read_sales(spark, data_dir)))
    return mart.dimensions[dimension].read().select(*dimension.schema.names)


def _run_incremental_dimension_load(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    dimensions = read_dimensions(spark, data_dir, [dimension])
    mart = bootstrap_mart(Mart.scratch(spark), dimensions)
    upsert_dimension(mart, dimension, to_silver(read_sales(spark, data_dir)))
    existing_ids = dimensions[dimension].selectExpr(
        dimension.id, f"{dimension.id} AS stored_id"
    )
    merged_df = (
        mart.dimensions[dimension].read().join(existing_ids, dimension.id, "left")
    )
    return merged_df.select(*dimension.schema.names, "stored_id")
