"""Streaming queries over the tables in a data directory.

Each query replays a whole table as incoming files into a scratch mart. The stream stops after a few batches, more
files arrive, and it resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.sizes import estimate_parallelism
from starmart.plans.mart import Mart
from starmart.schemas import DIM_BRANCH, GRAIN_KEYS, MEASURES, SALES, SILVER
from starmart.session import get_shuffle_partitions
from starmart.sources.dataset import read_sales, read_table
from starmart.sources.loads import LoadFolder
from starmart.sources.replay import replay_files, replay_sales
from starmart.streaming import loads, reports
from starmart.streaming.runner import Arrivals


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files as a stream and return the source table, including each row's file name."""
    mart = Mart.scratch(spark)
    replay_files(
        read_table(spark, data_dir, "csv_lines"),
        mart.root / "replay",
        lambda path, max_files: loads.ingest_arrivals(mart, Arrivals(path, max_files)),
    )
    return mart.source.read().select("file_name", *SALES.names)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze files into silver and return the silver table."""
    return (
        _replay_into_mart(spark, data_dir, loads.feed_silver)
        .silver.read()
        .select(*SILVER.names)
    )


def stream_dim_branch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch dimension after upserting each micro-batch, with the date code each name comes from."""
    run_stream = partial(loads.feed_dimension, dimension=DIM_BRANCH)
    mart = _replay_into_mart(
        spark, data_dir, run_stream, ["date_id", *DIM_BRANCH.member_columns]
    )
    return (
        mart.dimensions[DIM_BRANCH]
        .read()
        .selectExpr(
            "branch_id",
            "branch_name",
            "nullif(last_date_id, '') AS last_date_id",
            "dim_branch_id",
        )
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with business keys after aggregating every micro-batch, including late rows."""
    mart = _replay_into_mart(spark, data_dir, loads.feed_star)
    return mart.read_star().select(*GRAIN_KEYS, *MEASURES, "revenue_per_unit")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales deduplicated across micro-batches and restarts."""

    def get_dedup_target(mart: Mart) -> LoadFolder:
        return LoadFolder(mart.root / "distinct_sales", SALES)

    def run_stream(mart: Mart, source: Arrivals) -> None:
        loads.drop_resent_rows(
            source,
            get_dedup_target(mart),
            loads.get_checkpoint_folder(mart, "distinct"),
        )

    return (
        get_dedup_target(_replay_into_mart(spark, data_dir, run_stream))
        .read()
        .select(*SALES.names)
    )


def stream_units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report table of units per year and branch name after the last micro-batch."""
    mart = _replay_into_mart(
        spark,
        data_dir,
        reports.feed_yearly_units,
        ["sale_year", "branch_name", "units_sold"],
    )
    table = reports.get_yearly_units_table(mart)
    return table.read().select(*table.schema.names)


def stream_weekly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report table of weekly totals per model category after the last micro-batch."""
    columns = ["model_id", "sale_day", "sale_month", "sale_year", *MEASURES]
    table = reports.get_weekly_revenue_table(
        _replay_into_mart(spark, data_dir, reports.feed_weekly_revenue, columns)
    )
    return table.read().select(*table.schema.names)


def _replay_into_mart(
    spark: SparkSession,
    data_dir: str,
    run_stream: Callable[[Mart, Arrivals], object],
    columns: Sequence[str] = tuple(SALES.names),
) -> Mart:
    """Replay all sales through ``run_stream``, as files with the ``columns`` it reads, and return the new mart."""
    mart = Mart.scratch(spark)
    sales_df = read_sales(spark, data_dir)
    make_source = partial(
        Arrivals,
        partitions=min(estimate_parallelism(sales_df), get_shuffle_partitions(spark)),
    )
    replay_sales(
        sales_df,
        columns,
        mart.root / "replay",
        lambda path, max_files: run_stream(mart, make_source(path, max_files)),
    )
    return mart
