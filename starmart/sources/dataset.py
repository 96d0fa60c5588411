"""Readers for the input tables of the built-in queries, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.ordering import get_max_value
from starmart.schemas import DIMENSIONS, Dimension, enforce_schema
from starmart.session import run_concurrently

TABLES = {
    "csv_lines": schemas.CSV_LINES,
    "raw_records": schemas.RAW_RECORDS,
    "source_cars": schemas.DELIVERED_SALES,
    "load_mark": schemas.LOAD_WATERMARK,
    "stored_fact": schemas.FACT_MEASURES,
    **{f"stored_{dimension.name}": dimension.schema for dimension in DIMENSIONS},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and enforce its declared schema."""
    return enforce_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLES[name], name
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source table: the twelve business columns and each row's delivery number."""
    return read_table(spark, data_dir, "source_cars")


def read_watermark(spark: SparkSession, data_dir: str) -> str:
    """Return the maximum date code loaded so far, or '' if nothing has been loaded."""
    return get_max_value(
        read_table(spark, data_dir, "load_mark"), "last_load", default=""
    )


def read_dimensions(
    spark: SparkSession, data_dir: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[Dimension, DataFrame]:
    """Read the legacy dimension tables. Surrogate keys are unique, but business keys may have duplicates."""
    readers = [
        partial(read_table, spark, data_dir, f"stored_{dimension.name}")
        for dimension in dimensions
    ]
    return dict(zip(dimensions, run_concurrently(spark, *readers)))


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy fact table. It may have duplicates at its grain and null or orphaned foreign keys."""
    return read_table(spark, data_dir, "stored_fact")
