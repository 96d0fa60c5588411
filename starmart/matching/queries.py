"""Entry points that run the matching jobs on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.matching.groups import (
    find_identity_groups,
    find_similar_names,
    find_trading_networks,
)
from starmart.matching.master import resolve_dealers
from starmart.sources.dataset import read_sales, read_table


def similar_dealer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of dealer names one edit apart, as candidates for cleaning the dimension."""
    return find_similar_names(read_sales(spark, data_dir), "dealer_name")


def dealer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealer codes that share a name, directly or transitively through renames."""
    return find_identity_groups(read_sales(spark, data_dir))


def trade_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the branch-dealer sales graph, for territory planning."""
    return find_trading_networks(read_sales(spark, data_dir))


def dealer_master_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dealer code to a master record using name similarity, branch overlap and timing."""
    return resolve_dealers(
        read_sales(spark, data_dir), read_table(spark, data_dir, "stored_dealer")
    )
