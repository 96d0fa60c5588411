"""Backfill late-arriving rows, which regular runs skip because the watermark has passed their date code."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import has_date_within
from starmart.functions.sales import row_count
from starmart.operators.joins import lookup_join
from starmart.operators.merge import get_missing_rows, union_all
from starmart.operators.star import lookup_surrogate_keys, join_dimensions
from starmart.plans.bronze import advance_mark, delivered_sales, first_run
from starmart.plans.fact import require_fact_version
from starmart.plans.load import finish_loads
from starmart.plans.mart import Mart
from starmart.schemas import GRAIN_IDS, GRAIN_KEYS, SALES
from starmart.sources.scratch import (
    temporary_folder,
    materialize,
    materialize_with_metrics,
)
from starmart.sources.tables import Version


def backfill_late_rows(mart: Mart, source: DataFrame) -> DataFrame:
    """Load source rows at or below the watermark that are missing from bronze. The watermark is unchanged.

    The rows form a new bronze and silver load and are added to the fact totals. Returns one row per corrected
    grain key, with its late row count and its totals before and after. The backfill is idempotent.

    In a migrated mart, the legacy system is assumed to have loaded all deliveries seen by this mart's first run.
    """
    finish_loads(mart)
    old_version = require_fact_version(mart)
    load_ids = _copy_late_rows(mart, delivered_sales(source))
    finish_loads(mart)
    return _get_corrected_grains(
        mart, mart.bronze.read(load_ids), old_version, require_fact_version(mart)
    )


def _copy_late_rows(mart: Mart, source: DataFrame) -> list[str]:
    """Copy missing source rows into bronze for date codes already loaded. Returns the new load id, if any.

    Usually a date code is missing entire deliveries, and only those are read. A row-level comparison is needed
    only if a run loaded part of a delivery.
    """
    initial_run = first_run(mart)
    if initial_run is None:
        return []
    is_loaded_date = has_date_within("", advance_mark(mart, mart.mark.read()).last_load)
    source, bronze = source.filter(is_loaded_date), mart.bronze.read().filter(
        is_loaded_date
    ).select(*SALES.names)
    if legacy_watermark := initial_run.before.last_load:
        source = source.filter(
            (F.col("date_id") > legacy_watermark)
            | (F.col("delivery_no") > initial_run.reached.last_delivery)
        )
    with temporary_folder(mart.spark, "short-codes") as scratch:
        incomplete_dates, metrics = materialize_with_metrics(
            _find_incomplete_date_codes(source, bronze),
            scratch,
            first_whole="min(IF(is_whole, first_late, NULL))",
            first_partial="min(IF(is_whole, NULL, date_id))",
        )
        late_dfs = []
        if metrics["first_whole"] is not None:
            recent = source.filter(F.col("delivery_no") >= metrics["first_whole"])
            first_late_df = incomplete_dates.filter("is_whole").selectExpr(
                "date_id", "first_late AS _first_late"
            )
            missing_deliveries = lookup_join(
                recent, first_late_df, ["date_id"], "inner"
            ).filter("delivery_no >= _first_late")
            late_dfs.append(missing_deliveries.drop("delivery_no", "_first_late"))
        if metrics["first_partial"] is not None:
            partial_dates, recent = (
                incomplete_dates.filter("NOT is_whole"),
                F.col("date_id") >= metrics["first_partial"],
            )
            sides = (df.filter(recent).drop("delivery_no") for df in (source, bronze))
            late_dfs.append(
                get_missing_rows(
                    *(
                        lookup_join(df, partial_dates, ["date_id"], "semi")
                        for df in sides
                    )
                )
            )
        if not late_dfs:
            return []
        load_id = f"late-{uuid.uuid4().hex}"
        mart.bronze.add(load_id, union_all(late_dfs))
    return [load_id]


def _find_incomplete_date_codes(source: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the date codes with rows missing from bronze, each with its ``first_late`` delivery.

    ``is_whole`` is true if that entire delivery is missing. The source is append-only, so bronze holds the
    earliest rows of each date code and comparing row counts is sufficient.
    """
    weighted_df = union_all(
        [
            source.selectExpr("date_id", "delivery_no", "1L AS sales"),
            bronze.selectExpr("date_id", "-1L AS sales"),
        ]
    )
    bronze_first_window = Window.partitionBy("date_id").orderBy(
        F.asc_nulls_first("delivery_no")
    )
    return (
        weighted_df.groupBy("date_id", "delivery_no")
        .agg(F.expr("sum(sales) AS sales"))
        .withColumn("missing", F.sum("sales").over(bronze_first_window))
        .filter("missing > 0")
        .groupBy("date_id")
        .agg(
            F.expr("min(delivery_no) AS first_late"),
            F.expr("min_by(missing = sales, delivery_no) AS is_whole"),
        )
    )


def _get_corrected_grains(
    mart: Mart, late_df: DataFrame, old_version: Version, new_version: Version
) -> DataFrame:
    """Return the grain keys of the late rows, with their totals in both versions of the fact table."""
    dimensions = mart.read_dimensions()
    late_counts_df = materialize(
        lookup_surrogate_keys(late_df, dimensions)
        .groupBy(*GRAIN_IDS)
        .agg(row_count("late_rows"))
    )
    rewritten_partitions = [
        partition
        for partition, version in new_version.partitions.items()
        if version > old_version.number
    ]
    before_aliases = {"revenue": "revenue_before", "units_sold": "units_before"}
    combined_df = union_all(
        [
            mart.fact.read_version(
                old_version, rewritten_partitions
            ).withColumnsRenamed(before_aliases),
            mart.fact.read_version(new_version, rewritten_partitions),
        ]
    )
    sum_cols = [*before_aliases.values(), *before_aliases]
    corrected_df = (
        lookup_join(combined_df, late_counts_df, GRAIN_IDS, "inner", null_safe=True)
        .groupBy(*GRAIN_IDS, "late_rows")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    return join_dimensions(corrected_df, dimensions, ids_from=late_counts_df).select(
        *GRAIN_KEYS, "late_rows", *sum_cols
    )
