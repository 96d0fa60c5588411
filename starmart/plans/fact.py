"""Rebuild, merge into and partition the fact table of the gold layer.

Each partition holds a range of consecutive date codes. Codes later than all known ones start new ranges, so a
regular load rewrites no existing rows, and a correction rewrites only the few affected partitions. Larger loads
get shorter ranges. Rows whose date id has no valid code share one partition.

The following metadata is stored in the fact table's ``notes``:

- ``run_starts`` and ``last_day``: the first day of each range, and the last day that the ranges were planned for.
- ``built_on``: the version in which each dimension was created, used to detect dropped dimensions.
- ``adopted``: true while the table holds rows migrated from a legacy system, which are not in silver.
- ``merged_through``: the number of the last silver load merged into the table.
- ``reloads``: the location of the saved aggregates for each reloaded date range.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import day_number
from starmart.functions.sales import measure_sums, revenue_per_unit
from starmart.operators.joins import lookup_join
from starmart.operators.merge import merge_additive
from starmart.operators.sizes import estimate_size_bytes
from starmart.operators.star import lookup_surrogate_keys
from starmart.plans.mart import DATE_GROUP, Mart
from starmart.schemas import DIM_DATE, GRAIN_IDS, MEASURES
from starmart.sources.tables import Version

Layout = dict[str, Any]

UNDATED_PARTITION = -1

_EMPTY_LAYOUT = {"run_starts": [], "last_day": -1}
_BYTES_PER_PARTITION = 2**30
_MAX_DAYS_PER_PARTITION = 256

# The date id determines the partition, so adding the partition column does not change the grain.
_STORED_GRAIN_COLUMNS = [*GRAIN_IDS, DATE_GROUP]


def rebuild_fact(mart: Mart, silver: DataFrame, **notes: Any) -> None:
    """Overwrite the fact table with one row per silver row, without deduplicating or aggregating."""
    layout = _build_initial_layout(mart, silver)
    mart.fact.replace(
        with_unit_price(_build_fact_rows(mart, silver, layout)), **layout, **notes
    )


def upsert_fact(mart: Mart, silver: DataFrame, **notes: Any) -> None:
    """Aggregate ``silver`` to the fact grain and upsert it, replacing all stored rows with matching keys."""
    layout = plan_merge_layout(mart, silver)
    mart.fact.upsert(
        with_unit_price(aggregate_to_grain(mart, silver, layout)),
        GRAIN_IDS,
        **layout,
        **notes,
    )


def add_to_fact(mart: Mart, silver: DataFrame, **notes: Any) -> None:
    """Add ``silver`` to the fact totals. Not idempotent: the caller must use ``notes`` to prevent double counting."""
    layout = plan_merge_layout(mart, silver)
    mart.fact.merge(
        with_unit_price(aggregate_to_grain(mart, silver, layout)),
        lambda stored, changes: with_unit_price(
            merge_additive(stored, changes, _STORED_GRAIN_COLUMNS, MEASURES)
        ),
        **layout,
        **notes,
    )


def store_fact(mart: Mart, fact: DataFrame, dates: DataFrame, **notes: Any) -> None:
    """Overwrite the fact table with rows that already have surrogate keys. ``dates`` is their date dimension."""
    layout = _extend_date_ranges(mart, _EMPTY_LAYOUT, fact, dates)
    dated_df = lookup_join(fact, dates.select(DIM_DATE.id, DIM_DATE.key), [DIM_DATE.id])
    mart.fact.replace(
        with_unit_price(
            dated_df.select(*GRAIN_IDS, *MEASURES, _date_group_column(layout))
        ),
        **layout,
        **notes,
    )


def repartition_fact(mart: Mart) -> None:
    """Repartition the fact table to suit its current size, without changing its data."""
    store_fact(
        mart,
        mart.fact.read_version(require_fact_version(mart)),
        mart.dimensions[DIM_DATE].read(),
    )


def require_fact_version(mart: Mart) -> Version:
    """Return the current fact version. Raise if the table is missing or a dropped dimension invalidated its ids."""
    version = mart.fact.current()
    if version is None:
        raise RuntimeError(f"{mart.fact.name} does not exist yet; run a load first")
    creation_versions = _get_dimension_creation_versions(mart)
    if (
        version.notes.get("built_on", dict.fromkeys(creation_versions, 1))
        != creation_versions
    ):
        raise RuntimeError(
            f"a dimension was dropped since {mart.fact.name} was built; rebuild the fact"
        )
    return version


def plan_merge_layout(mart: Mart, sales: DataFrame) -> Layout:
    """Return the partition layout after merging ``sales``. It must be committed together with the merged rows."""
    if not mart.fact.exists():
        return _build_initial_layout(mart, sales)
    return _extend_date_ranges(
        mart, require_fact_version(mart).notes, sales, mart.dimensions[DIM_DATE].read()
    )


def get_date_groups(layout: Layout, days: Iterable[int]) -> set[int]:
    """Return the partitions that contain the given days."""
    starts = layout["run_starts"]
    return {starts[max(bisect_right(starts, day) - 1, 0)] for day in days if starts}


def aggregate_to_grain(mart: Mart, sales: DataFrame, layout: Layout) -> DataFrame:
    """Sum the measures of ``sales`` by the four surrogate keys and the partition column. Null keys group together."""
    return (
        _build_fact_rows(mart, sales, layout)
        .groupBy(*_STORED_GRAIN_COLUMNS)
        .agg(*measure_sums())
    )


def with_unit_price(df: DataFrame) -> DataFrame:
    """Add the unit price, which the fact table stores alongside its measures."""
    return df.select("*", revenue_per_unit())


def _date_group_column(layout: Layout) -> Column:
    """Build the partition column: the first day of the row's date range. Requires ``dim_date_id`` and ``date_id``."""
    starts = layout["run_starts"] or [0]
    range_exprs = (
        f"array_repeat({start}, {end - start})"
        for start, end in zip(starts, [*starts[1:], starts[-1] + 1])
    )
    day_offset = (
        F.least(F.greatest(day_number(), F.lit(starts[0])), F.lit(starts[-1]))
        - starts[0]
    )
    is_dated = F.isnotnull(DIM_DATE.id) & F.isnotnull(day_number())
    return (
        F.when(is_dated, F.get(F.expr(f"concat({', '.join(range_exprs)})"), day_offset))
        .otherwise(UNDATED_PARTITION)
        .alias(DATE_GROUP)
    )


def _build_fact_rows(mart: Mart, sales: DataFrame, layout: Layout) -> DataFrame:
    return lookup_surrogate_keys(sales, mart.read_dimensions()).select(
        *GRAIN_IDS, *MEASURES, _date_group_column(layout)
    )


def _extend_date_ranges(
    mart: Mart, layout: Layout, df: DataFrame, dates: DataFrame
) -> Layout:
    """Extend ``layout`` with the later days in ``dates`` (at most 100,000), split into ranges sized for ``df``."""
    new_days_df = dates.select(day_number().alias("day")).filter(
        F.col("day") > layout["last_day"]
    )
    days = sorted(new_days_df.agg(F.collect_set("day")).first()[0])
    target_days = len(days) * _BYTES_PER_PARTITION // max(estimate_size_bytes(df), 1)
    range_days = mart.days_per_partition or min(
        max(target_days, 1), _MAX_DAYS_PER_PARTITION
    )
    return {
        "run_starts": layout["run_starts"] + days[::range_days],
        "last_day": max(days, default=layout["last_day"]),
    }


def _get_dimension_creation_versions(mart: Mart) -> dict[str, int]:
    """Return the version in which each dimension was created. It changes only if the dimension is dropped."""
    versions = {
        dimension.name: table.current() for dimension, table in mart.dimensions.items()
    }
    return {
        name: version.created_in if version else 0 for name, version in versions.items()
    }


def _build_initial_layout(mart: Mart, silver: DataFrame) -> Layout:
    """Return the initial metadata for a fact table built from ``silver`` alone."""
    date_ranges = _extend_date_ranges(
        mart, _EMPTY_LAYOUT, silver, mart.dimensions[DIM_DATE].read()
    )
    return date_ranges | {
        "built_on": _get_dimension_creation_versions(mart),
        "adopted": False,
        "reloads": {},
    }
