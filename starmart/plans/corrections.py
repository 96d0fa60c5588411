"""Gold table corrections between runs: reloading a date range and deduplicating dimension members."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import (
    parse_day_number,
    has_valid_date,
    validate_date_code,
)
from starmart.operators.joins import lookup_join
from starmart.operators.members import find_duplicate_ids
from starmart.operators.merge import get_missing_rows, union_all
from starmart.operators.star import remap_surrogate_keys
from starmart.plans.backfill import backfill_late_rows
from starmart.plans.fact import (
    UNDATED_PARTITION,
    get_date_groups,
    require_fact_version,
    plan_merge_layout,
    with_unit_price,
    aggregate_to_grain,
)
from starmart.plans.mart import DATE_GROUP, Mart
from starmart.plans.silver import list_streamed_loads
from starmart.schemas import DIM_DATE, FACT_MEASURES, SALES, Dimension
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize, materialize_with_metrics


def reload_date_range(
    mart: Mart, source: DataFrame, start_date: str, end_date: str
) -> None:
    """Reconcile the fact table with ``source`` for loaded date codes from ``start_date`` through ``end_date``.

    Late rows are backfilled first, and codes above the watermark are left to the next run, so no later job
    loads these rows a second time. Streamed sales, which were never in the source, are preserved.
    An empty source is assumed to be the wrong input and is rejected.
    """
    start_date, end_date = validate_date_code(start_date), validate_date_code(end_date)
    if source.isEmpty():
        raise ValueError(
            f"the source has no rows; reloading from it would empty {start_date} to {end_date}"
        )
    backfill_late_rows(mart, source)
    last_loaded = min(end_date, mart.mark.read().last_load)
    sales = source.select(*SALES.names)
    if list_streamed_loads(mart):
        layer_dfs = (
            layer.read().filter(F.col("date_id").between(start_date, end_date))
            for layer in (mart.silver, mart.bronze)
        )
        sales = sales.union(
            get_missing_rows(*(df.select(*SALES.names) for df in layer_dfs))
        )
    if start_date <= last_loaded:
        replace_date_range(mart, sales, start_date, last_loaded)


def replace_date_range(
    mart: Mart, sales: DataFrame, start_date: str, end_date: str
) -> None:
    """Overwrite the fact rows for date codes ``start_date`` through ``end_date`` with aggregated ``sales``.

    Unlike an upsert, this also deletes grain keys no longer in ``sales``. Dimensions are not updated, so a code
    missing from the date dimension yields rows with a null date id. The aggregates are therefore saved alongside
    the fact table so that the next reload of the same range can remove those rows.

    Only the fact table changes. For a mart that still receives incremental loads, use ``reload_date_range``.
    """
    reloads = require_fact_version(mart).notes.get("reloads", {})
    layout = plan_merge_layout(mart, sales)
    partitions = {
        UNDATED_PARTITION,
        *get_date_groups(
            layout, range(parse_day_number(start_date), parse_day_number(end_date) + 1)
        ),
    }
    in_range = has_valid_date() & F.col("date_id").between(start_date, end_date)
    reload_folder = mart.fact.folder / "_reloads"
    range_name = f"{start_date}-{end_date}"
    reload_id = uuid.uuid4().hex
    replacement_df = materialize(
        with_unit_price(aggregate_to_grain(mart, sales.filter(in_range), layout)),
        reload_folder / reload_id,
    )
    stale_dates = mart.dimensions[DIM_DATE].read().filter(in_range).select(DIM_DATE.id)

    def apply_reload(stored: DataFrame) -> DataFrame:
        is_undated = F.isnull(DIM_DATE.id)
        dated_df = lookup_join(
            stored.filter(~is_undated), stale_dates, [DIM_DATE.id], "left_anti"
        )
        undated_df = stored.filter(is_undated)
        if range_name in reloads:
            previous_df = mart.spark.read.schema(replacement_df.schema).parquet(
                (reload_folder / reloads[range_name]).path
            )
            undated_df = get_missing_rows(undated_df, previous_df.filter(is_undated))
        return union_all([dated_df, undated_df, replacement_df])

    mart.fact.update(
        apply_reload, partitions, reloads=reloads | {range_name: reload_id}, **layout
    )


def repair_duplicate_members(mart: Mart) -> DataFrame:
    """Deduplicate the dimensions, keeping the smallest id per business key, and remap the fact table to those ids.

    The mapping from removed to surviving ids is saved under ``repairs`` for consumers that hold old ids. The fact
    table is committed before any member is deleted, to preserve referential integrity. Returns the repaired fact
    rows, with ``repointed`` true for those that changed.
    """
    dimensions = mart.read_dimensions()
    old_version = require_fact_version(mart)
    id_map_folder = (mart.root / "repairs").unique("id-map")

    def write_id_map(dimension: Dimension) -> tuple[DataFrame, int | None]:
        id_map = find_duplicate_ids(dimensions[dimension], dimension)
        stored, metrics = materialize_with_metrics(
            id_map, id_map_folder / f"dimension={dimension.name}", top="max(removed_id)"
        )
        return stored, metrics["top"]

    results = dict(
        zip(
            dimensions,
            run_concurrently(
                mart.spark, *(partial(write_id_map, dim) for dim in dimensions)
            ),
        )
    )
    id_maps = {
        dimension: id_map
        for dimension, (id_map, max_removed_id) in results.items()
        if max_removed_id is not None
    }
    if id_maps:
        # Ids for the same date code share a partition, so remapping never moves a row between partitions.
        affected_partitions = (
            remap_surrogate_keys(mart.fact.read(), id_maps)
            .filter("repointed")
            .agg(F.collect_set(DATE_GROUP))
            .first()[0]
        )
        mart.fact.update(
            lambda stored: remap_surrogate_keys(stored, id_maps),
            only=affected_partitions,
        )

    def remove_members(dimension: Dimension) -> None:
        table, (id_map, max_removed_id) = mart.dimensions[dimension], results[dimension]
        removed_ids = id_map.selectExpr(f"removed_id AS {dimension.id}")
        max_reserved_id = max(
            max_removed_id, table.note("reserved_up_to") or max_removed_id
        )
        table.update(
            lambda stored: stored.join(removed_ids, dimension.id, "left_anti"),
            reserved_up_to=max_reserved_id,
        )

    run_concurrently(
        mart.spark, *(partial(remove_members, dimension) for dimension in id_maps)
    )
    return remap_surrogate_keys(
        mart.fact.read_version(old_version).select(*FACT_MEASURES.names), id_maps
    )
