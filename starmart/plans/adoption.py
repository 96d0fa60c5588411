"""Migrate a legacy system's gold tables and watermark so that incremental loads resume where it stopped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starmart.operators.merge import union_all
from starmart.operators.ordering import get_max_value
from starmart.operators.star import DimensionFrames
from starmart.plans.fact import store_fact
from starmart.plans.mart import Mart
from starmart.schemas import (
    DIM_DATE,
    FACT_MEASURES,
    Dimension,
    enforce_schema,
    empty_frame,
)
from starmart.session import run_concurrently
from starmart.sources.mark import Watermark


def bootstrap_mart(
    mart: Mart,
    dimensions: DimensionFrames,
    fact: DataFrame | None = None,
    mark: str = "",
) -> Mart:
    """Initialize the mart from the given dimensions, fact table and watermark, importing their rows as is.

    Surrogate keys used by the fact table are never assigned to new members, even if missing from their dimension.
    """
    if mart.set_up().fact.exists() or mart.bronze.load_ids():
        raise RuntimeError(
            f"the mart at {mart.root.path} already holds sales; adopt into a new one"
        )

    def import_dimension(dimension: Dimension) -> None:
        members = enforce_schema(
            dimensions[dimension], dimension.schema, dimension.table
        )
        aligned_df = union_all(
            [empty_frame(mart.spark, dimension.stored_schema), members]
        )
        max_reserved_id = None if fact is None else get_max_value(fact, dimension.id)
        mart.dimensions[dimension].replace(aligned_df, reserved_up_to=max_reserved_id)

    jobs = [partial(import_dimension, dimension) for dimension in dimensions]
    if fact is not None:
        jobs.append(
            partial(
                store_fact,
                mart,
                enforce_schema(fact, FACT_MEASURES, "fact"),
                dimensions[DIM_DATE],
                adopted=True,
            )
        )
    if mark:
        jobs.append(partial(mart.mark.store, Watermark(mark)))
    run_concurrently(mart.spark, *jobs)
    return mart
