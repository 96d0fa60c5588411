"""Derived sales columns and the aggregates used by most reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MEASURES

# Returns, free units and empty orders have no meaningful unit price.
IS_PRICED = "revenue > 0 AND units_sold > 0"


def model_category() -> Column:
    """Return the ``model_id`` prefix before the first '-', or the whole id if there is no '-'."""
    return F.expr("substring_index(model_id, '-', 1) AS model_category")


def revenue_per_unit() -> Column:
    """Return ``revenue / units_sold`` unrounded, or null if either is null or ``units_sold`` is zero."""
    return F.expr("try_divide(revenue, units_sold) AS revenue_per_unit")


def measure_sums() -> list[Column]:
    """Sum revenue and units, keeping their column names. A group with no non-null values sums to null."""
    return [F.expr(f"sum({measure}) AS {measure}") for measure in MEASURES]


def row_count(alias: str = "row_count") -> Column:
    """Count the rows in a group."""
    return F.expr(f"count(*) AS {alias}")
