"""Convert raw string records to typed sales rows, and sales rows to the silver schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.functions.sales import model_category, revenue_per_unit
from starmart.functions.text import to_integer
from starmart.schemas import (
    SALES,
    SALES_MAPPING,
    TEXT,
    MappedField,
    enforce_schema,
    build_schema,
)


def apply_mapping(
    records: DataFrame,
    mapping: Sequence[MappedField] = SALES_MAPPING,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename the mapped string columns and cast the numeric ones. Columns in ``keep`` pass through unchanged.

    Invalid values never fail the job: they become null and are counted in the row's ``rejected_values``.
    Raises ``SchemaError`` if a mapped column is missing.
    """
    enforce_schema(
        records,
        build_schema(**{field.raw_column: TEXT for field in mapping}),
        "records to map",
    )
    numeric_cols = {
        field: f"_typed_{field.column}" for field in mapping if field.data_type != TEXT
    }
    typed = records.withColumns(
        {
            name: to_integer(field.raw_column, field.data_type)
            for field, name in numeric_cols.items()
        }
    )
    cast_failures = [
        f"int({field.raw_column} IS NOT NULL AND {name} IS NULL)"
        for field, name in numeric_cols.items()
    ]
    return typed.selectExpr(
        *keep,
        *(
            f"{numeric_cols.get(field, field.raw_column)} AS {field.column}"
            for field in mapping
        ),
        f"{' + '.join(cast_failures) or 0} AS rejected_values",
    )


def to_silver(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add the model category and the unit price, without filtering, trimming or normalizing case."""
    return sales.selectExpr(*keep, *SALES.names).select(
        "*", model_category(), revenue_per_unit()
    )
