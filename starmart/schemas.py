"""Schemas for every layer, the source field mapping and the four dimension definitions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def build_schema(*bases: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the nullable ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def enforce_schema(df: DataFrame, schema: StructType, input_name: str) -> DataFrame:
    """Select the declared columns from ``df``, or raise ``SchemaError`` listing all missing or mistyped columns."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif actual_type.simpleString() != field.dataType.simpleString():
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{input_name}: {'; '.join(errors)}")
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


def get_undeclared_fields(df: DataFrame, *declared: str) -> list[StructField]:
    """Return the fields of ``df`` that are not in ``declared``, ignoring names that start with an underscore."""
    names = {name.lower() for name in declared}
    undeclared = (
        field
        for field in df.schema
        if field.name.lower() not in names and not field.name.startswith("_")
    )
    return [StructField(field.name, field.dataType) for field in undeclared]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {nulls} WHERE false")


@dataclass(frozen=True)
class MappedField:
    """Mapping from a source file header to its raw string column and its typed column."""

    header: str
    raw_column: str
    column: str
    data_type: DataType


# The twelve fields of a sales record, in the order of the source table.
SALES_MAPPING = (
    MappedField("Branch_ID", "branch_id", "branch_id", TEXT),
    MappedField("Dealer_ID", "dealer_id", "dealer_id", TEXT),
    MappedField("Model_ID", "model_id", "model_id", TEXT),
    MappedField("Revenue", "revenue", "revenue", BIGINT),
    MappedField("Units_Sold", "units_sold", "units_sold", BIGINT),
    MappedField("Date_ID", "date_id", "date_id", TEXT),
    MappedField("Day", "sale_day", "sale_day", INT),
    MappedField("Month", "sale_month", "sale_month", INT),
    MappedField("Year", "sale_year", "sale_year", INT),
    MappedField("BranchName", "branch_name", "branch_name", TEXT),
    MappedField("Product_Name", "product_name", "model_name", TEXT),
    MappedField("DealerName", "dealer_name", "dealer_name", TEXT),
)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension with a business key, an optional attribute and a surrogate key.

    A dimension with an attribute also stores ``last_date_id``, the date code of the sale that the attribute
    came from, so that a late-arriving row cannot overwrite a newer value. It is '' if the member's sales have no
    valid date code, and null for a member migrated from a legacy system and not seen since.
    """

    name: str
    key: str
    attribute: str | None = None

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        return f"dim_{self.name}_id"

    @property
    def member_columns(self) -> list[str]:
        """The business key and the attribute, if there is one."""
        return [self.key, self.attribute] if self.attribute else [self.key]

    @property
    def schema(self) -> StructType:
        """The schema exposed to consumers of the dimension."""
        return build_schema(
            **dict.fromkeys(self.member_columns, TEXT), **{self.id: BIGINT}
        )

    @property
    def stored_schema(self) -> StructType:
        return (
            build_schema(self.schema, last_date_id=TEXT)
            if self.attribute
            else self.schema
        )


DIM_DATE = Dimension("date", "date_id")
DIM_MODEL = Dimension("model", "model_id", "model_category")
DIM_BRANCH = Dimension("branch", "branch_id", "branch_name")
DIM_DEALER = Dimension("dealer", "dealer_id", "dealer_name")
DIMENSIONS = (DIM_DATE, DIM_MODEL, DIM_BRANCH, DIM_DEALER)

# A grain is one combination of date, model, branch and dealer, identified by business keys or surrogate keys.
GRAIN_KEYS = [dimension.key for dimension in DIMENSIONS]
GRAIN_IDS = [dimension.id for dimension in DIMENSIONS]
MEASURES = ["revenue", "units_sold"]

CSV_LINES = build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
RAW_RECORDS = build_schema(**{field.raw_column: TEXT for field in SALES_MAPPING})
SALES = build_schema(**{field.column: field.data_type for field in SALES_MAPPING})
DELIVERED_SALES = build_schema(SALES, delivery_no=INT)
INGESTED_SALES = build_schema(build_schema(file_name=TEXT), DELIVERED_SALES)
REJECTED_LINES = build_schema(file_name=TEXT, line_text=TEXT, reason=TEXT)
LOAD_WATERMARK = build_schema(last_load=TEXT)
SILVER = build_schema(SALES, model_category=TEXT, revenue_per_unit=DOUBLE)
FACT_MEASURES = build_schema(**dict.fromkeys(GRAIN_IDS + MEASURES, BIGINT))
FACT = build_schema(
    revenue=BIGINT,
    units_sold=BIGINT,
    revenue_per_unit=DOUBLE,
    **dict.fromkeys(GRAIN_IDS, BIGINT),
)
