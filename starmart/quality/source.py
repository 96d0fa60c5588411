"""Source data quality checks: column profiling, validation, duplicate rows and grains, and price outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import has_valid_date, sale_date
from starmart.functions.sales import (
    IS_PRICED,
    measure_sums,
    revenue_per_unit,
    row_count,
)
from starmart.functions.text import normalise_key
from starmart.operators.grouping import aggregate_high_cardinality
from starmart.operators.joins import lookup_join
from starmart.operators.mapping import to_silver
from starmart.operators.merge import union_all
from starmart.operators.ordering import lower_median
from starmart.runlog import report_metrics
from starmart.schemas import (
    DELIVERED_SALES,
    DIMENSIONS,
    GRAIN_KEYS,
    MEASURES,
    SALES,
    Dimension,
    enforce_schema,
)
from starmart.session import run_concurrently
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize, materialize_with_metrics


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string and integer columns: null, empty and distinct counts, min, max and maximum length.

    All statistics are derived from value counts computed in a single scan.
    """
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        (
            f"{index}, {name}, NULL"
            if dtypes[name] == "string"
            else f"{index}, NULL, bigint({name})"
        )
        for index, name in enumerate(columns)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (position, text, number)"
        )
        .groupBy("position", "text", "number")
        .agg(row_count("copies"))
    )
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position",
        "string(NULL) AS text",
        "bigint(NULL) AS number",
        "0L AS copies",
    )
    name_literals = ", ".join(f"'{name}'" for name in columns)
    agg_exprs = (
        f"array({name_literals})[position] AS column_name",
        "sum(IF(text IS NULL AND number IS NULL, copies, 0)) AS null_count",
        "sum(IF(text = '', copies, 0)) AS empty_count",
        "count(text) + count(number) AS distinct_count",
        "coalesce(min(text), string(min(number))) AS min_value",
        "coalesce(max(text), string(max(number))) AS max_value",
        "greatest(max(length(text)), length(string(min(number))), length(string(max(number)))) AS max_length",
    )
    return (
        union_all([value_counts, placeholders])
        .groupBy("position")
        .agg(*map(F.expr, agg_exprs))
        .drop("position")
    )


def rule_violations() -> Column:
    """Return the comma-separated names of the validation rules a row fails, or '' for a valid row."""
    keys = ("branch_id", "dealer_id", "model_id")
    rules = {
        "missing_key": F.expr(" OR ".join(f"coalesce({key}, '') = ''" for key in keys)),
        "bad_date_id": ~has_valid_date(),
        "bad_calendar_date": sale_date().isNull(),
        "missing_measure": F.expr("revenue IS NULL OR units_sold IS NULL"),
        "zero_units": F.expr("units_sold = 0"),
    }
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def split_valid(source: DataFrame, clean: Folder, quarantine: Folder) -> DataFrame:
    """Write valid rows to ``clean`` and invalid rows with ``reasons`` to ``quarantine``; return the invalid rows."""
    checked = enforce_schema(source, DELIVERED_SALES, "source table").withColumn(
        "reasons", rule_violations()
    )
    (invalid_df, quarantine_metrics), (_, clean_metrics), input_count = (
        run_concurrently(
            source.sparkSession,
            lambda: materialize_with_metrics(
                checked.filter("reasons <> ''"), quarantine, faulty_rows="count(*)"
            ),
            lambda: materialize_with_metrics(
                checked.filter("reasons = ''").drop("reasons"),
                clean,
                clean_rows="count(*)",
            ),
            source.count,
        )
    )
    metrics = {"input_rows": input_count} | clean_metrics | quarantine_metrics
    if metrics["clean_rows"] + metrics["faulty_rows"] != input_count:
        raise RuntimeError(f"the source changed while it was being split: {metrics}")
    report_metrics(quarantine, "validation", metrics)
    return invalid_df


def deduplicate_sales(source: DataFrame) -> DataFrame:
    """Deduplicate sales, adding each sale's occurrence count and its first and last delivery numbers."""
    return aggregate_high_cardinality(
        source,
        SALES.names,
        row_count("copies"),
        F.expr("min(delivery_no) AS first_delivery"),
        F.expr("max(delivery_no) AS last_delivery"),
    )


def find_duplicate_grains(sales: DataFrame) -> DataFrame:
    """Find grains with multiple rows, which must be summed before a merge, and count their measure variants."""
    variants = sales.groupBy(*GRAIN_KEYS, *MEASURES).agg(row_count("copies"))
    weighted = variants.selectExpr(
        *GRAIN_KEYS, "copies", *(f"{name} * copies AS {name}" for name in MEASURES)
    )
    return (
        weighted.groupBy(*GRAIN_KEYS)
        .agg(
            F.expr("sum(copies) AS row_count"),
            row_count("measure_variants"),
            *measure_sums(),
        )
        .filter("row_count > 1")
    )


def get_key_attribute_pairs(sales: DataFrame) -> DataFrame:
    """Return the distinct key-attribute pairs per dimension. ``variants`` > 1 indicates conflicting attributes."""
    silver = to_silver(sales)
    pairs = materialize(
        union_all(
            silver.groupBy(*dimension.member_columns)
            .agg(row_count())
            .selectExpr(
                f"'{dimension.name}' AS dimension",
                f"{dimension.key} AS member_key",
                f"{dimension.attribute or 'string(NULL)'} AS attribute",
                "row_count",
            )
            for dimension in DIMENSIONS
        )
    )
    variant_counts = pairs.groupBy("dimension", "member_key").agg(row_count("variants"))
    return lookup_join(
        pairs, variant_counts, ["dimension", "member_key"], null_safe=True
    )


def find_key_variants(sales: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Find business keys that differ from a more frequent key only in case or surrounding whitespace.

    Dimensions match keys exactly, so a variant's rows and revenue are not attributed to its ``usual_key``.
    """
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.key}" for dimension in dimensions
    )
    key_totals = materialize(
        sales.selectExpr(
            f"stack({len(dimensions)}, {stack_args}) AS (dimension, member_key)",
            "revenue",
        )
        .filter("member_key IS NOT NULL")
        .groupBy("dimension", "member_key")
        .agg(
            normalise_key("member_key").alias("member"),
            row_count(),
            F.expr("sum(revenue) AS revenue"),
        )
    )
    canonical_keys = key_totals.groupBy("dimension", "member").agg(
        F.expr("min_by(member_key, struct(-row_count, member_key)) AS usual_key")
    )
    return (
        lookup_join(key_totals, canonical_keys, ["dimension", "member"], "inner")
        .filter("member_key <> usual_key")
        .select("dimension", "member_key", "usual_key", "row_count", "revenue")
    )


def find_price_outliers(sales: DataFrame, factor: float = 4) -> DataFrame:
    """Find sales whose unit price is more than ``factor`` times above or below the median for that model and year."""
    group_keys = ["model_id", "sale_year"]
    priced = sales.filter(
        f"{IS_PRICED} AND model_id IS NOT NULL AND sale_year IS NOT NULL"
    ).select(*GRAIN_KEYS, "sale_year", *MEASURES, revenue_per_unit())
    medians = materialize(
        lower_median(priced, group_keys, "revenue_per_unit", "median_price")
    )
    return (
        lookup_join(priced, medians, group_keys, "inner")
        .filter(
            f"revenue_per_unit > median_price * {factor} OR revenue_per_unit < median_price / {factor}"
        )
        .select(*priced.columns, "median_price")
    )
