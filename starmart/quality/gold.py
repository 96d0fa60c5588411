"""Integrity checks on the star schema and reconciliation against the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import row_count
from starmart.operators.members import get_latest_members
from starmart.operators.merge import union_all
from starmart.operators.star import DimensionFrames, compare_totals, join_dimensions
from starmart.schemas import MEASURES, Dimension

_INT_RANGE = f"BETWEEN {-(2**31)} AND {2**31 - 1}"


def audit_dimensions(dimensions: DimensionFrames, fact: DataFrame) -> DataFrame:
    """Count each dimension's null and duplicate business keys, unreferenced members and ids that exceed 32 bits."""
    referenced_ids = _aggregate_id_usage(fact, dimensions).selectExpr(
        "dimension", "id", "true AS is_used"
    )
    key_stats = (
        _union_dimension_members(dimensions)
        .join(referenced_ids, ["dimension", "id"], "left")
        .groupBy("dimension", "member_key")
        .agg(
            row_count(),
            F.expr("count_if(is_used IS NULL) AS unused_rows"),
            F.expr(f"count_if(id NOT {_INT_RANGE}) AS wide_ids"),
            F.expr("max(id) AS max_id"),
        )
    )
    values_sql = ", ".join(
        f"('{dimension.name}', 0L, 0L, 0L)" for dimension in dimensions
    )
    empty_dimension_defaults = fact.sparkSession.sql(
        f"VALUES {values_sql} AS (dimension, row_count, unused_rows, wide_ids)"
    )
    return (
        union_all([key_stats, empty_dimension_defaults])
        .groupBy("dimension")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(IF(member_key IS NULL, row_count, 0)) AS null_keys"),
            F.expr(
                "count_if(member_key IS NOT NULL AND row_count > 1) AS repeated_keys"
            ),
            F.expr("sum(unused_rows) AS unused_rows"),
            F.expr("sum(wide_ids) AS wide_ids"),
            F.expr("max(max_id) AS max_id"),
        )
    )


def find_orphan_ids(fact: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Return the fact table's null or unmatched foreign keys, with the affected row count and revenue."""
    orphans = _aggregate_id_usage(fact, dimensions).join(
        _union_dimension_members(dimensions), ["dimension", "id"], "left_anti"
    )
    return orphans.withColumnRenamed("id", "orphan_id")


def reconcile(
    sales: DataFrame, fact: DataFrame, dimensions: DimensionFrames
) -> DataFrame:
    """Compare source and fact totals by the business keys of the given dimensions, and add a match status."""
    business_keys = [dimension.key for dimension in dimensions]
    fact_measures = fact.select(*(dimension.id for dimension in dimensions), *MEASURES)
    total_columns = ["source_revenue", "source_units", "fact_revenue", "fact_units"]
    status = """CASE WHEN NOT in_fact THEN 'source_only'
                     WHEN NOT in_source THEN 'fact_only'
                     WHEN source_revenue = fact_revenue AND source_units = fact_units THEN 'equal'
                     ELSE 'different' END AS status"""
    comparison = compare_totals(
        business_keys, source=sales, fact=join_dimensions(fact_measures, dimensions)
    )
    return comparison.fillna(0, total_columns).selectExpr(
        *business_keys, *total_columns, status
    )


def preview_changes(
    silver: DataFrame, dimension_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Dry-run a dimension upsert, classifying each member as insert, update, unchanged or absent from silver."""
    key = dimension.key
    attribute = dimension.attribute
    existing_members = (
        dimension_df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            F.expr(f"min({dimension.id}) AS stored_id"),
            F.expr(f"min_by({attribute}, {dimension.id}) AS old_name"),
        )
    )
    action = f"""CASE WHEN stored_id IS NULL THEN 'insert'
                      WHEN last_date_id IS NULL THEN 'absent'
                      WHEN old_name <=> {attribute} THEN 'unchanged'
                      ELSE 'update' END AS action"""
    return existing_members.join(
        get_latest_members(silver, dimension), key, "full"
    ).selectExpr(
        f"'{dimension.name}' AS dimension",
        f"{key} AS member_key",
        "stored_id",
        "old_name",
        f"{attribute} AS new_name",
        action,
    )


def _union_dimension_members(dimensions: DimensionFrames) -> DataFrame:
    return union_all(
        members.selectExpr(
            f"'{dim.name}' AS dimension", f"{dim.id} AS id", f"{dim.key} AS member_key"
        )
        for dim, members in dimensions.items()
    )


def _aggregate_id_usage(fact: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Aggregate row count and revenue by dimension and surrogate key in a single scan of the fact table."""
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.id}" for dimension in dimensions
    )
    unpivoted_df = fact.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, id)", "revenue"
    )
    return unpivoted_df.groupBy("dimension", "id").agg(
        row_count("fact_rows"), F.expr("sum(revenue) AS revenue")
    )
