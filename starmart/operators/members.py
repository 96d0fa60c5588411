"""Extract dimension members from sales, assign surrogate ids and upsert them into a dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import to_date_code, day_number
from starmart.operators.joins import lookup_join
from starmart.operators.merge import union_all
from starmart.operators.ordering import get_max_value, number_rows
from starmart.schemas import Dimension
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize


def get_min_id_per_key(existing: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the smallest surrogate id for each non-null business key."""
    keyed = existing.filter(f"{dimension.key} IS NOT NULL")
    return keyed.groupBy(dimension.key).agg(
        F.expr(f"min({dimension.id}) AS {dimension.id}")
    )


def get_latest_members(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per non-null business key in ``sales``, with the attribute from its latest sale.

    The latest sale has the greatest valid date code, with ties broken by the greatest attribute; nulls rank lowest
    in both. That code is returned as ``last_date_id``, or '' if the key has none.
    """
    key = dimension.key
    attribute = dimension.attribute
    keyed = sales.filter(f"{key} IS NOT NULL")
    if attribute is None:
        return keyed.select(key).distinct()
    # A numeric max needs no sort, so take it first and compare only each key's few attribute variants as strings.
    variants = keyed.groupBy(key, attribute).agg(F.max(day_number()).alias("day"))
    latest = variants.groupBy(key).agg(
        F.expr(f"max(struct(day, {attribute})) AS latest")
    )
    return latest.select(
        key,
        f"latest.{attribute}",
        F.coalesce(to_date_code("latest.day"), F.lit("")).alias("last_date_id"),
    )


def deduplicate_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate rows from ``get_latest_members`` by business key, keeping the one from the latest sale."""
    latest = F.expr(f"max({_recency_struct_sql(dimension)}) AS latest")
    return members.groupBy(dimension.key).agg(latest).select(dimension.key, "latest.*")


def assign_ids(
    members: DataFrame,
    existing: DataFrame,
    dimension: Dimension,
    max_reserved_id: int | None = None,
) -> DataFrame:
    """Assign each member its existing id, or a new one from ``generate_surrogate_ids`` with ``is_new`` set."""
    joined = materialize(
        members.join(get_min_id_per_key(existing, dimension), dimension.key, "left")
    )
    new_members = generate_surrogate_ids(
        joined.filter(F.isnull(dimension.id)).drop(dimension.id),
        existing,
        dimension,
        max_reserved_id,
    )
    matched = joined.filter(F.isnotnull(dimension.id))
    return union_all(
        [
            matched.selectExpr("*", "false AS is_new"),
            new_members.selectExpr("*", "true AS is_new"),
        ]
    )


def generate_surrogate_ids(
    new_members: DataFrame,
    existing: DataFrame,
    dimension: Dimension,
    max_reserved_id: int | None = None,
    scratch_dir: Folder | None = None,
) -> DataFrame:
    """Assign consecutive ids to ``new_members`` in key order, starting after the highest existing or reserved id.

    The ids are deterministic for a given input, regardless of partitioning or task retries.
    The result is read from ``scratch_dir``.
    """
    max_id = get_max_value(existing, dimension.id, default=0)
    if max_reserved_id is not None:
        max_id = max(max_id, max_reserved_id)
    numbered = number_rows(new_members, [dimension.key], dimension.id, scratch_dir)
    return numbered.withColumn(dimension.id, F.expr(f"{max_id}L + {dimension.id}"))


def get_changed_members(
    members: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return ``members`` that are new or more recent than an existing row, with ``is_new`` and ``is_renamed`` flags."""
    key = dimension.key
    attribute = dimension.attribute
    if attribute is None:
        return members.join(existing, key, "left_anti").selectExpr(
            key, "true AS is_new", "false AS is_renamed"
        )
    existing_by_key = existing.groupBy(key).agg(
        F.expr(f"min({_recency_struct_sql(dimension)}) AS oldest"),
        F.expr(f"min(struct({attribute})) = max(struct({attribute})) AS is_uniform"),
    )
    return (
        members.join(existing_by_key, key, "left")
        .filter(f"oldest IS NULL OR {_recency_struct_sql(dimension)} > oldest")
        .selectExpr(
            *members.columns,
            "oldest IS NULL AS is_new",
            f"oldest IS NOT NULL AND NOT (is_uniform AND {attribute} <=> oldest.{attribute}) AS is_renamed",
        )
    )


def apply_scd1_update(
    existing: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Apply an SCD Type 1 update to ``existing`` using rows from ``get_latest_members``.

    Every existing row keeps its id, even if its key is null or duplicated. Its attribute is overwritten unless the
    existing value comes from a later sale.
    """
    incoming = updates.selectExpr(
        dimension.key, f"{_recency_struct_sql(dimension)} AS incoming"
    )
    return (
        lookup_join(existing, incoming, [dimension.key])
        .selectExpr(
            dimension.key,
            dimension.id,
            f"greatest({_recency_struct_sql(dimension)}, incoming) AS latest",
        )
        .selectExpr(dimension.key, dimension.id, "latest.*")
    )


def find_duplicate_ids(existing: DataFrame, dimension: Dimension) -> DataFrame:
    """For each duplicated business key, map every ``removed_id`` to the key's smallest id, ``surviving_id``."""
    survivors = (
        existing.filter(f"{dimension.key} IS NOT NULL")
        .groupBy(dimension.key)
        .agg(
            F.expr(f"min({dimension.id}) AS surviving_id"),
            F.expr("count(*) > 1 AS repeated"),
        )
        .filter("repeated")
    )
    return (
        lookup_join(
            existing.select(dimension.key, dimension.id),
            survivors,
            [dimension.key],
            "inner",
        )
        .filter(f"{dimension.id} <> surviving_id")
        .selectExpr(
            f"{dimension.key} AS member_key",
            f"{dimension.id} AS removed_id",
            "surviving_id",
        )
    )


def _recency_struct_sql(dimension: Dimension) -> str:
    return f"struct(last_date_id, {dimension.attribute})"
