"""Deterministic matching: names one edit apart, codes that share a name, and trading networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import row_count
from starmart.functions.text import normalise_name
from starmart.operators.components import find_connected_components, with_component
from starmart.operators.joins import lookup_join
from starmart.operators.typos import find_one_edit_pairs
from starmart.sources.scratch import materialize


def find_similar_names(sales: DataFrame, column: str) -> DataFrame:
    """Return pairs of normalised names in ``column`` that are one edit apart, with their row counts."""
    # Aggregate by raw spelling first and filter blanks last so that each spelling is normalised only once.
    names = (
        sales.groupBy(column)
        .agg(row_count())
        .groupBy(normalise_name(column).alias("name"))
        .agg(
            F.expr("sum(row_count) AS rows"),
            F.expr(rf"any({column} RLIKE r'\S') AS has_text"),
        )
        .filter("has_text")
        .drop("has_text")
    )
    return find_one_edit_pairs(names, "name").select(
        "name_a", "name_b", "rows_a", "rows_b"
    )


def find_identity_groups(sales: DataFrame) -> DataFrame:
    """Group dealer codes transitively by shared name, returning each with its group's smallest code and size."""
    edges = materialize(
        sales.filter("dealer_id IS NOT NULL")
        .select("dealer_id", "dealer_name")
        .distinct()
    )
    components = find_connected_components(
        edges.filter("trim(dealer_name) <> ''"), "dealer_id", "dealer_name"
    )
    groups = components.groupBy("component").agg(
        F.expr("min(dealer_id) AS group_id"), row_count("group_size")
    )
    dealer_groups = lookup_join(components, groups, ["component"])
    return (
        edges.select("dealer_id")
        .distinct()
        .join(dealer_groups, "dealer_id", "left")
        .selectExpr(
            "dealer_id",
            "coalesce(group_id, dealer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def find_trading_networks(sales: DataFrame) -> DataFrame:
    """Assign branches and dealers to connected components of the sales graph, keyed by smallest branch ID."""
    edges = materialize(
        sales.filter("branch_id <> '' AND dealer_id <> ''")
        .select("branch_id", "dealer_id")
        .distinct()
    )
    components = find_connected_components(edges, "dealer_id", "branch_id")
    # All dealers of a branch share a component, so any one of them identifies the branch's network.
    endpoints = edges.selectExpr(
        "stack(2, 'branch', branch_id, 'dealer', dealer_id) AS (member_type, member_key)",
        "dealer_id",
    )
    vertices = endpoints.groupBy("member_type", "member_key").agg(
        F.expr("min(dealer_id) AS dealer_id")
    )
    members = materialize(
        with_component(vertices, components, "dealer_id").drop("dealer_id")
    )
    networks = members.groupBy("component").agg(
        F.expr("min(member_key) FILTER (WHERE member_type = 'branch') AS network_id"),
        F.expr("count_if(member_type = 'branch') AS branches"),
        F.expr("count_if(member_type = 'dealer') AS dealers"),
    )
    return lookup_join(members, networks, ["component"]).drop("component")
