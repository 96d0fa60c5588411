"""Star-schema joins that map between business and surrogate keys without dropping or duplicating rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join, estimate_salt_counts
from starmart.operators.members import get_min_id_per_key
from starmart.operators.merge import union_all
from starmart.schemas import GRAIN_IDS, GRAIN_KEYS, MEASURES, Dimension

DimensionFrames = Mapping[Dimension, DataFrame]


def lookup_surrogate_keys(sales: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Return each sale's business keys, measures and surrogate keys. Null or unknown business keys map to null."""
    lookups = [
        (get_min_id_per_key(members, dimension), [dimension.key])
        for dimension, members in dimensions.items()
    ]
    return _join_all(sales.selectExpr(*GRAIN_KEYS, *MEASURES), lookups)


def join_dimensions(
    fact: DataFrame, dimensions: DimensionFrames, ids_from: DataFrame | None = None
) -> DataFrame:
    """Replace each given dimension's id with its business key and attribute. Null or unknown ids yield nulls.

    ``ids_from`` is an optional DataFrame with the same ids as ``fact`` that is cheaper to scan for skewed keys.
    """
    lookups = [
        (members.select(dim.id, *dim.member_columns), [dim.id])
        for dim, members in dimensions.items()
    ]
    return _join_all(fact, lookups, ids_from).drop(
        *(dimension.id for dimension in dimensions)
    )


def find_changed_grains(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the grain keys that are new or have different totals in ``new_df``, with their upsert ``action``."""
    total_cols = ["old_revenue", "old_units", "new_revenue", "new_units"]
    return (
        compare_totals(GRAIN_IDS, old=old_df, new=new_df)
        .filter(
            "in_new AND NOT (in_old AND old_revenue <=> new_revenue AND old_units <=> new_units)"
        )
        .selectExpr(*GRAIN_IDS, "IF(in_old, 'update', 'insert') AS action", *total_cols)
    )


def compare_totals(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Return the flag ``in_<side>`` and the totals ``<side>_revenue`` and ``<side>_units`` per key of any side.

    A single aggregation over the union replaces one aggregation per side and a null-safe full outer join.
    """
    combined_df = union_all(
        df.selectExpr(
            *keys,
            f"true AS in_{side}",
            f"revenue AS {side}_revenue",
            f"units_sold AS {side}_units",
        )
        for side, df in sides.items()
    )
    presence_exprs = [f"count(in_{side}) > 0 AS in_{side}" for side in sides]
    sum_exprs = [
        f"sum({side}_{name}) AS {side}_{name}"
        for side in sides
        for name in ("revenue", "units")
    ]
    return combined_df.groupBy(*keys).agg(*map(F.expr, presence_exprs + sum_exprs))


def remap_surrogate_keys(fact: DataFrame, id_maps: DimensionFrames) -> DataFrame:
    """Replace each ``removed_id`` with its ``surviving_id``, flagging changed rows in ``repointed``."""
    lookups = [
        (
            id_map.selectExpr(
                f"removed_id AS {dim.id}", f"surviving_id AS new_{dim.id}"
            ),
            [dim.id],
        )
        for dim, id_map in id_maps.items()
    ]
    is_remapped = " OR ".join(f"new_{dim.id} IS NOT NULL" for dim in id_maps) or "false"
    remapped_df = _join_all(fact, lookups).withColumns(
        {dim.id: F.coalesce(f"new_{dim.id}", dim.id) for dim in id_maps}
    )
    return remapped_df.selectExpr(*fact.columns, f"{is_remapped} AS repointed")


def _join_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join each lookup table on its keys, detecting skewed keys for all joins in a single pass."""
    for (table, keys), salt_counts in zip(
        lookups, estimate_salt_counts(df if keys_from is None else keys_from, lookups)
    ):
        df = lookup_join(df, table, keys, spread=salt_counts)
    return df
