"""Merge incoming rows into existing ones. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join, estimate_salt_counts
from starmart.operators.sampling import repeat_rows
from starmart.schemas import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_unmatched_rows(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows with no matching key in ``changes``."""
    return lookup_join(stored, changes.select(*keys), keys, "left_anti", null_safe=True)


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert ``changes``, replacing all stored rows with matching keys. Unmatched stored rows are unchanged."""
    return get_unmatched_rows(stored, changes, keys).unionByName(changes)


def merge_additive(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``changes`` and the matching stored rows into one row per key. Unmatched stored rows are unchanged.

    Matched and unmatched rows share a single shuffle of ``stored``, or need none if ``changes`` is small.
    """
    stored, changes = stored.select(*keys, *sum_cols), changes.select(*keys, *sum_cols)
    changed_keys = changes.select(*keys)
    (salt_counts,) = estimate_salt_counts(stored, [(changed_keys, keys)])
    unmatched_df, matched_df = (
        lookup_join(stored, changed_keys, keys, how, null_safe=True, spread=salt_counts)
        for how in ("left_anti", "left_semi")
    )
    summed_df = (
        matched_df.unionByName(changes)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    return unmatched_df.unionByName(summed_df)


def get_missing_rows(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows missing from ``stored``, counting duplicates. Unlike ``exceptAll``, expand them in parallel.

    Only shared columns are compared. The other columns come from an arbitrary row among those that compare equal.
    """
    shared_cols = [quoted(name) for name in df.columns if name in stored.columns]
    extra_cols = [quoted(name) for name in df.columns if name not in stored.columns]
    extra_expr = f"struct({', '.join(extra_cols)})" if extra_cols else "0"
    weighted_df = df.selectExpr(*shared_cols, "1L AS _weight", f"{extra_expr} AS _rest")
    net_counts_df = (
        weighted_df.union(stored.selectExpr(*shared_cols, "-1L", "NULL"))
        .groupBy(*shared_cols)
        .agg(
            F.expr("sum(_weight) AS _weight"), F.expr("any_value(_rest, true) AS _rest")
        )
        .selectExpr(*shared_cols, "_weight", *(f"_rest.{name}" for name in extra_cols))
    )
    return repeat_rows(net_counts_df, "_weight", shared_cols).selectExpr(
        *map(quoted, df.columns)
    )
