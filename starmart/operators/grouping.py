"""Aggregation over high-cardinality keys, where there are almost as many groups as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from starmart.operators.joins import has_hot_key, find_hot_keys
from starmart.operators.sizes import estimate_tasks_to_fit_memory, estimate_parallelism


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` with bounded memory per task.

    Spark's map-side partial aggregation would keep nearly all of a task's input in memory, so the rows are
    repartitioned first, with a partition count based on their size. Only hot keys still use partial aggregation,
    so that no task receives all the rows of a hot key.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*keys).agg(*aggregates)

    min_tasks = estimate_tasks_to_fit_memory(df)
    if min_tasks == 1:
        return aggregate(df)
    num_partitions = max(
        min_tasks,
        min(estimate_parallelism(df), df.sparkSession.sparkContext.defaultParallelism),
    )
    (hot_keys,) = find_hot_keys(df, [keys])
    if not hot_keys:
        return aggregate(df.repartition(num_partitions, *keys))
    is_hot = has_hot_key(keys, hot_keys)
    non_skewed = df.filter(f"NOT ({is_hot})").repartition(num_partitions, *keys)
    return aggregate(non_skewed).unionByName(aggregate(df.filter(is_hot)))
