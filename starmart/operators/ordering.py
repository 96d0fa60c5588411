"""Row numbers, running totals, medians and top-k lists that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.sales import row_count
from starmart.operators.joins import lookup_join
from starmart.sources.folders import Folder
from starmart.sources.scratch import (
    checkpoint_frame,
    materialize,
    materialize_with_metrics,
)

_SLICE_COLUMN = "_slice"

# Histogram buckets per power of two in the median search. Each bucket is about 0.3% wide.
_BANDS_PER_DOUBLING = 256


def get_max_value(df: DataFrame, column: str, default: Any = None) -> Any:
    """Return the maximum of a column, or ``default`` if it has no non-null values."""
    max_row = df.select(column).orderBy(F.desc(column)).first()
    return default if max_row is None or max_row[0] is None else max_row[0]


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each partition sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    scratch: Folder | None = None,
) -> DataFrame:
    """Assign consecutive global row numbers starting at 1. ``order_by`` must have no ties.

    Range partitions are numbered in parallel, then offset by the row count of the preceding partitions.
    Partition boundaries come from sampling, so the rows are first materialized to ``scratch`` to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df, metrics = materialize_with_metrics(
        sorted_df.selectExpr(
            "*",
            f"spark_partition_id() AS {_SLICE_COLUMN}",
            f"monotonically_increasing_id() AS {output_col}",
        ),
        scratch,
        slices=f"coalesce(max({_SLICE_COLUMN}), 0) + 1",
    )
    offsets = [1] * metrics["slices"]
    if len(offsets) > 1:
        preceding_rows = 0
        for index, min_id, count in sorted(
            indexed_df.groupBy(_SLICE_COLUMN)
            .agg(F.min(output_col), row_count())
            .collect()
        ):
            offsets[index] += preceding_rows - min_id
            preceding_rows += count
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE_COLUMN}]"
    )
    return indexed_df.withColumn(
        output_col, F.expr(f"{output_col} + {offset_expr}")
    ).drop(_SLICE_COLUMN)


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, str],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and the group total ``total_<name>`` for each measure.

    Each group is split into ordered slices. An extra offset row per slice holds the sums of the preceding slices,
    so a window partition only ever contains one slice, or one row per slice. ``slice_by`` can supply slice numbers
    that increase with the sort order; by default they come from range partitioning.
    """
    if slice_by is None:
        partitioned_df = df.repartitionByRange(*group_by, *order_by)
        sliced_df = checkpoint_frame(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
    else:
        sliced_df = df.withColumn(_SLICE_COLUMN, slice_by)
    running_cols = [f"running_{name}" for name in measures]
    total_cols = [f"total_{name}" for name in measures]
    sliced_df = sliced_df.selectExpr(
        "*",
        "true AS _is_row",
        *(f"{expr} AS {name}" for name, expr in zip(running_cols, measures.values())),
    )

    slice_window = Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        sliced_df.groupBy(*group_by, _SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in running_cols))
        .select(
            *group_by,
            _SLICE_COLUMN,
            F.lit(False).alias("_is_row"),
            *(
                F.sum(name).over(all_slices).alias(total)
                for name, total in zip(running_cols, total_cols)
            ),
            *(F.sum(name).over(preceding_slices).alias(name) for name in running_cols),
        )
    )

    running_window = (
        Window.partitionBy(*group_by, _SLICE_COLUMN)
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {name: F.sum(name).over(running_window) for name in running_cols}
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            running_sums
            | {total: F.first(total).over(running_window) for total in total_cols}
        )
        .filter("_is_row")
        .drop("_is_row", _SLICE_COLUMN)
    )


def lower_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a positive ``value_col`` per group, taking the lower of two middle values.

    The first pass builds a log-scale histogram and finds the bucket containing the median. The second pass sorts
    only the distinct values in that bucket, which avoids shuffling the input rows.
    """
    bucketed_df = df.selectExpr(
        *group_by,
        value_col,
        f"floor(log2({value_col}) * {_BANDS_PER_DOUBLING}) AS band",
    )
    group_window = Window.partitionBy(*group_by)
    median_buckets_df = materialize(
        bucketed_df.groupBy(*group_by, "band")
        .agg(row_count("in_band"))
        .withColumns(
            {
                "below": F.sum("in_band").over(group_window.orderBy("band"))
                - F.col("in_band"),
                "in_group": F.sum("in_band").over(group_window),
            }
        )
        .withColumn("wanted", F.expr("(in_group + 1) div 2 - below"))
        .filter("wanted BETWEEN 1 AND in_band")
        .select(*group_by, "band", "wanted")
    )
    candidates_df = (
        lookup_join(
            bucketed_df, median_buckets_df, [*group_by, "band"], "inner", null_safe=True
        )
        .groupBy(*group_by, "wanted", value_col)
        .agg(row_count("copies"))
    )
    return (
        with_running_totals(candidates_df, {"copies": "copies"}, [value_col], group_by)
        .filter("wanted > running_copies - copies AND wanted <= running_copies")
        .selectExpr(*group_by, f"{value_col} AS {output_col}")
    )
