"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.sales import row_count
from starmart.operators.joins import lookup_join
from starmart.schemas import quoted
from starmart.sources.scratch import materialize_with_metrics

_REPEATS_PER_BLOCK = 10_000

# Strata are split into hash ranges of about this many rows, which bounds the size of a window partition.
_ROWS_PER_RANGE = 100_000


def repeat_rows(
    rows: DataFrame, count_expr: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row ``count_expr`` times (a SQL expression), spreading large counts over multiple tasks.

    Rows are distributed by the ``partition_by`` columns, which default to all columns.
    """
    columns = list(map(quoted, rows.columns))
    blocks_df = (
        rows.selectExpr("*", f"{count_expr} AS _times")
        .filter("_times > 0")
        .selectExpr(
            "*", f"explode(sequence(1, _times, {_REPEATS_PER_BLOCK})) AS _first"
        )
        .repartition(*(partition_by or columns), "_first")
    )
    explode_expr = f"explode(sequence(_first, least(_times, _first + {_REPEATS_PER_BLOCK - 1}))) AS _copy"
    return blocks_df.selectExpr("*", explode_expr).selectExpr(*columns)


def stratified_sample(
    rows: DataFrame, stratum: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / one_in) of each stratum's n rows without replacement; ``stratum_rows`` holds n.

    Each stratum is ordered by a seeded row hash and sampled systematically from a random start, so every row
    has the same inclusion probability. The sample depends only on the seed and the rows, not on the input order.

    The rows are shuffled once. Large strata are split into hash ranges in proportion to their size.
    """
    hashed_df = rows.withColumn(
        "_ticket", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *rows.columns), 2)
    )
    range_window = Window.partitionBy(stratum, "_range").orderBy(
        "_ticket", *rows.columns
    )
    unbounded_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_df = _assign_ranges(hashed_df, stratum).withColumns(
        {
            "_before": F.coalesce("_before", F.lit(0))
            + _count_preceding_rows(range_window),
            "stratum_rows": F.coalesce(
                "stratum_rows", F.sum("_rows").over(unbounded_window)
            ),
        }
    )
    counts_df = indexed_df.select(
        *rows.columns, "stratum_rows", _picks(stratum, one_in, seed).alias("_picks")
    )
    return repeat_rows(counts_df, "_picks").drop("_picks")


def _assign_ranges(hashed_df: DataFrame, stratum: str) -> DataFrame:
    """Add the hash ``_range``, its row offset ``_before`` and ``stratum_rows``. All are null for small strata.

    ``_rows`` is the number of identical rows that a row represents. Duplicates are only collapsed in skewed ranges.
    """
    sizes_df = hashed_df.groupBy(stratum).agg(row_count("stratum_rows"))
    large_strata, metrics = materialize_with_metrics(
        sizes_df.filter(f"stratum_rows > {_ROWS_PER_RANGE}"), strata="count(*)"
    )
    if not metrics["strata"]:
        null_exprs = (
            f"bigint(NULL) AS {name}" for name in ("stratum_rows", "_range", "_before")
        )
        return hashed_df.selectExpr("*", *null_exprs, "1L AS _rows")
    width = f"{2**62} div (stratum_rows div {_ROWS_PER_RANGE} + 1)"
    bucketed_df = lookup_join(
        hashed_df, large_strata, [stratum], null_safe=True
    ).withColumn("_range", F.expr(f"_ticket div ({width})"))
    range_stats_df, metrics = materialize_with_metrics(
        bucketed_df.filter("stratum_rows IS NOT NULL")
        .groupBy(stratum, "_range")
        .agg(row_count("_rows"))
        .withColumn(
            "_before",
            _count_preceding_rows(Window.partitionBy(stratum).orderBy("_range")),
        )
        .selectExpr(
            stratum, "_range", "_before", f"_rows > {2 * _ROWS_PER_RANGE} AS _crowded"
        ),
        crowded="count_if(_crowded)",
    )
    joined_df = lookup_join(
        bucketed_df, range_stats_df, [stratum, "_range"], null_safe=True
    )
    non_skewed_df = joined_df.filter("_crowded IS NOT TRUE").selectExpr(
        "*", "1L AS _rows"
    )
    if not metrics["crowded"]:
        return non_skewed_df
    return non_skewed_df.union(
        joined_df.filter("_crowded").groupBy(*joined_df.columns).agg(row_count("_rows"))
    )


def _picks(stratum: str, one_in: int, seed: int) -> Column:
    """Count the sampling points within the ``_rows`` rows that start at offset ``_before`` in a stratum.

    Positions are scaled up to the next multiple of ``one_in`` so the stratum spans a whole number of intervals.
    """
    padding = f"pmod(-stratum_rows, {one_in})"
    start = f"pmod(xxhash64({seed}, {stratum}), stratum_rows) * {one_in}"

    def count_samples_up_to(rows: str) -> str:
        return (
            f"({rows} + (({rows}) * {padding} + {start}) div stratum_rows) div {one_in}"
        )

    return F.expr(
        f"{count_samples_up_to('_before + _rows')} - {count_samples_up_to('_before')}"
    )


def _count_preceding_rows(order: WindowSpec) -> Column:
    return F.sum("_rows").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("_rows")
