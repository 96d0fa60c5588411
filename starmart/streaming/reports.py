"""Report tables maintained incrementally by streaming aggregations.

There is no watermark, because rows must be counted however late they arrive. Each micro-batch upserts the new
totals of the groups it changed, so replaying a batch is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import sale_date, year_group
from starmart.functions.sales import measure_sums, model_category, row_count
from starmart.plans.mart import Mart
from starmart.reports.branches import sum_units_by_year_and_branch_name
from starmart.schemas import BIGINT, DATE, INT, TEXT, build_schema
from starmart.sources.tables import VersionedTable
from starmart.streaming.loads import get_checkpoint_folder
from starmart.streaming.runner import Arrivals, start

_YEARLY_UNITS_SCHEMA = build_schema(sale_year=INT, branch_name=TEXT, total_units=BIGINT)
_WEEKLY_REVENUE_SCHEMA = build_schema(
    week_start=DATE,
    model_category=TEXT,
    row_count=BIGINT,
    revenue=BIGINT,
    units_sold=BIGINT,
)


def get_yearly_units_table(mart: Mart) -> VersionedTable:
    return mart.gold_table("units_by_year_branch", _YEARLY_UNITS_SCHEMA, "year_group")


def get_weekly_revenue_table(mart: Mart) -> VersionedTable:
    return mart.gold_table(
        "weekly_category_revenue", _WEEKLY_REVENUE_SCHEMA, "year_group"
    )


def feed_yearly_units(mart: Mart, arrivals: Arrivals) -> StreamingQuery:
    """Maintain the total units per year and branch name."""
    totals = sum_units_by_year_and_branch_name(arrivals.sales(mart.spark)).select(
        "*", year_group("sale_year")
    )
    write_batch = partial(
        _upsert_totals,
        get_yearly_units_table(mart.set_up()),
        ["sale_year", "branch_name"],
    )
    return start(
        totals,
        arrivals,
        get_checkpoint_folder(mart, "yearly_units"),
        write_batch,
        large_state=True,
    )


def feed_weekly_revenue(mart: Mart, arrivals: Arrivals) -> StreamingQuery:
    """Maintain the totals per category and week (Monday to Sunday), excluding rows without a date."""
    # Truncate the date to get the week: timestamp windows would shift with the time zone.
    totals = (
        arrivals.sales(mart.spark)
        .withColumn("week_start", F.trunc(sale_date(), "week"))
        .filter("week_start IS NOT NULL")
        .groupBy("week_start", model_category())
        .agg(row_count(), *measure_sums())
        .select("*", year_group("year(week_start)"))
    )
    write_batch = partial(
        _upsert_totals,
        get_weekly_revenue_table(mart.set_up()),
        ["week_start", "model_category"],
    )
    return start(
        totals, arrivals, get_checkpoint_folder(mart, "weekly_revenue"), write_batch
    )


def _upsert_totals(
    table: VersionedTable, keys: list[str], totals: DataFrame, load_id: str
) -> None:
    table.upsert(totals, keys, last_batch=load_id)
