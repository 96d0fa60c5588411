"""A materialized monthly summary per branch, refreshed incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import year_group
from starmart.operators.merge import union_all
from starmart.plans.mart import Mart
from starmart.schemas import BIGINT, INT, MEASURES, TEXT, build_schema
from starmart.sources.tables import VersionedTable

SUMMARY_KEYS = ["branch_id", "sale_year", "sale_month"]
SUMMARY_MEASURES = ["row_count", *MEASURES]

# "newest_<measure>" holds the amount that the row's last delivery contributed to that measure.
_SCHEMA = build_schema(
    branch_id=TEXT,
    sale_year=INT,
    sale_month=INT,
    **dict.fromkeys(SUMMARY_MEASURES, BIGINT),
    last_delivery=INT,
    **{f"newest_{name}": BIGINT for name in SUMMARY_MEASURES},
)


def get_summary_table(mart: Mart) -> VersionedTable:
    """Return the summary table: row count, revenue, units and last contributing delivery per branch and month."""
    return mart.gold_table("branch_month_summary", _SCHEMA, "year_group")


def refresh_summary(table: VersionedTable, source: DataFrame) -> None:
    """Merge unprocessed deliveries into the summary. Late-arriving rows count toward their sale month.

    Only year partitions with new rows are rewritten. The last processed delivery and its row count are stored with
    the totals, making the refresh idempotent. If that delivery has since grown, its contribution is recomputed.
    """
    last_processed = table.note("last_delivery")
    last_processed_count = table.note("last_delivery_rows")
    recent_df = (
        source
        if last_processed is None
        else source.filter(f"delivery_no >= {last_processed}")
    )
    deliveries = recent_df.groupBy("delivery_no").agg(
        F.expr("count(*) AS sales"),
        F.collect_set(year_group("sale_year")).alias("years"),
    )
    if last_processed is not None:
        deliveries = deliveries.filter(
            f"delivery_no > {last_processed} OR sales > {last_processed_count}"
        )
    first_delivery, latest_delivery, latest_row_count, affected_years = (
        deliveries.selectExpr(
            "min(delivery_no)",
            "max(delivery_no)",
            "max_by(sales, delivery_no)",
            "array_distinct(flatten(collect_set(years)))",
        ).first()
    )
    if latest_delivery is None:
        table.create()
        return
    incoming_df = (
        source.filter(f"delivery_no BETWEEN {first_delivery} AND {latest_delivery}")
        .selectExpr(
            *SUMMARY_KEYS, *MEASURES, "1L AS row_count", "delivery_no AS last_delivery"
        )
        .selectExpr(
            "*",
            *(
                f"IF(last_delivery = {latest_delivery}, {name}, NULL) AS newest_{name}"
                for name in SUMMARY_MEASURES
            ),
        )
    )
    baseline_exprs = [
        f"{name} - IF(last_delivery = {first_delivery}, nvl(newest_{name}, 0), 0) AS {name}"
        for name in SUMMARY_MEASURES
    ]
    table.update(
        lambda existing_df: _aggregate_summary(
            union_all(
                [
                    existing_df.selectExpr(
                        *SUMMARY_KEYS, *baseline_exprs, "last_delivery"
                    ),
                    incoming_df,
                ]
            )
        ),
        only=affected_years,
        last_delivery=latest_delivery,
        last_delivery_rows=latest_row_count,
    )


def _aggregate_summary(df: DataFrame) -> DataFrame:
    sums = (
        F.sum(prefix + name).alias(prefix + name)
        for prefix in ("", "newest_")
        for name in SUMMARY_MEASURES
    )
    totals = df.groupBy(*SUMMARY_KEYS).agg(
        *sums, F.expr("max(last_delivery) AS last_delivery")
    )
    return totals.select("*", year_group("sale_year"))
