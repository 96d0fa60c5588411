"""Detect missing, late-arriving and misdated source rows from their date codes and delivery numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import to_date_code, day_number, has_valid_date, sale_date
from starmart.functions.sales import row_count
from starmart.operators.joins import lookup_join
from starmart.schemas import SALES
from starmart.sources.scratch import materialize

# Captures the day number despite a missing prefix, wrong case, missing leading zeros or surrounding whitespace.
_MALFORMED_CODE_PATTERN = r"\A\s*(?:[Dd][Tt])?0*([0-9]{1,5})\s*\z"

# A sale's date code is often a few days after its calendar date, so candidates within this tolerance match.
_DATE_TOLERANCE_DAYS = 14


def compute_watermark_history(source: DataFrame) -> DataFrame:
    """Simulate a load after each delivery, returning the old and new watermarks and loaded and skipped row counts."""
    watermarks = (
        F.coalesce(to_date_code(f"{c}_day"), F.lit("")).alias(c)
        for c in ("mark_before", "mark_after")
    )
    return (
        _aggregate_days_with_watermarks(source)
        .groupBy("delivery_no", "mark_before_day", "mark_after_day")
        .agg(
            *watermarks,
            F.expr(
                "sum(IF(day > coalesce(mark_before_day, -1), sales, 0)) AS loaded_rows"
            ),
            F.expr("sum(IF(day <= mark_before_day, sales, 0)) AS late_rows"),
            F.expr("sum(IF(day IS NULL, sales, 0)) AS invalid_rows"),
            F.expr("sum(IF(day <= mark_before_day, revenue, 0)) AS late_revenue"),
        )
        .drop("mark_before_day", "mark_after_day")
    )


def compute_late_row_lag(source: DataFrame) -> DataFrame:
    """Aggregate late rows by how many days their date code was behind the watermark on arrival.

    ``cumulative_share`` is the fraction of late rows that a lookback window of that length would have loaded.
    """
    lags = (
        _aggregate_days_with_watermarks(source)
        .filter("day <= mark_before_day")
        .groupBy(F.expr("mark_before_day - day AS days_behind"))
        .agg(F.expr("sum(sales) AS late_rows"), F.expr("sum(revenue) AS late_revenue"))
    )
    # Day numbers have five digits, so this unpartitioned window holds at most 100,000 rows.
    running_window = Window.orderBy("days_behind")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lags.withColumn(
        "cumulative_share",
        F.sum("late_rows").over(running_window) / F.sum("late_rows").over(full_window),
    )


def _aggregate_days_with_watermarks(source: DataFrame) -> DataFrame:
    """Aggregate row count and revenue by delivery and day number, with the watermark before and after the delivery."""
    daily_totals = materialize(
        source.groupBy("delivery_no", day_number().alias("day")).agg(
            row_count("sales"), F.expr("coalesce(sum(revenue), 0) AS revenue")
        )
    )
    # This unpartitioned window holds only one row per delivery.
    preceding_window = Window.orderBy("delivery_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        daily_totals.groupBy("delivery_no")
        .agg(F.expr("max(day) AS newest"))
        .withColumn("mark_before_day", F.max("newest").over(preceding_window))
        .selectExpr(
            "delivery_no",
            "mark_before_day",
            "greatest(mark_before_day, newest) AS mark_after_day",
        )
    )
    return daily_totals.join(watermarks, "delivery_no")


def missing_codes(sales: DataFrame) -> DataFrame:
    """Return the ranges of missing date codes between the minimum and maximum valid codes."""
    days = (
        sales.select("date_id")
        .distinct()
        .select(day_number().alias("day"))
        .filter("day IS NOT NULL")
    )
    # Day numbers have five digits, so this unpartitioned window holds at most 100,000 rows.
    gaps = days.withColumn(
        "next_day", F.lead("day").over(Window.orderBy("day"))
    ).filter("next_day > day + 1")
    return gaps.select(
        to_date_code("day + 1").alias("first_missing"),
        to_date_code("next_day - 1").alias("last_missing"),
        F.expr("next_day - day - 1 AS missing_codes"),
    )


def infer_calendar_by_majority(sales: DataFrame) -> DataFrame:
    """Return the most frequent calendar date for each date code, breaking ties by earliest date."""
    return (
        _count_reported_dates(sales)
        .groupBy("date_id")
        .agg(
            F.expr(
                "min(struct(-sales AS against, sale_date)) FILTER (WHERE sale_date IS NOT NULL) AS winner"
            ),
            F.expr("count(sale_date) AS distinct_dates"),
            F.expr("sum(sales) AS row_count"),
        )
        .selectExpr(
            "date_id",
            "winner.sale_date AS calendar_date",
            "coalesce(-winner.against, 0) AS agreeing_rows",
            "distinct_dates",
            "row_count",
        )
    )


def suggest_date_codes(sales: DataFrame) -> DataFrame:
    """Suggest a correction for each sale that loads skip because its date code is invalid.

    There are two candidates: the day number parsed from the malformed code, and the most frequent valid code for
    the same calendar date. ``evidence`` is 'both' if they agree; otherwise it names the candidate used, with the
    calendar taking precedence on a conflict. The suggestion is null if neither is available.
    """
    most_frequent_days = materialize(
        _count_reported_dates(sales.filter(has_valid_date()))
        .filter("sale_date IS NOT NULL")
        .groupBy("sale_date")
        .agg(
            F.min_by(day_number(), F.expr("struct(-sales, date_id)")).alias(
                "calendar_day"
            )
        )
    )
    parsed_day = F.regexp_extract("date_id", _MALFORMED_CODE_PATTERN, 1).try_cast("int")
    invalid_df = sales.filter(~has_valid_date()).withColumns(
        {"sale_date": sale_date(), "spelled_day": parsed_day}
    )
    evidence = (
        F.when(
            F.expr(f"abs(spelled_day - calendar_day) <= {_DATE_TOLERANCE_DAYS}"), "both"
        )
        .when(F.isnotnull("calendar_day"), "calendar")
        .when(F.isnotnull("spelled_day"), "spelling")
    )
    proposed_code = to_date_code("IF(evidence = 'calendar', calendar_day, spelled_day)")
    return (
        lookup_join(invalid_df, most_frequent_days, ["sale_date"])
        .withColumn("evidence", evidence)
        .select(*SALES.names, proposed_code.alias("proposed_date_id"), "evidence")
    )


def _count_reported_dates(sales: DataFrame) -> DataFrame:
    """Count sales by date code and reported calendar date. Invalid dates become null."""
    return (
        sales.filter("date_id IS NOT NULL")
        .groupBy("date_id", "sale_year", "sale_month", "sale_day")
        .agg(row_count("sales"))
        .select("date_id", "sales", sale_date().alias("sale_date"))
    )
