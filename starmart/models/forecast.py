"""Forecast one year of monthly units per model category from historical trend and seasonality.

Outliers are clipped rather than dropped. A month far from its category's baseline for that season and year, such as one
with a repeated delivery, is clipped using Huber's rule, with a threshold that scales with the category's level and
dispersion. Each category's growth and seasonality are then shrunk towards the pooled estimates across all categories,
with less shrinkage for categories with a more stable history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.sales import model_category
from starmart.sources.scratch import checkpoint_frame

_MONTHS = range(1, 13)

# Monthly units are clipped to within this many standard deviations of the baseline.
_TOLERANCE = 2

# Expected deviation of a category's true pattern from the pooled pattern, as a fraction of its level.
_BETWEEN_CATEGORY_DISPERSION = 0.04


def forecast_units(sales: DataFrame, year: int, training_years: int = 4) -> DataFrame:
    """Return forecast, actual and prior-year units for each month of ``year`` and each category seen in training."""
    training_range = range(year - training_years, year)
    monthly = checkpoint_frame(
        _with_demand(_build_monthly_series(sales, training_range), training_range)
        .groupBy("model_category", "sale_month")
        .agg(
            F.sum("demand").alias("demand"),
            F.expr("avg(pow(demand - usual, 2)) AS scatter"),
            F.sum(F.col("demand") * _trend_weight(training_range)).alias("projected"),
            F.expr(f"sum(IF(sale_year = {year}, units, 0)) AS actual_units"),
            F.expr(f"sum(IF(sale_year = {year - 1}, units, 0)) AS last_year_units"),
        )
    )
    pooled_growth, pooled_seasonality = _estimate_pooled_trend_and_seasonality(monthly)
    category_window = Window.partitionBy("model_category")
    category_demand, category_level = (
        F.sum(name).over(category_window) for name in ("demand", "projected")
    )
    prior_variance = (
        _BETWEEN_CATEGORY_DISPERSION * category_demand / (12 * training_years)
    ) ** 2
    weight = prior_variance / (prior_variance + F.avg("scatter").over(category_window))
    level = F.greatest(
        weight * category_level + (1 - weight) * category_demand * pooled_growth,
        F.lit(0),
    )
    seasonality = (
        weight * F.col("demand") / category_demand
        + (1 - weight) * F.lit(pooled_seasonality)[F.col("sale_month") - 1]
    )
    return monthly.select(
        "model_category",
        "sale_month",
        "actual_units",
        "last_year_units",
        (level * seasonality).alias("forecast_units"),
    )


def compute_forecast_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and of a seasonal naive baseline (last year's units)."""
    errors = forecast.selectExpr(
        "sum(abs(forecast_units - actual_units)) AS forecast_error",
        "sum(abs(last_year_units - actual_units)) AS last_year_error",
    )
    return errors.first().asDict()


def _build_monthly_series(sales: DataFrame, training_range: range) -> DataFrame:
    """Build a zero-filled monthly ``units`` series per category seen in training, through the forecast year."""
    monthly_units = (
        sales.filter(
            "model_id IS NOT NULL AND units_sold > 0 AND sale_month BETWEEN 1 AND 12"
        )
        .filter(F.col("sale_year").between(training_range.start, training_range.stop))
        .groupBy(model_category(), F.expr("sale_year * 12 + sale_month - 1 AS month"))
        .agg(F.expr("sum(units_sold) AS units"))
    )
    # Each map has at most twelve entries per year.
    categories = monthly_units.groupBy("model_category").agg(
        F.expr("map_from_entries(collect_list(struct(month, units))) AS sold"),
        F.expr(f"min(month) < {training_range.stop * 12} AS is_trained"),
    )
    return (
        categories.filter("is_trained")
        .withColumn(
            "month",
            F.expr(
                f"explode(sequence({training_range.start * 12}, {training_range.stop * 12 + 11}))"
            ),
        )
        .selectExpr(
            "model_category",
            "int(month div 12) AS sale_year",
            "month % 12 + 1 AS sale_month",
            "coalesce(sold[month], 0) AS units",
        )
    )


def _with_demand(monthly: DataFrame, training_range: range) -> DataFrame:
    """Add baseline (``usual``) and outlier-clipped (``demand``) units. Both are null after the training period.

    The baseline is the calendar month's median over years with sales, scaled by the year's median ratio to it.
    """

    def category_median(values: Column, *partition_cols: str) -> Column:
        return F.median(values).over(
            Window.partitionBy("model_category", *partition_cols)
        )

    is_training = F.col("sale_year") < training_range.stop
    is_active = is_training & (
        F.sum("units").over(Window.partitionBy("model_category", "sale_year")) > 0
    )
    year_ratio = F.coalesce(
        category_median(F.try_divide("seen", "season"), "sale_year"), F.lit(0)
    )
    # Estimate the standard deviation as 1.5 * MAD, floored at the Poisson noise expected of count data.
    stddev = F.greatest(
        1.5 * category_median(F.abs(F.col("seen") - F.col("usual"))),
        F.sqrt(F.col("usual") + 1),
    )
    return (
        monthly.withColumn("seen", F.when(is_active, F.col("units")))
        .withColumn("season", category_median(F.col("seen"), "sale_month"))
        .withColumn("usual", F.when(is_training, F.col("season") * year_ratio))
        .withColumn("tolerance", _TOLERANCE * stddev)
        .withColumn(
            "demand",
            F.expr("usual + greatest(least(units - usual, tolerance), -tolerance)"),
        )
    )


def _trend_weight(training_range: range) -> Column:
    """Return the weight of each ``sale_year`` in a least-squares linear trend extrapolated to the next year."""
    mean_year = sum(training_range) / len(training_range)
    sum_squares = sum((year - mean_year) ** 2 for year in training_range) or 1
    return 1 / len(training_range) + (F.col("sale_year") - mean_year) * (
        (training_range.stop - mean_year) / sum_squares
    )


def _estimate_pooled_trend_and_seasonality(
    monthly: DataFrame,
) -> tuple[float, list[float]]:
    """Return the ratio of projected to total past demand and each month's share, pooled across categories."""
    totals = (
        monthly.groupBy("sale_month").agg(F.sum("demand"), F.sum("projected")).collect()
    )
    demand_by_month = {month: demand for month, demand, _ in totals}
    total_demand = sum(demand_by_month.values()) or 1
    return sum(projected for *_, projected in totals) / total_demand, [
        demand_by_month.get(month, 0) / total_demand for month in _MONTHS
    ]
