"""Predict the unit price of a sale, for validating incoming revenue figures.

Log price is the sum of the product model's baseline price, a time trend, a volume discount, and dealer and
branch markups. Baselines are medians and outliers are heavily downweighted in the rest of the fit, which makes
it robust to misplaced decimals. An unseen product model falls back to its category's baseline, then to the
global one. An unseen dealer or branch has no markup.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import day_number, has_valid_date
from starmart.functions.sales import (
    IS_PRICED,
    model_category,
    revenue_per_unit,
    row_count,
)
from starmart.operators.joins import lookup_join
from starmart.schemas import DOUBLE, GRAIN_KEYS, MEASURES, TEXT, build_schema
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize, materialize_with_metrics

# Bin width (0.1%) of the log-price histogram used to compute baseline prices.
_BAND = 0.001

# A sale at twice or half the baseline price gets weight 1/2; one that is off by 100x gets about 1/2000.
_OUTLIER_LOG_THRESHOLD = math.log(2)

# Bound on the log price that keeps exp() from overflowing or underflowing in double precision.
_MAX_LOG_VALUE = 700

# Shrink each markup towards zero by adding this many pseudo-observations with no markup.
_PRIOR_SALES = 3

_BASELINE_PRICE_SCHEMA = build_schema(model_category=TEXT, model_id=TEXT, usual=DOUBLE)


def select_priced_sales(sales: DataFrame) -> DataFrame:
    """Select the keys, measures and unit price of sales with a valid date code and a positive price."""
    return (
        sales.filter(has_valid_date())
        .filter(IS_PRICED)
        .select(*GRAIN_KEYS, *MEASURES, revenue_per_unit())
    )


def train_price_model(history: DataFrame, model_dir: Folder) -> None:
    """Fit the model on ``history``, from ``select_priced_sales``, and save it to the new folder ``model_dir``."""
    features = _with_features(history).withColumn(
        "log_price", F.log("revenue_per_unit")
    )
    _, metrics = materialize_with_metrics(
        features.groupBy("model_id", F.expr(f"rint(log_price / {_BAND}) AS band"))
        .agg(model_category(), row_count("sales"))
        .rollup("model_category", "model_id")
        .agg(
            F.expr(f"percentile(band, 0.5, sales) * {_BAND} AS usual"),
            F.expr("grouping_id() AS level"),
        )
        .filter("model_category IS NOT NULL OR level = 3"),
        model_dir / "usual_prices",
        overall="max(IF(level = 3, usual, NULL))",
    )
    global_baseline = metrics["overall"] or 0.0

    residuals = (
        _with_baseline_price(features, model_dir, global_baseline)
        .withColumn("residual", F.expr("log_price - usual"))
        .withColumn(
            "weight", F.expr(f"1 / (1 + pow(residual / {_OUTLIER_LOG_THRESHOLD}, 4))")
        )
    )
    coefs = {"overall": global_baseline, **_fit_trend(residuals)}
    residual_totals = materialize(
        residuals.groupBy("dealer_id", "branch_id").agg(
            F.expr("sum(weight) AS sales"),
            F.expr(f"sum(weight * (residual - {_trend_sql(coefs)})) AS unexplained"),
        )
    )
    dealer_markups = _write_markups(
        residual_totals, "dealer_id", "unexplained", model_dir
    )
    with_dealer_markups = lookup_join(residual_totals, dealer_markups, ["dealer_id"])
    _write_markups(
        with_dealer_markups,
        "branch_id",
        "unexplained - sales * coalesce(mark_up, 0)",
        model_dir,
    )
    model_dir.write_json("terms.json", coefs)


def predict_prices(sales: DataFrame, model_dir: Folder) -> DataFrame:
    """Add ``predicted_price`` to ``sales`` using the saved model. Revenue is not used as a feature."""
    coefs = model_dir.read_json("terms.json")
    df = _with_baseline_price(_with_features(sales), model_dir, coefs["overall"])
    for key in ("dealer_id", "branch_id"):
        markups = model_dir.spark.read.schema(f"{key} string, mark_up double").parquet(
            (model_dir / key).path
        )
        marked_up = F.expr("usual + coalesce(mark_up, 0)")
        df = (
            lookup_join(df, markups, [key], keys_from=sales)
            .withColumn("usual", marked_up)
            .drop("mark_up")
        )
    price_sql = f"exp(least(greatest(usual + {_trend_sql(coefs)}, -{_MAX_LOG_VALUE}), {_MAX_LOG_VALUE}))"
    return df.selectExpr(*sales.columns, f"{price_sql} AS predicted_price")


def compute_price_errors(
    scored: DataFrame, model_dir: Folder
) -> dict[str, float | None]:
    """Return the median relative error of the model and of a baseline that predicts the median training price."""
    predictions = {
        "model_error": "predicted_price",
        "median_price_error": f"exp({model_dir.read_json('terms.json')['overall']}D)",
    }
    error_exprs = (
        f"percentile_approx(abs({expr} / revenue_per_unit - 1), 0.5) AS {name}"
        for name, expr in predictions.items()
    )
    return scored.selectExpr(*error_exprs).first().asDict()


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.select(
        "*",
        model_category(),
        day_number().alias("day"),
        F.expr("ln(units_sold) AS log_units"),
    )


def _with_baseline_price(
    df: DataFrame, model_dir: Folder, global_baseline: float
) -> DataFrame:
    baselines = model_dir.spark.read.schema(_BASELINE_PRICE_SCHEMA).parquet(
        (model_dir / "usual_prices").path
    )
    by_model = baselines.filter("model_id IS NOT NULL").selectExpr(
        "model_id", "usual AS of_model"
    )
    by_category = baselines.filter("model_id IS NULL").selectExpr(
        "model_category", "usual AS of_category"
    )
    joined = lookup_join(
        lookup_join(df, by_model, ["model_id"]),
        by_category,
        ["model_category"],
        keys_from=df,
    )
    return joined.withColumn(
        "usual", F.expr(f"coalesce(of_model, of_category, {global_baseline}D)")
    )


def _fit_trend(residuals: DataFrame) -> dict[str, float]:
    """Regress the residual on day and log units by weighted least squares. Constant features get a zero slope."""
    columns = ("day", "log_units", "residual")
    moment_exprs = [
        *columns,
        *(f"{first} * {second}" for first in columns for second in columns),
    ]
    moments = residuals.selectExpr(
        *(f"coalesce(sum(weight * {expr}) / sum(weight), 0)" for expr in moment_exprs)
    )
    means, second_moments = np.split(np.array(moments.first()), [len(columns)])
    covariance = second_moments.reshape(3, 3) - np.outer(means, means)
    slopes = np.linalg.solve(
        covariance[:2, :2] + np.diag([1e-2, 1e-6]), covariance[:2, 2]
    )
    per_day, per_log_unit = slopes.tolist()
    return {
        "intercept": float(means[2] - slopes @ means[:2]),
        "per_day": per_day,
        "per_log_unit": per_log_unit,
    }


def _trend_sql(coefs: dict[str, float]) -> str:
    return f"({coefs['intercept']}D + {coefs['per_day']}D * day + {coefs['per_log_unit']}D * log_units)"


def _write_markups(
    residual_totals: DataFrame, key: str, residual_sql: str, model_dir: Folder
) -> DataFrame:
    markup = F.expr(f"sum({residual_sql}) / (sum(sales) + {_PRIOR_SALES}) AS mark_up")
    return materialize(
        residual_totals.filter(f"{key} IS NOT NULL").groupBy(key).agg(markup),
        model_dir / key,
    )
