"""Train the models on the tables in a data folder and report their metrics against simple baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import has_valid_date
from starmart.models import dormancy, forecast, prices, recommendations, segments
from starmart.runlog import report_metrics
from starmart.session import run_concurrently
from starmart.sources.dataset import read_watermark, read_sales
from starmart.sources.scratch import (
    scratch_folder,
    materialize,
    materialize_with_metrics,
)


def unit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on sales up to the watermark and predict unit prices for the sales after it."""
    model_dir = scratch_folder(spark, "price-model")
    history, holdout = _split_at_watermark(
        spark, data_dir, prices.select_priced_sales(read_sales(spark, data_dir))
    )
    prices.train_price_model(history, model_dir)
    scored = materialize(
        prices.predict_prices(holdout, model_dir), model_dir / "scored"
    )
    report_metrics(
        model_dir, "unit_price_model", prices.compute_price_errors(scored, model_dir)
    )
    return scored


def category_units_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return forecast and actual monthly units per category for ``year``, trained on the previous four years."""
    monthly = forecast.forecast_units(read_sales(spark, data_dir), year)
    report_metrics(
        scratch_folder(spark, "forecast"),
        "category_units_forecast",
        forecast.compute_forecast_errors(monthly),
    )
    return monthly


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dealer to one of six segments based on its category mix."""
    return segments.segment_dealers(
        read_sales(spark, data_dir), scratch_folder(spark, "segment-profiles")
    )


def model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five models to each branch that it had not sold as of the watermark."""
    history, holdout = _split_at_watermark(
        spark, data_dir, read_sales(spark, data_dir).filter(has_valid_date())
    )
    folder = scratch_folder(spark, "recommendations")
    pair_counts = materialize(recommendations.count_sales_by_pair(history))
    recommended, popularity_baseline = run_concurrently(
        spark,
        lambda: materialize(
            recommendations.recommend_models(pair_counts), folder / "suggested"
        ),
        lambda: recommendations.recommend_popular_models(pair_counts),
    )
    hits = recommendations.count_hits(
        holdout, hits=recommended, most_sold_hits=popularity_baseline
    )
    report_metrics(folder, "model_recommendations", hits)
    return recommended


def branch_dormancy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's risk, as of the watermark, of reporting no further sales, with the actual outcome."""
    model_dir = scratch_folder(spark, "dormancy-model")
    history, holdout = _split_at_watermark(
        spark, data_dir, dormancy.select_branch_days(read_sales(spark, data_dir))
    )
    dormancy.train_dormancy_model(history, model_dir)
    outcomes, class_counts = materialize_with_metrics(
        dormancy.with_outcome(
            dormancy.predict_dormancy_risk(history, model_dir), holdout
        ),
        model_dir / "scored",
        dormant_branches="count_if(went_dormant)",
        other_branches="count_if(NOT went_dormant)",
    )
    concordance = (
        dormancy.rightly_ordered_share(outcomes) if all(class_counts.values()) else None
    )
    report_metrics(
        model_dir,
        "branch_dormancy_risk",
        class_counts | {"rightly_ordered_share": concordance},
    )
    return outcomes


def _split_at_watermark(
    spark: SparkSession, data_dir: str, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into a training set at or before the stored watermark and a holdout set after it."""
    is_loaded = F.col("date_id") <= read_watermark(spark, data_dir)
    return rows.filter(is_loaded), rows.filter(~is_loaded)
