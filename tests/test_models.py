"""Tests that models recover synthetic patterns, with no data leakage from after the training period."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from starmart.models import queries
from starmart.models.forecast import compute_forecast_errors, forecast_units
from starmart.models.prices import (
    predict_prices,
    select_priced_sales,
    train_price_model,
)
from starmart.models.queries import branch_dormancy_risk
from starmart.models.recommendations import (
    recommend_popular_models,
    recommend_models,
    count_sales_by_pair,
)
from starmart.models.segments import segment_dealers
from starmart.runlog import read_reports
from tests.support import to_multiset, make_sale, make_sales_df, write_tables


def test_price_model_recovers_trend_and_markups_despite_outliers(spark, mart):
    def make_priced_sale(
        model: str, dealer: str, day: int, error_factor: float = 1
    ) -> dict:
        price = (
            {"AA-M1": 1e6, "BB-M2": 3e6}[model]
            * {"D1": 1.05, "D2": 0.95}[dealer]
            * math.exp(day / 5000)
        )
        return make_sale(
            model_id=model,
            dealer_id=dealer,
            date_id=f"DT{day:05d}",
            revenue=int(price * error_factor),
        )

    cases = [(model, dealer) for model in ("AA-M1", "BB-M2") for dealer in ("D1", "D2")]
    train_rows = [
        make_priced_sale(*case, day, 100 if day % 90 == 0 else 1)
        for case in cases
        for day in range(10, 1000, 10)
    ]
    train_price_model(select_priced_sales(make_sales_df(spark, train_rows)), mart.root)

    def predict(rows: list[dict]) -> list[float]:
        scored_df = predict_prices(
            select_priced_sales(make_sales_df(spark, rows)), mart.root
        )
        return [
            row.predicted_price
            for row in scored_df.orderBy("model_id", "dealer_id").collect()
        ]

    holdout_rows = [make_priced_sale(*case, 1200) for case in cases]
    assert predict(holdout_rows) == pytest.approx(
        [row["revenue"] for row in holdout_rows], rel=0.01
    )
    assert predict(holdout_rows) == predict(
        [row | {"revenue": 1} for row in holdout_rows]
    )
    cold_start_rows = [
        make_sale(model_id=model, dealer_id=None, date_id="DT00500")
        for model in (None, "BB-M9")
    ]
    global_median = statistics.median_low(row["revenue"] for row in train_rows)
    assert predict(cold_start_rows) == pytest.approx(
        [global_median, 3e6 * math.exp(500 / 5000)], rel=0.02
    )


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    history = [
        make_sale(sale_year=year, sale_month=month, units_sold=units)
        for year in range(2020, 2024)
        for month, units in ((3, 3), (8, 1))
        for _ in range(year - 2019)
    ]
    holdout_rows = [
        make_sale(sale_year=2024, sale_month=5, units_sold=900),
        make_sale(sale_year=2024, model_id="NEW-M1"),
    ]
    forecast_rows = (
        forecast_units(make_sales_df(spark, history + holdout_rows), 2024)
        .orderBy("sale_month")
        .collect()
    )
    assert [row.forecast_units for row in forecast_rows] == pytest.approx(
        [0, 0, 15, 0, 0, 0, 0, 5, 0, 0, 0, 0]
    )
    assert (forecast_rows[4].actual_units, forecast_rows[2].last_year_units) == (
        900,
        12,
    )


def test_forecast_is_robust_to_heavily_duplicated_sale(spark):
    baseline_rows = [
        make_sale(
            sale_year=2020 + month // 12, sale_month=month % 12 + 1, units_sold=10
        )
        for month in range(48)
    ]
    forecast_df = forecast_units(
        make_sales_df(
            spark,
            baseline_rows * 10 + [make_sale(sale_year=2023, units_sold=10)] * 1000,
        ),
        2024,
    )
    assert sum(row.forecast_units for row in forecast_df.collect()) == pytest.approx(
        12 * 100, rel=0.2
    )


def test_dormancy_risk_ignores_sales_after_high_water_mark(spark, tmp_path_factory):
    rng = random.Random(4)
    last_day_by_branch = {
        f"B{i}": rng.choice([500, 800, 1000, 1000]) for i in range(40)
    }
    history = [
        make_sale(branch_id=branch, date_id=f"DT{rng.randrange(last_day):05d}")
        for branch, last_day in last_day_by_branch.items()
        for _ in range(60)
    ]

    def compute_risks(future_rows: list[dict]) -> dict[str, float]:
        tables = {"source_cars": history + future_rows, "load_mark": [("DT01000",)]}
        risk_df = branch_dormancy_risk(
            spark, write_tables(tmp_path_factory.mktemp("sales"), tables)
        )
        return dict(risk_df.select("branch_id", "risk").collect())

    baseline_risks = compute_risks([])
    assert baseline_risks == pytest.approx(
        compute_risks(
            [make_sale(branch_id=f"B{i}", date_id="DT01500") for i in range(20)]
        )
    )
    active_branch_risks = [
        baseline_risks[branch]
        for branch, last_day in last_day_by_branch.items()
        if last_day == 1000
    ]
    assert all(
        baseline_risks[branch] > max(active_branch_risks)
        for branch, last_day in last_day_by_branch.items()
        if last_day < 1000
    )


def test_recommends_models_sold_by_similar_branches(spark):
    models_by_branch = {
        "B1": "AA-M1",
        "B2": "AA-M1 AA-M2",
        "ALL": "AA-M1 AA-M2 BB-M3 BB-M4",
    }
    models_by_branch |= {f"C{i}": "BB-M3 BB-M4" for i in range(5)}
    sales_df = make_sales_df(
        spark,
        [
            make_sale(branch_id=branch, model_id=model)
            for branch, models in models_by_branch.items()
            for model in models.split()
        ],
    )
    recommendations_df = recommend_models(count_sales_by_pair(sales_df), k=2).filter(
        "branch_id IN ('B1', 'ALL')"
    )
    assert to_multiset(
        recommendations_df, "branch_id", "place", "model_id"
    ) == to_multiset([("B1", 1, "AA-M2"), ("B1", 2, "BB-M3")])
    baseline_df = recommend_popular_models(count_sales_by_pair(sales_df), k=2).filter(
        "branch_id = 'B1'"
    )
    assert to_multiset(baseline_df, "place", "model_id") == to_multiset(
        [(1, "BB-M3"), (2, "BB-M4")]
    )


def test_popularity_baseline_matches_full_ranking_of_unsold_models(wide_spark):
    rng = random.Random(5)
    models = ["", *(f"M{i}" for i in range(11))]
    models_by_branch = {f"B{i}": set(rng.sample(models, i % 12 + 1)) for i in range(60)}
    rows = [
        make_sale(branch_id=branch, model_id=model)
        for branch in models_by_branch
        for model in models_by_branch[branch]
    ]
    ranking = sorted(
        models,
        key=lambda model: (
            -sum(model in branch_models for branch_models in models_by_branch.values()),
            model,
        ),
    )
    recommendations_df = recommend_popular_models(
        count_sales_by_pair(
            make_sales_df(wide_spark, [*rows, *rows[::3], make_sale(model_id=None)])
        )
    )
    assert to_multiset(
        recommendations_df, "branch_id", "place", "model_id"
    ) == to_multiset(
        (branch, rank, model)
        for branch in models_by_branch
        for rank, model in enumerate(
            [model for model in ranking if model not in models_by_branch[branch]][:5],
            start=1,
        )
    )


def test_segmentation_writes_centroids(spark, mart):
    models_by_dealer = {"D1": "AAAB", "D2": "AAAA", "D3": "CC", "D4": "C"}
    sales_df = make_sales_df(
        spark,
        [
            make_sale(dealer_id=dealer, model_id=model)
            for dealer, models in models_by_dealer.items()
            for model in models
        ],
    )
    distances_df = segment_dealers(sales_df, mart.root / "means", k=2).select(
        "dealer_id", "distance"
    )
    expected_distance = math.hypot(0.125, 0.125)
    assert dict(distances_df.collect()) == pytest.approx(
        {"D1": expected_distance, "D2": expected_distance, "D3": 0, "D4": 0}
    )
    centroids_df = spark.read.parquet((mart.root / "means").path)
    assert to_multiset(centroids_df, "model_category", "mean_share") == to_multiset(
        [("A", 0.875), ("B", 0.125), ("C", 1.0)]
    )


@pytest.mark.parametrize("most_common_sales", [1, 2])
def test_segmentation_separates_dealers_by_rare_categories(
    spark, mart, most_common_sales
):
    rng, rows = random.Random(6), []
    for dealer in range(60):
        models = [
            f"C{i}" for i in range(63) for _ in range(rng.randint(1, most_common_sales))
        ]
        rows += [
            make_sale(dealer_id=f"{dealer}", model_id=model)
            for model in models + [f"R{dealer % 6}"] * 200
        ]
    segments = segment_dealers(
        make_sales_df(spark, rows), mart.root / "means"
    ).collect()
    assert len({(int(row.dealer_id) % 6, row.segment) for row in segments}) == 6
    assert {row.segment for row in segments} == set(range(6))


def test_identical_profiles_form_one_segment(spark, mart):
    rows = [
        make_sale(dealer_id=f"D{dealer}", model_id=model)
        for dealer in range(9)
        for model in "AB" * (dealer + 1)
    ]
    assert to_multiset(
        segment_dealers(make_sales_df(spark, rows), mart.root / "means"),
        "segment",
        "distance",
    ) == {(0, 0.0): 9}


def test_forecast_tracks_trends_in_categories_with_large_orders(spark):
    units_by_model = {
        "UP": (50, 55, 60, 65, 70),
        "DOWN": (900, 800, 700, 600, 500),
        "NEW": (0, 0, 0, 40, 40),
    }
    rows = [
        make_sale(
            model_id=model,
            sale_year=2020 + year,
            sale_month=month,
            units_sold=units_by_model[model][year],
        )
        for model in units_by_model
        for year in range(5)
        for month in range(1, 13)
    ]
    errors = compute_forecast_errors(
        forecast_units(make_sales_df(spark, rows * 10), 2024)
    )
    assert errors == pytest.approx(
        {"forecast_error": 0, "last_year_error": 600 + 12_000}, abs=1e-6
    )


@pytest.mark.parametrize(
    ("query", "greater", "smaller"),
    [
        (queries.unit_price_model, "median_price_error", "model_error"),
        (queries.category_units_forecast, "last_year_error", "forecast_error"),
        (queries.model_recommendations, "hits", "most_sold_hits"),
        (queries.branch_dormancy_risk, "other_branches", "dormant_branches"),
    ],
)
def test_each_model_writes_metrics_report(
    spark, mart, sample_data, monkeypatch, query, greater, smaller
):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: mart.root)
    query(spark, str(sample_data / "sf0.01"))
    (metrics,) = read_reports(mart.root, query.__name__)
    assert metrics[greater] > metrics[smaller] > 0 and None not in metrics.values()
