"""Test every registered query on generated, edge-case and empty datasets.

Queries with an exact expected result are compared with their reference SQL. The others are validated against exact
statistics or held-out sales. The edge-case dataset runs with broadcasts disabled to exercise large-input code paths.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest

from starmart.registry import discover_queries, read_reference_sql
from starmart.schemas import GRAIN_KEYS, MEASURES, SALES
from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_same_table,
    to_multiset,
    get_physical_plan,
    run_sql,
    write_tables,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if read_reference_sql(query)
]
DATASETS = ["generated", "awkward", "empty"]

VALID_DATE_SQL = "regexp_full_match(date_id, 'DT[0-9]{5}')"
WATERMARK_SQL = "(SELECT coalesce(max(last_load), '') FROM load_mark)"
CATEGORY_SQL = "split_part(model_id, '-', 1)"

checked_queries: set[str] = set()


def parametrize_queries(*names: str, on: list[str] = DATASETS):
    """Parametrize a test's ``run`` fixture with each combination of query and dataset."""
    checked_queries.update(names)
    cases = [
        pytest.param((name, dataset), id=f"{name}-{dataset}")
        for dataset in on
        for name in names
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)


@dataclass(frozen=True)
class Run:
    """A completed query run, with DuckDB access to its input tables and its output (the ``result`` table)."""

    name: str
    data_dir: str
    plan: str
    result: pa.Table

    def sql(self, statement: str) -> pa.Table:
        return run_sql(self.data_dir, statement, result=self.result)

    def rows(self, statement: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.sql(statement).to_pylist()]

    def value(self, statement: str):
        return self.rows(statement)[0][0]


@pytest.fixture(scope="module")
def started(request, spark, wide_spark, sample_data, tmp_path_factory):
    """Run the selected queries concurrently, since they spend most of their time waiting on small Spark jobs."""
    inputs = {
        "generated": (spark, str(sample_data / "sf0.01")),
        "awkward": (
            wide_spark,
            write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables()),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }

    def execute_query(name: str, dataset: str) -> Run:
        session, data_dir = inputs[dataset]
        result_df = QUERIES[name](session, data_dir)
        return Run(name, data_dir, get_physical_plan(result_df), result_df.toArrow())

    selected_cases = [
        item.callspec.params["run"]
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(execute_query, *case)
        for case in dict.fromkeys(selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started) -> Run:
    return started[request.param].result()


@parametrize_queries(*QUERIES_WITH_SQL)
def test_result_matches_reference_sql(run):
    assert_same_table(run.result, run.sql(read_reference_sql(QUERIES[run.name])))


@pytest.mark.parametrize(
    "run", [(name, "awkward") for name in QUERIES], ids=list(QUERIES), indirect=True
)
def test_plan_has_no_cross_join_or_row_wise_python_udf(run):
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in run.plan
    ]


@parametrize_queries("units_by_year_branch")
def test_units_report_is_sorted(run):
    assert (
        run.result.to_pylist()
        == run.sql(read_reference_sql(QUERIES[run.name])).to_pylist()
    )


@parametrize_queries("approx_active_members")
def test_active_member_estimates_are_within_ten_percent(run):
    exact_counts = run.rows(f"""
        SELECT {CATEGORY_SQL} AS category, delivery_no, count(*), count(DISTINCT branch_id), count(DISTINCT dealer_id)
        FROM source_cars WHERE model_id IS NOT NULL
        GROUP BY GROUPING SETS ((category, delivery_no), (category))""")
    assert to_multiset(
        run.result, "model_category", "delivery_no", "row_count"
    ) == to_multiset(row[:3] for row in exact_counts)
    estimates = {row[:2]: row[3:] for row in to_multiset(run.result)}
    for row in exact_counts:
        assert estimates[row[:2]] == pytest.approx(row[3:], rel=0.1, abs=2)


@parametrize_queries("approx_unit_price_quantiles")
def test_price_quantiles_are_within_rank_error_tolerance(run):
    groups = run.rows(f"""
        SELECT {CATEGORY_SQL}, sale_year, list_sort(list(revenue::DOUBLE / units_sold))
        FROM source_cars WHERE revenue > 0 AND units_sold > 0 GROUP BY ALL""")
    group_sizes = to_multiset(
        (category, year, len(prices)) for category, year, prices in groups
    )
    assert (
        to_multiset(run.result, "model_category", "sale_year", "row_count")
        == group_sizes
    )
    estimates = {row[:2]: row[3:] for row in to_multiset(run.result)}
    for category, year, prices in groups:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates[category, year]):
            ranks = [
                rank for rank, price in enumerate(prices, start=1) if price == estimate
            ]
            assert (
                min(abs(rank - quantile * len(prices)) for rank in ranks)
                <= 0.01 * len(prices) + 1
            )


@parametrize_queries("approx_heavy_keys")
def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(run):
    total_rows = run.value("SELECT count(*) FROM source_cars")
    exact_counts = {
        (dimension, key): row_count
        for dimension in ("branch", "dealer", "model")
        for key, row_count in run.rows(
            f"SELECT {dimension}_id, count(*) FROM source_cars GROUP BY 1"
        )
        if key is not None
    }
    estimates = {
        (dimension, key): row_count
        for dimension, key, row_count in to_multiset(run.result)
    }
    assert len(estimates) == run.result.num_rows
    assert {
        member
        for member, row_count in exact_counts.items()
        if row_count >= 0.01 * total_rows
    } <= set(estimates)
    for member, estimate in estimates.items():
        assert exact_counts[member] >= 0.005 * total_rows
        assert abs(estimate - exact_counts[member]) <= 0.005 * total_rows


@parametrize_queries("stratified_audit_sample")
def test_audit_sample_selects_one_percent_per_dealer(run):
    source = run.sql("SELECT * FROM source_cars")
    stratum_sizes = Counter(source["dealer_id"].to_pylist())
    expected_sample_sizes = {
        (dealer, row_count): math.ceil(row_count / 100)
        for dealer, row_count in stratum_sizes.items()
    }
    assert to_multiset(run.result, "dealer_id", "stratum_rows") == expected_sample_sizes
    assert not to_multiset(run.result, *SALES.names) - to_multiset(source, *SALES.names)
    expected_by_year = defaultdict(float)
    for (dealer, year), row_count in to_multiset(
        source, "dealer_id", "sale_year"
    ).items():
        expected_by_year[year] += (
            expected_sample_sizes[dealer, stratum_sizes[dealer]]
            * row_count
            / stratum_sizes[dealer]
        )
    sampled_by_year = Counter(run.result["sale_year"].to_pylist())
    assert all(
        abs(sampled_by_year[year] - row_count) <= 2.5 * math.sqrt(run.result.num_rows)
        for year, row_count in expected_by_year.items()
    )


@parametrize_queries("unit_price_model")
def test_price_model_predicts_finite_positive_price_for_every_incoming_sale(run):
    incoming_sales = run.sql(
        f"""
        SELECT * FROM source_cars WHERE {VALID_DATE_SQL} AND revenue > 0 AND units_sold > 0 AND date_id > {WATERMARK_SQL}"""
    )
    assert to_multiset(run.result, *GRAIN_KEYS, *MEASURES) == to_multiset(
        incoming_sales, *GRAIN_KEYS, *MEASURES
    )
    assert all(
        0 < price < math.inf for price in run.result["predicted_price"].to_pylist()
    )


@parametrize_queries("unit_price_model", on=["generated"])
def test_price_model_outperforms_median_baseline_on_holdout(run):
    median = run.value(
        f"""
        SELECT median(revenue / units_sold) FROM source_cars
        WHERE {VALID_DATE_SQL} AND revenue > 0 AND units_sold > 0 AND date_id <= {WATERMARK_SQL}"""
    )
    model_error, baseline_error = (
        run.value(
            f"SELECT median(abs({prediction} / revenue_per_unit - 1)) FROM result"
        )
        for prediction in ("predicted_price", median)
    )
    assert model_error < baseline_error / 4


@parametrize_queries("category_units_forecast")
def test_forecast_covers_every_month_of_every_trained_category(run):
    expected = run.sql(f"""
        WITH used AS (
            SELECT *, {CATEGORY_SQL} AS category FROM source_cars
            WHERE model_id IS NOT NULL AND units_sold > 0 AND sale_month BETWEEN 1 AND 12
        )
        SELECT category, sale_month, coalesce(sum(units_sold) FILTER (sale_year = 2024), 0)::BIGINT AS actual,
               coalesce(sum(units_sold) FILTER (sale_year = 2023), 0)::BIGINT AS last_year
        FROM (
            SELECT DISTINCT category, unnest(range(1, 13)) AS sale_month
            FROM used WHERE sale_year BETWEEN 2020 AND 2023
        ) LEFT JOIN used USING (category, sale_month)
        GROUP BY ALL""")
    assert to_multiset(
        run.result, "model_category", "sale_month", "actual_units", "last_year_units"
    ) == to_multiset(expected)
    assert all(
        0 <= units < math.inf for units in run.result["forecast_units"].to_pylist()
    )


@parametrize_queries("category_units_forecast", on=["generated"])
def test_forecast_outperforms_seasonal_naive_baseline(run):
    error_ratio_sql = "sum(abs(forecast_units - actual_units)) / sum(abs(last_year_units - actual_units))"
    assert run.value(f"SELECT {error_ratio_sql} FROM result") < 0.9


def dealer_profiles(run: Run) -> np.ndarray:
    """Return a dealer-by-category matrix of sale counts, with dealers in result order."""
    counts = to_multiset(
        run.sql(
            f"SELECT dealer_id, {CATEGORY_SQL} FROM source_cars WHERE dealer_id || model_id IS NOT NULL"
        )
    )
    dealers = run.result["dealer_id"].to_pylist()
    assert sorted(dealers) == sorted({dealer for dealer, _ in counts})
    categories = sorted({category for _, category in counts})
    matrix = [
        [counts[dealer, category] for category in categories] for dealer in dealers
    ]
    return np.array(matrix).reshape(len(dealers), len(categories))


@parametrize_queries("dealer_segments")
def test_segment_centroid_distances_are_exact(run):
    counts = dealer_profiles(run)
    segments = run.result["segment"].to_numpy()
    assert run.result["row_count"].to_pylist() == counts.sum(axis=1).tolist()
    assert set(segments) <= set(range(6))
    shares = counts / counts.sum(axis=1, keepdims=True)
    distances = [
        np.linalg.norm(vector - shares[segments == segment].mean(axis=0))
        for vector, segment in zip(shares, segments)
    ]
    assert run.result["distance"].to_pylist() == pytest.approx(distances, abs=1e-9)
    assert len(
        {(*vector, segment) for vector, segment in zip(shares, segments)}
    ) == len({tuple(vector) for vector in shares})


@parametrize_queries("dealer_segments", on=["generated"])
def test_six_segments_fit_better_than_one(run):
    counts = dealer_profiles(run)
    shares = counts / counts.sum(axis=1, keepdims=True)
    assert (
        run.value("SELECT sum(distance ** 2) FROM result")
        < 0.8 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


BRANCH_MODEL_PAIRS_SQL = f"SELECT DISTINCT branch_id, model_id FROM source_cars WHERE {VALID_DATE_SQL} AND branch_id || model_id IS NOT NULL"


@parametrize_queries("model_recommendations")
def test_recommends_up_to_five_unsold_models_per_branch(run):
    train_pairs = set(
        run.rows(f"{BRANCH_MODEL_PAIRS_SQL} AND date_id <= {WATERMARK_SQL}")
    )
    models = {model for _, model in train_pairs}
    recommendations = defaultdict(list)
    for branch, *recommendation in run.rows(
        "SELECT branch_id, place, model_id, score FROM result ORDER BY place"
    ):
        recommendations[branch].append(recommendation)
    assert set(recommendations) <= {branch for branch, _ in train_pairs}
    for branch in {branch for branch, _ in train_pairs}:
        unsold_models = {
            model for model in models if (branch, model) not in train_pairs
        }
        ranks, recommended_models, scores = (
            [row[index] for row in recommendations[branch]] for index in range(3)
        )
        assert ranks == list(range(1, min(5, len(unsold_models)) + 1))
        assert len(set(recommended_models) & unsold_models) == len(recommended_models)
        assert scores == sorted(scores, reverse=True)


@parametrize_queries("model_recommendations", on=["generated"])
def test_recommendations_outperform_popularity_baseline_on_holdout(run):
    train_pairs, holdout_pairs = (
        set(run.rows(f"{BRANCH_MODEL_PAIRS_SQL} AND date_id {op} {WATERMARK_SQL}"))
        for op in ("<=", ">")
    )
    branch_counts = Counter(model for _, model in train_pairs)
    ranked_models = sorted(
        branch_counts, key=lambda model: (-branch_counts[model], model)
    )
    baseline_pairs = {
        (branch, model)
        for branch in {branch for branch, _ in train_pairs}
        for model in [
            model for model in ranked_models if (branch, model) not in train_pairs
        ][:5]
    }
    assert (
        len(set(to_multiset(run.result, "branch_id", "model_id")) & holdout_pairs)
        >= 2 * len(baseline_pairs & holdout_pairs)
        > 0
    )


@parametrize_queries("branch_dormancy_risk")
def test_every_branch_with_history_has_risk_score(run):
    expected = run.sql(f"""
        SELECT branch_id, count(*) FILTER (is_history) AS history_rows, max(date_id) FILTER (is_history) AS newest,
               bool_and(is_history) AS dormant
        FROM (SELECT *, date_id <= {WATERMARK_SQL} AS is_history FROM source_cars WHERE branch_id IS NOT NULL AND {VALID_DATE_SQL})
        GROUP BY branch_id HAVING history_rows > 0""")
    assert to_multiset(
        run.result, "branch_id", "history_rows", "last_date_id", "went_dormant"
    ) == to_multiset(expected)
    assert all(0 <= risk <= 1 for risk in run.result["risk"].to_pylist())


@parametrize_queries("branch_dormancy_risk", on=["generated"])
def test_dormancy_risk_auc_exceeds_threshold(run):
    auc_sql = "avg((sign(silent.risk - other.risk) + 1) / 2)"
    pairs_sql = "result silent, result other WHERE silent.went_dormant AND NOT other.went_dormant"
    assert run.value(f"SELECT {auc_sql} FROM {pairs_sql}") > 0.85


@parametrize_queries("dealer_master_resolution")
def test_every_dealer_code_belongs_to_one_master_record(run):
    expected_counts = run.sql("""
        SELECT dealer_id, sum(sales)::BIGINT AS sales
        FROM (SELECT dealer_id, 1 AS sales FROM source_cars UNION ALL SELECT dealer_id, 0 FROM stored_dealer)
        WHERE dealer_id IS NOT NULL GROUP BY dealer_id""")
    assert to_multiset(run.result, "dealer_id", "source_rows") == to_multiset(
        expected_counts
    )
    assert not run.rows("""
        SELECT master_dealer_id FROM result GROUP BY master_dealer_id
        HAVING count(*) FILTER (matched_by = 'master' AND dealer_id = master_dealer_id) <> 1
            OR min(group_size) <> count(*) OR count(DISTINCT master_name) > 1""")
    assert not run.rows(
        """
        SELECT 1 FROM result GROUP BY upper(trim(dealer_id)) HAVING count(DISTINCT master_dealer_id) > 1"""
    )
