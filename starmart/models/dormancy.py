"""Predict the risk that a branch reports no sales in the next load.

A logistic regression is trained on branch features as of a cutoff one horizon before the end of the sales history.
Branches with no sales after the cutoff are labelled dormant. The model is then applied to current features.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import to_date_code, day_number, has_valid_date
from starmart.operators.ordering import get_max_value
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize_with_metrics

_MODEL_FILE = "dormancy.json"

_FEATURES = {
    "idle_days": "log1p(idle_days)",
    "sales_rate": "ln(sales_per_day)",
    "missed_sales": "log1p(idle_days * sales_per_day)",
    "recent_sales": "log1p(recent_rows)",
}

# Fallback for single-class training data: risk increases with the expected sales missed while idle.
_DEFAULT_MODEL = {"intercept": -1.0, "weights": {"missed_sales": 1.0}}


def select_branch_days(sales: DataFrame) -> DataFrame:
    """Select the branch, date code and day number of sales with a non-null branch and a valid date."""
    valid_sales = sales.filter(F.isnotnull("branch_id") & has_valid_date())
    return valid_sales.select("branch_id", "date_id", day_number().alias("day"))


def train_dormancy_model(
    history: DataFrame, model_dir: Folder, horizon_days: int = 180
) -> None:
    """Fit the model on ``history``, the output of ``select_branch_days``, and save it to ``model_dir``."""
    as_of_day = get_max_value(history, "day", default=0)
    examples, label_range = materialize_with_metrics(
        _compute_activity_features(
            history, as_of_day - horizon_days, horizon_days
        ).selectExpr(
            f"array({', '.join(_FEATURES.values())}) AS features",
            "double(later_rows = 0) AS label",
        ),
        lowest="min(label)",
        highest="max(label)",
    )
    params = _DEFAULT_MODEL
    if label_range["lowest"] != label_range["highest"]:
        training_data = examples.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(regParam=0.01, maxIter=15, tol=1e-4).fit(
            training_data
        )
        params = {
            "intercept": model.intercept,
            "weights": dict(zip(_FEATURES, model.coefficients.toArray().tolist())),
        }
    model_dir.write_json(
        _MODEL_FILE, params | {"today": as_of_day, "horizon_days": horizon_days}
    )


def predict_dormancy_risk(history: DataFrame, model_dir: Folder) -> DataFrame:
    """Return each branch's row count and last date code in ``history``, with its ``risk`` from the saved model."""
    params = model_dir.read_json(_MODEL_FILE)
    weighted_terms = "".join(
        f" + {weight}D * {_FEATURES[name]}"
        for name, weight in params["weights"].items()
    )
    return _compute_activity_features(
        history, params["today"], params["horizon_days"]
    ).select(
        "branch_id",
        "history_rows",
        to_date_code("last_day").alias("last_date_id"),
        F.expr(f"1 / (1 + exp(-({params['intercept']}D{weighted_terms}))) AS risk"),
    )


def with_outcome(predictions: DataFrame, holdout_sales: DataFrame) -> DataFrame:
    """Add ``went_dormant``, which is true if the branch has no rows in ``holdout_sales``."""
    active_branches = holdout_sales.selectExpr(
        "branch_id", "true AS is_active"
    ).distinct()
    return predictions.join(active_branches, "branch_id", "left").selectExpr(
        "branch_id",
        "history_rows",
        "last_date_id",
        "is_active IS NULL AS went_dormant",
        "risk",
    )


def rightly_ordered_share(outcomes: DataFrame) -> float:
    """Return the ROC AUC: the probability that a dormant branch ranks above an active one, counting ties as half."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return evaluator.evaluate(
        outcomes.selectExpr("risk", "double(went_dormant) AS label")
    )


def _compute_activity_features(
    history: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Compute point-in-time features and the subsequent row count for each branch with sales by ``as_of_day``."""
    observed_day = f"IF(day <= {as_of_day}, day, NULL)"
    return (
        history.groupBy("branch_id")
        .agg(
            F.expr(f"count({observed_day}) AS history_rows"),
            F.expr(f"min({observed_day}) AS first_day"),
            F.expr(f"max({observed_day}) AS last_day"),
            F.expr(
                f"count_if({observed_day} > {as_of_day - horizon_days}) AS recent_rows"
            ),
            F.expr(f"count_if(day > {as_of_day}) AS later_rows"),
        )
        .filter("history_rows > 0")
        .selectExpr(
            "*",
            f"{as_of_day} - last_day AS idle_days",
            f"history_rows / (last_day - first_day + {horizon_days}) AS sales_per_day",
        )
    )
