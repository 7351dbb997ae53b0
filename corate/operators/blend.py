"""Linear blending of several predictors, fitted on held-out ratings."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from corate.functions.scalars import double, aliased_columns, root_mean_square
from corate.operators.matrix import Ratings
from corate.operators.predict import ITEM_CF, USER_CF, PredictionRequests
from corate.operators.ratings import IS_VALID_RATING, RATING_KEYS
from corate.plans.scratch import materialize_with_metrics


def blend_predictions(
    ratings: Ratings, ground_truth: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge blend of the user-based and item-based predictions and the business mean."""
    requests = PredictionRequests(
        ratings,
        ground_truth.where(IS_VALID_RATING).select(*RATING_KEYS, "stars"),
        anonymous=True,
    )
    examples = requests.predict_each(
        {"user_cf": USER_CF, "item_cf": ITEM_CF}
    ).selectExpr(
        "stars",
        "user_cf",
        "item_cf",
        f"coalesce(business_mean, {double(requests.matrix.mean)}) AS business_mean",
    )
    return ridge_blend(examples, ["user_cf", "item_cf", "business_mean"], penalty)


def ridge_blend(
    examples: DataFrame, features: Sequence[str], penalty: float
) -> DataFrame:
    """Fit ridge regression on ``stars``; return (term, coefficient, rmse_alone, blend_rmse, n).

    The intercept is not penalised and the features are not scaled. Spark aggregates the examples
    into a covariance matrix, and only that small system is solved on the driver.
    """
    columns = [*features, "stars"]
    covariances = (
        f"array({', '.join(f'covar_pop({a}, {b})' for b in columns)})" for a in features
    )
    examples, moments = materialize_with_metrics(
        examples.select(*columns).dropna(),
        n="count(*)",
        means=f"array({', '.join(f'avg({name})' for name in columns)})",
        covariances=f"array({', '.join(covariances)})",
    )
    intercept, weights = None, [None] * len(features)
    if moments["n"]:
        scatter = moments["n"] * np.array(moments["covariances"])
        means = moments["means"]
        weights = np.linalg.solve(
            scatter[:, :-1] + penalty * np.eye(len(features)), scatter[:, -1]
        )
        intercept = means[-1] - weights @ means[:-1]

    products = (f"{double(weight)} * {name}" for name, weight in zip(features, weights))
    blend_expr = " + ".join([double(intercept), *products])
    terms = [f"'intercept', {double(intercept)}, double(NULL)"] + [
        f"'{name}', {double(weight)}, {name}" for name, weight in zip(features, weights)
    ]
    error_exprs = {name: root_mean_square(f"stars - {name}") for name in features}
    error_exprs |= {
        "blend_rmse": root_mean_square(f"stars - ({blend_expr})"),
        "n": "count(*)",
    }
    return examples.agg(*aliased_columns(error_exprs)).selectExpr(
        f"stack({len(terms)}, {', '.join(terms)}) AS (term, coefficient, rmse_alone)",
        "blend_rmse",
        "n",
    )
