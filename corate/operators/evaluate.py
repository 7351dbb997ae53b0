"""Evaluation of predictions, similar pairs and top-k recommendations against ground truth.

Held-out rows are evaluated if they have both ids and finite stars. Duplicate rows each count.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from corate.functions.measures import EPSILON
from corate.functions.scalars import (
    round_to_billionths,
    double,
    is_finite,
    aliased_columns,
    root_mean_square,
)
from corate.operators.listed_pairs import unordered_pairs
from corate.operators.matrix import IS_WARM, RatingMatrix, Ratings
from corate.operators.overlap import ID_PAIR_COLUMNS
from corate.operators.ratings import (
    HAS_IDS,
    IS_VALID_RATING,
    RATING_KEYS,
    distinct_pairs,
)
from corate.plans.scratch import materialize
from corate.plans.skew import prefilter_by_keys

ERROR = "stars - prediction"


def join_ground_truth(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Join valid held-out rows to ``predictions``, which must be unique per user and business."""
    return (
        ground_truth.where(IS_VALID_RATING)
        .select(*RATING_KEYS, "stars")
        .join(predictions, RATING_KEYS)
    )


def prediction_errors(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Join held-out rows to their predictions and add ``squared_error``."""
    squared_error = f"pow({ERROR}, 2)"
    joined = join_ground_truth(predictions, ground_truth)
    return joined.selectExpr(
        "*", f"IF({squared_error} < {EPSILON}, 0D, {squared_error}) AS squared_error"
    )


def rmse(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row of (rmse, n) over the held-out rows that have a prediction."""
    metric_exprs = {"rmse": root_mean_square(ERROR), "n": "count(prediction)"}
    return join_ground_truth(predictions, ground_truth).agg(
        *aliased_columns(metric_exprs)
    )


def rmse_by_basis(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return (basis, n, rmse, mae) for each basis present, plus an overall ``all`` row."""
    sum_exprs = {
        "n": "count(*)",
        "squares": f"sum(pow({ERROR}, 2))",
        "misses": f"sum(abs({ERROR}))",
    }
    basis_totals = (
        join_ground_truth(predictions, ground_truth)
        .groupBy("basis")
        .agg(*aliased_columns(sum_exprs))
    )
    default_row = basis_totals.sparkSession.sql("SELECT 'all' AS basis, 0L AS n")
    metric_exprs = {
        "n": "sum(n)",
        "rmse": "sqrt(try_divide(sum(squares), sum(n)))",
        "mae": "try_divide(sum(misses), sum(n))",
    }
    return (
        basis_totals.selectExpr("explode(array(basis, 'all')) AS basis", *sum_exprs)
        .unionByName(default_row, allowMissingColumns=True)
        .groupBy("basis")
        .agg(*aliased_columns(metric_exprs))
    )


def error_histogram(
    predictions: DataFrame, ground_truth: DataFrame, max_band: int = 4
) -> DataFrame:
    """Return count and mean prediction by ``stars`` and ``error_band`` (floored absolute error)."""
    band = (
        f"int(least(floor({round_to_billionths(f'abs({ERROR})')} / 1e9), {max_band}))"
    )
    return (
        join_ground_truth(predictions, ground_truth)
        .groupBy(
            "stars",
            *aliased_columns({"error_band": f"IF(prediction IS NULL, NULL, {band})"}),
        )
        .agg(*aliased_columns({"n": "count(*)", "mean_prediction": "avg(prediction)"}))
    )


def error_quantiles(errors: DataFrame, group_column: str) -> DataFrame:
    """Return the row count and approximate p50, p90 and p99 absolute error per group."""
    quantiles = f"percentile_approx(abs({ERROR}), array(0.5, 0.9, 0.99))"
    return (
        errors.groupBy(group_column)
        .agg(*aliased_columns({"n": "count(*)", "at": quantiles}))
        .selectExpr(group_column, "n", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )


def validation_coverage(ratings: Ratings, validation: DataFrame) -> DataFrame:
    """Count validation rows, rows with stars and distinct pairs by training coverage status."""
    matrix = RatingMatrix.of(ratings)
    count_exprs = {
        "n_rows": "count(*)",
        "n_with_stars": f"count_if({is_finite('stars')})",
    }
    pairs = validation.groupBy(*RATING_KEYS).agg(*aliased_columns(count_exprs))
    status = f"""CASE
        WHEN stars IS NOT NULL THEN 'already_rated'
        WHEN {IS_WARM} THEN 'warm'
        WHEN user IS NOT NULL THEN 'cold_item'
        WHEN business IS NOT NULL THEN 'cold_user'
        ELSE 'cold_both' END"""
    valid_pairs = matrix.locate(
        pairs.where(HAS_IDS).join(matrix.ratings, RATING_KEYS, "left")
    )
    invalid_pairs = pairs.where(f"NOT ({HAS_IDS})")
    return (
        valid_pairs.selectExpr(f"{status} AS status", *count_exprs)
        .unionByName(invalid_pairs.selectExpr("'missing_id' AS status", *count_exprs))
        .groupBy("status")
        .agg(
            *aliased_columns(
                {name: f"sum({name})" for name in count_exprs} | {"n_pairs": "count(*)"}
            )
        )
    )


def pair_quality(predicted: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row with the precision and recall of predicted business pairs, ignoring order."""
    predicted_pairs = unordered_pairs(predicted, "business").selectExpr(
        "*", "true AS is_found"
    )
    true_pairs = unordered_pairs(ground_truth, "business").selectExpr(
        "*", "true AS is_true"
    )
    count_exprs = {
        "n_truth": "count(is_true)",
        "n_found": "count(is_found)",
        "n_matched": "count_if(is_true AND is_found)",
    }
    return (
        predicted_pairs.join(true_pairs, ID_PAIR_COLUMNS, "full")
        .agg(*aliased_columns(count_exprs))
        .selectExpr(
            "*",
            "try_divide(n_matched, n_found) AS pair_precision",
            "try_divide(n_matched, n_truth) AS pair_recall",
        )
    )


def relevant_pairs(
    ratings: Ratings, ground_truth: DataFrame, min_stars: float = 4.0
) -> DataFrame:
    """Return known users' held-out pairs rated at least ``min_stars`` and not seen in training."""
    matrix = RatingMatrix.of(ratings)
    positives = ground_truth.where(
        f"{IS_VALID_RATING} AND stars >= {double(min_stars)}"
    )
    rated = prefilter_by_keys(matrix.ratings, positives, *RATING_KEYS)
    unrated = distinct_pairs(positives).join(rated, RATING_KEYS, "left_anti")
    return matrix.hot.join(
        unrated, matrix.lookup("user"), "user_id", "left_semi"
    ).select(*RATING_KEYS)


def ranking_quality(
    recommendations: DataFrame, relevant: DataFrame, k: int = 10
) -> DataFrame:
    """Return one row of precision, recall and NDCG at ``k``, averaged over users in ``relevant``.

    Users without recommendations score 0. ``n_businesses`` counts the distinct businesses in the
    evaluated users' top-k lists.
    """
    users = relevant.groupBy("user_id").agg(
        *aliased_columns({"n_relevant": "count(*)"})
    )
    top_k = materialize(
        recommendations.where(f"rank_no <= {k}").join(users, "user_id", "left_semi")
    )
    hits = (
        prefilter_by_keys(top_k, relevant, *RATING_KEYS)
        .join(relevant, RATING_KEYS)
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                {"n_hits": "count(*)", "gain": "sum(1 / log2(rank_no + 1))"}
            )
        )
    )
    ideal_gains = ", ".join(
        map(double, accumulate(1 / math.log2(n + 2) for n in range(k)))
    )
    metric_exprs = {
        "n_users": "count(*)",
        f"precision_at_{k}": f"avg(n_hits / {k})",
        f"recall_at_{k}": "avg(n_hits / n_relevant)",
        f"ndcg_at_{k}": f"avg(gain / array({ideal_gains})[least(n_relevant, {k}) - 1])",
    }
    n_businesses = top_k.selectExpr("count(DISTINCT business_id)").scalar()
    scores = (
        users.join(hits, "user_id", "left")
        .fillna(0)
        .agg(*aliased_columns(metric_exprs))
    )
    return scores.select("*", n_businesses.alias("n_businesses"))
