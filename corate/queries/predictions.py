"""Predictions for the pairs in ``ratings_val``, and recommendations for every user."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators import bias, predict, recommend
from corate.queries import sql_parts as sql
from corate.queries.inputs import load_training_and_validation, load_training_ratings

_INPUTS = f"{sql.RATINGS}, {sql.HELD_OUT}, {sql.REQUEST_STATS}"

FALLBACK_PREDICTIONS_SQL = f"""WITH {_INPUTS}
SELECT u AS user_id, b AS business_id, fallback AS prediction,
       CASE WHEN user_mean IS NOT NULL THEN 'user_mean'
            WHEN business_mean IS NOT NULL THEN 'business_mean' ELSE 'global_mean' END AS basis
FROM known"""


def predict_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict from mean ratings only, as a baseline for the other methods."""
    return predict.predict_fallback(*load_training_and_validation(spark, sf_dir))


_BIAS_STEPS = ",".join(
    f"""
businesses_{step + 1} AS MATERIALIZED (
    SELECT b, sum(excess - bias) / (count(*) + 10) AS bias
    FROM centered JOIN users_{step} USING (u) GROUP BY b),
users_{step + 1} AS MATERIALIZED (
    SELECT u, sum(excess - bias) / (count(*) + 15) AS bias
    FROM centered JOIN businesses_{step + 1} USING (b) GROUP BY u)"""
    for step in range(10)
)

BIAS_PREDICTIONS_SQL = f"""WITH {_INPUTS},
centered AS MATERIALIZED (SELECT u, b, s - avg(s) OVER () AS excess FROM ratings),
users_0 AS (SELECT DISTINCT u, 0 AS bias FROM ratings), {_BIAS_STEPS}
SELECT u AS user_id, b AS business_id, coalesce(x.bias, 0) AS user_bias,
       coalesce(y.bias, 0) AS business_bias, global_mean + user_bias + business_bias AS prediction
FROM known LEFT JOIN users_10 x USING (u) LEFT JOIN businesses_10 y USING (b)"""


def bias_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict from the global mean plus regularized user and business biases."""
    return bias.predict_with_biases(*load_training_and_validation(spark, sf_dir))


TOP_NEIGHBOR_PREDICTIONS_SQL = f"""WITH {_INPUTS}, {sql.USER_CF},
best AS (
    FROM user_cf_votes WHERE neighbor != u AND weight > 0
    QUALIFY row_number() OVER (
        PARTITION BY u, b ORDER BY round(weight, 9) DESC, n_common DESC, neighbor) <= 20)
SELECT u AS user_id, b AS business_id,
       coalesce(user_mean + sum(weight * vote) / sum(weight), fallback) AS prediction,
       count(neighbor)::INT AS n_neighbors
FROM known LEFT JOIN best USING (u, b) GROUP BY u, b, user_mean, fallback"""


def predict_user_cf_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict with user-based collaborative filtering, using the top 20 neighbors per request."""
    return predict.predict_user_cf_top_k(*load_training_and_validation(spark, sf_dir))


PREDICTION_REASONS_SQL = f"""WITH {_INPUTS}, {sql.ITEM_CF}
SELECT u AS user_id, b AS business_id,
       (row_number() OVER (PARTITION BY u, b
           ORDER BY round(weight, 9) DESC, n_common DESC, neighbor))::INT AS rank_no,
       neighbor AS neighbor_id, vote AS stars, n_common, weight,
       weight / sum(weight) OVER (PARTITION BY u, b) AS weight_share
FROM item_cf_votes WHERE weight > 0 QUALIFY rank_no <= 3"""


def explain_item_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user's three highest-weighted ratings for each item-based prediction."""
    return predict.explain_item_predictions(
        *load_training_and_validation(spark, sf_dir)
    )


_TOP_TEN_UNRATED = """lists AS (
    SELECT u AS user_id,
           (row_number() OVER (PARTITION BY u ORDER BY round(score, 9) DESC, b))::INT AS rank_no,
           b AS business_id, score, n_sources
    FROM scored ANTI JOIN ratings USING (u, b) QUALIFY rank_no <= 10)"""

ITEM_NEIGHBOR_LISTS_SQL = f"""WITH {sql.RATINGS}, {sql.jaccard_cte("pairs", "ratings")},
best AS (
    FROM pairs WHERE id_1 != id_2
    QUALIFY row_number() OVER (PARTITION BY id_1 ORDER BY weight DESC, id_2) <= 20),
scored AS (
    SELECT u, id_2 AS b, sum(weight * s) AS score, count(*) AS n_sources
    FROM ratings JOIN best ON id_1 = ratings.b GROUP BY u, id_2),
{_TOP_TEN_UNRATED}
SELECT * FROM lists"""


def recommend_by_item_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unrated businesses per user from the nearest neighbors of those they rated."""
    return recommend.recommend_by_item_neighbors(load_training_ratings(spark, sf_dir))


USER_NEIGHBOR_LISTS_SQL = f"""WITH {sql.RATINGS}, {sql.pearson_cte("pairs", "ratings", "u")},
means AS (SELECT u, avg(s) AS m FROM ratings GROUP BY u),
best AS (
    FROM pairs WHERE id_1 != id_2 AND round(weight, 9) > 1
    QUALIFY row_number() OVER (
        PARTITION BY id_1 ORDER BY round(weight, 9) DESC, n_common DESC, id_2) <= 20),
scored AS (
    SELECT id_1 AS u, b, own.m + sum(weight * (s - other.m)) / sum(weight) AS score,
           count(*) AS n_sources
    FROM best JOIN ratings r ON r.u = id_2
    JOIN means own ON own.u = id_1 JOIN means other ON other.u = id_2 GROUP BY id_1, b, own.m),
{_TOP_TEN_UNRATED}
SELECT * FROM lists"""


def recommend_by_user_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unrated businesses per user from the ratings of the most similar users."""
    return recommend.recommend_by_user_neighbors(load_training_ratings(spark, sf_dir))
