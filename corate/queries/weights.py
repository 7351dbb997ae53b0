"""Co-ratings and neighbor weights, for listed pairs and for full similarity models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corate.operators import listed_pairs, weights
from corate.operators.ratings import AXES
from corate.plans.concurrency import parallel_map
from corate.queries import sql_parts as sql
from corate.queries.inputs import load_training_ratings
from corate.sources.tables import read_table

_LISTED_PAIRS = f"""{sql.RATINGS},
entries AS (
    SELECT 'user' AS axis, u AS id, b AS shared_id, s FROM ratings
    UNION ALL SELECT 'business', b, u, s FROM ratings),
listed AS (
    SELECT DISTINCT axis, least(one, two) AS id_1, greatest(one, two) AS id_2
    FROM (SELECT 'user' AS axis, user_id_1 AS one, user_id_2 AS two FROM user_pairs
          UNION ALL SELECT 'business', business_id_1, business_id_2 FROM business_pairs)
    WHERE one IS NOT NULL AND two IS NOT NULL)"""

_CO_RATINGS_JOIN = """listed p JOIN entries x ON x.axis = p.axis AND x.id = id_1
JOIN entries y ON y.axis = p.axis AND y.id = id_2 AND y.shared_id = x.shared_id"""

CO_RATINGS_SQL = f"""WITH {_LISTED_PAIRS}
SELECT p.*, x.shared_id, x.s AS stars_1, y.s AS stars_2 FROM {_CO_RATINGS_JOIN}"""


def co_ratings_for_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the co-ratings of each listed user pair and business pair."""
    return _compare_listed_pairs(spark, sf_dir, listed_pairs.co_ratings)


LISTED_PEARSON_SQL = f"""WITH {_LISTED_PAIRS}
SELECT p.*, count(*) AS n_common, {sql.PEARSON_WEIGHT} AS weight
FROM {_CO_RATINGS_JOIN} GROUP BY p.axis, id_1, id_2"""


def pearson_for_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson weight of each listed user pair and business pair."""
    return _compare_listed_pairs(spark, sf_dir, listed_pairs.pearson_for_pairs)


USER_PEARSON_SQL = f"""WITH {sql.RATINGS}, {sql.pearson_cte("pairs", "ratings", "u")}
SELECT id_1 AS user_id_1, id_2 AS user_id_2, n_common, weight
FROM pairs WHERE id_1 < id_2 AND n_common >= 2"""


def user_pearson_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Pearson weights for all user pairs with at least two businesses in common."""
    return weights.user_pearson_weights(load_training_ratings(spark, sf_dir))


ITEM_PEARSON_SQL = f"""WITH {sql.RATINGS}, {sql.pearson_cte("pairs", "ratings")}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, n_common, weight
FROM pairs WHERE id_1 < id_2"""


def item_pearson_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Pearson weights for all business pairs with at least one rater in common."""
    return weights.item_pearson_weights(load_training_ratings(spark, sf_dir))


ITEM_JACCARD_SQL = f"""WITH {sql.RATINGS}, {sql.jaccard_cte("pairs", "ratings")}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, n_common, weight
FROM pairs WHERE id_1 < id_2 AND weight >= 3 / 5"""


def item_jaccard_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weights for business pairs whose rater sets have Jaccard similarity >= 0.6."""
    return weights.item_jaccard_weights(load_training_ratings(spark, sf_dir))


def _compare_listed_pairs(
    spark: SparkSession,
    sf_dir: str,
    compare: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    ratings_df = load_training_ratings(spark, sf_dir)

    def compare_axis_pairs(axis: str) -> DataFrame:
        pairs_df = read_table(spark, sf_dir, f"{axis}_pairs")
        return compare(ratings_df, pairs_df, axis).selectExpr(f"'{axis}' AS axis", "*")

    user_pairs_df, business_pairs_df = parallel_map(compare_axis_pairs, AXES)
    return user_pairs_df.union(business_pairs_df)
