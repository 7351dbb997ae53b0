"""Rating table loaders shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators.ratings import distinct_pairs, prepare_ratings
from corate.sources.tables import read_table


def load_training_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest valid training rating for each (user, business) pair."""
    return prepare_ratings(
        read_table(spark, sf_dir, "ratings_train"), order_by="rating_id"
    )


def load_training_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct (user, business) training pairs, including those with invalid stars."""
    return distinct_pairs(read_table(spark, sf_dir, "ratings_train"))


def load_training_and_validation(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned training ratings and the raw validation rows."""
    return load_training_ratings(spark, sf_dir), read_table(
        spark, sf_dir, "ratings_val"
    )
