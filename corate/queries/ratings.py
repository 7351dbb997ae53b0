"""Queries that clean, encode, list and profile the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from corate.jobs.load_ratings import read_coded_ratings, write_coded_ratings
from corate.operators import dictionary, graph, listings, ratings
from corate.plans.scratch import new_output_path
from corate.queries import sql_parts as sql
from corate.queries.inputs import load_training_raters, load_training_ratings
from corate.sources.tables import read_table

_ENTRIES = f"""{sql.RATINGS},
entries AS (
    SELECT 'user' AS axis, u AS id, b AS other, s FROM ratings
    UNION ALL SELECT 'business', b, u, s FROM ratings)"""

LATEST_RATINGS_SQL = f"""WITH {sql.RATINGS}
SELECT u AS user_id, b AS business_id, s AS stars, rating_id, n_versions FROM ratings"""


def prepare_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest valid rating and the version count for each (user, business) pair."""
    return load_training_ratings(spark, sf_dir)


ID_CODES_SQL = """WITH mentions AS (
    SELECT user_id, business_id, true AS trained FROM ratings_train
    UNION ALL SELECT user_id, business_id, false FROM ratings_val),
ids AS (
    SELECT 'user' AS axis, user_id AS id, trained FROM mentions
    UNION ALL SELECT 'business', business_id, trained FROM mentions)
SELECT axis, id, (row_number() OVER (PARTITION BY axis ORDER BY id) - 1)::INT AS code,
       bool_or(trained) AS in_train, bool_or(NOT trained) AS in_val
FROM ids WHERE id IS NOT NULL GROUP BY axis, id"""


def id_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return dense integer codes for all training and validation users and businesses."""
    tables = {
        name: read_table(spark, sf_dir, f"ratings_{name}") for name in ("train", "val")
    }
    output_path = new_output_path(spark, "dictionary")
    dictionary.build_id_dictionary(tables).write.parquet(output_path)
    return spark.read.parquet(output_path)


CODED_RATINGS_SQL = f"""WITH {sql.RATINGS}
SELECT u AS user_id, b AS business_id, (dense_rank() OVER (ORDER BY u) - 1)::INT AS user_code,
       (dense_rank() OVER (ORDER BY b) - 1)::INT AS business_code, s AS stars
FROM ratings"""


def recode_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ratings with integer-encoded IDs for model fitting, then read and decode them."""
    output_path = new_output_path(spark, "coded")
    write_coded_ratings(load_training_ratings(spark, sf_dir), output_path)
    return read_coded_ratings(spark, output_path)


BASKETS_SQL = f"""SELECT dataset, user_id, list(business_id ORDER BY business_id) AS businesses,
       count(*) AS n_businesses
FROM (SELECT 'train' AS dataset, user_id, business_id FROM ratings_train
      UNION SELECT 'val', user_id, business_id FROM ratings_val)
WHERE {sql.HAS_IDS} GROUP BY ALL"""


def user_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each user's rated businesses (training) and businesses to score (validation)."""
    train_df, val_df = (
        listings.user_baskets(read_table(spark, sf_dir, f"ratings_{name}")).selectExpr(
            f"'{name}' AS dataset", "*"
        )
        for name in ("train", "val")
    )
    return train_df.union(val_df)


BASKET_PAGES_SQL = f"""WITH rated AS (
    SELECT 'train' AS dataset, user_id, business_id FROM ratings_train
    UNION SELECT 'val', user_id, business_id FROM ratings_val
    UNION SELECT 'imported', user_id, business_id FROM ratings_imported)
SELECT dataset, user_id, page_no, list(business_id ORDER BY business_id) AS businesses, n_businesses
FROM (SELECT *, ((row_number() OVER (basket ORDER BY business_id) - 1) // 1000)::INT AS page_no,
             count(*) OVER basket AS n_businesses
      FROM rated WHERE {sql.HAS_IDS} WINDOW basket AS (PARTITION BY dataset, user_id))
GROUP BY ALL"""


def user_baskets_paged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each user's businesses in all three rating tables, paginated to limit row size."""
    train_df, val_df, imported_df = (
        listings.user_basket_pages(
            read_table(spark, sf_dir, f"ratings_{name}")
        ).selectExpr(f"'{name}' AS dataset", "*")
        for name in ("train", "val", "imported")
    )
    return train_df.union(val_df).union(imported_df)


RATER_PAGES_SQL = f"""WITH {sql.RATERS}
SELECT b AS business_id, page_no, list(u ORDER BY u) AS users, n_users
FROM (SELECT *, ((row_number() OVER (PARTITION BY b ORDER BY u) - 1) // 1000)::INT AS page_no,
             count(*) OVER (PARTITION BY b) AS n_users FROM raters)
GROUP BY ALL"""


def business_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the users who rated each business, paginated to limit row size."""
    return listings.business_raters(read_table(spark, sf_dir, "ratings_train"))


VECTOR_PAGES_SQL = f"""WITH {_ENTRIES}
SELECT axis, id, (place // 1000)::INT AS page_no, list(other ORDER BY other) AS other_ids,
       list(s ORDER BY other) AS stars
FROM (SELECT *, row_number() OVER (PARTITION BY axis, id ORDER BY other) - 1 AS place FROM entries)
GROUP BY ALL"""


def rating_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rating matrix as paginated sparse vectors, one per user and one per business."""
    return listings.rating_vectors(load_training_ratings(spark, sf_dir))


MEAN_RATINGS_SQL = f"""WITH {_ENTRIES}
SELECT axis, id, avg(s) AS mean_stars, count(*) AS n_ratings FROM entries GROUP BY ALL"""


def mean_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean rating and rating count for each user and each business."""
    return ratings.mean_ratings(load_training_ratings(spark, sf_dir))


DEGREE_CLASSES_SQL = f"""WITH {_ENTRIES}
SELECT axis, pow(2, floor(log2(d)))::BIGINT AS min_degree, count(*) AS n_ids,
       sum(d)::BIGINT AS n_ratings, max(d) AS max_degree,
       sum(d * (d - 1) // 2)::BIGINT AS n_co_ratings,
       sum(d) / (SELECT count(*) FROM ratings) AS rating_share
FROM (SELECT axis, id, count(*) AS d FROM entries GROUP BY ALL) GROUP BY axis, min_degree"""


def rating_matrix_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the rating matrix's sparsity, skew and co-rating pair counts by degree bucket."""
    return ratings.matrix_profile(load_training_ratings(spark, sf_dir))


def dense_rating_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 5-core: the subset in which every user and business has at least five ratings."""
    return graph.compute_k_core(load_training_ratings(spark, sf_dir))


def estimate_user_neighbor_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each user's number of co-raters when enumerating them is too expensive."""
    return ratings.estimate_neighbor_counts(load_training_raters(spark, sf_dir))
