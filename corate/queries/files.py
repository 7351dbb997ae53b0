"""End-to-end jobs on the raw ratings text in ``train_lines`` and ``val_lines``."""

from pyspark.sql import DataFrame, SparkSession

from corate.jobs import load_ratings, predict_ratings, similar_businesses
from corate.plans.scratch import new_output_path
from corate.queries import sql_parts as sql
from corate.sources.tables import table_path

_BOTH_DATASETS = f"""{sql.parsed_lines_cte("train")}, {sql.parsed_lines_cte("val")},
lines AS (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN n_fields < 3 THEN 'short'
                   WHEN u IS NULL OR b IS NULL THEN 'no_id' WHEN s IS NULL THEN 'no_stars'
                   ELSE 'valid' END AS kind
    FROM (SELECT 'train' AS dataset, * FROM train UNION ALL SELECT 'val', * FROM val))"""

VALID_LINES_SQL = f"""WITH {_BOTH_DATASETS}
SELECT dataset, line_no, u AS user_id, b AS business_id, s AS stars
FROM lines WHERE kind = 'valid'"""


def load_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both datasets into a typed table and quarantine malformed lines."""
    return load_ratings.load_rating_files(
        spark, _dataset_paths(sf_dir), new_output_path(spark, "loaded")
    )


FILE_ERRORS_SQL = f"""WITH {_BOTH_DATASETS}
SELECT dataset, file_name, count(*) AS n_lines,
       count(*) FILTER (kind = 'header') AS n_headers,
       count(*) FILTER (kind = 'short') AS n_short,
       count(*) FILTER (kind = 'no_id') AS n_missing_id,
       count(*) FILTER (kind = 'no_stars') AS n_bad_stars,
       count(*) FILTER (kind = 'valid') AS n_valid,
       min(line_no) FILTER (kind NOT IN ('header', 'valid')) AS first_bad_line_no
FROM lines GROUP BY ALL"""


def validate_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count headers and parse errors per file to detect a bad export before a run."""
    return load_ratings.validate_rating_files(spark, _dataset_paths(sf_dir))


def find_similar_businesses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the business pairs with Jaccard similarity >= 0.5 found by MinHash LSH."""
    return similar_businesses.find_similar_businesses(
        spark, table_path(sf_dir, "train_lines"), new_output_path(spark, "similar")
    )


SIMILAR_PAIRS_IN_FILES_SQL = f"""WITH {sql.parsed_lines_cte("train")},
raters AS (SELECT DISTINCT u, b FROM train WHERE NOT is_header AND u IS NOT NULL AND b IS NOT NULL),
{sql.jaccard_cte("pairs", "raters")}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, weight AS similarity
FROM pairs WHERE id_1 < id_2 AND weight >= 0.5"""


def find_similar_businesses_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return all business pairs with Jaccard similarity >= 0.5."""
    return similar_businesses.find_similar_businesses(
        spark,
        table_path(sf_dir, "train_lines"),
        new_output_path(spark, "similar"),
        exact=True,
    )


def check_pairs_against_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall of the LSH output file against the exact search output."""
    return similar_businesses.check_against_exact(
        spark, table_path(sf_dir, "train_lines"), new_output_path(spark, "pair-check")
    )


def predict_ratings_als(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Case 1: predict validation ratings with ALS where both the user and business are known."""
    return _run_prediction_job(spark, sf_dir, "als")


_SELECT_PREDICTIONS = "SELECT u AS user_id, b AS business_id, prediction, basis FROM"

USER_CF_FILE_PREDICTIONS_SQL = f"""WITH {sql.FILE_INPUTS}, {sql.REQUEST_STATS}, {sql.USER_CF}
{_SELECT_PREDICTIONS} user_cf"""


def predict_ratings_user_cf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Case 2: predict validation ratings with user-based collaborative filtering."""
    return _run_prediction_job(spark, sf_dir, "user_cf")


ITEM_CF_FILE_PREDICTIONS_SQL = f"""WITH {sql.FILE_INPUTS}, {sql.REQUEST_STATS}, {sql.ITEM_CF}
{_SELECT_PREDICTIONS} item_cf"""


def predict_ratings_item_cf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Case 3: predict validation ratings with item-based collaborative filtering (Pearson)."""
    return _run_prediction_job(spark, sf_dir, "item_cf")


JACCARD_FILE_PREDICTIONS_SQL = f"""WITH {sql.FILE_INPUTS}, {sql.REQUEST_STATS}, {sql.ITEM_JACCARD}
{_SELECT_PREDICTIONS} item_jaccard"""


def predict_ratings_item_jaccard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Case 4: predict validation ratings with item-based collaborative filtering (Jaccard)."""
    return _run_prediction_job(spark, sf_dir, "item_jaccard")


def predict_ratings_item_lsh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict from, and list, the user's rated businesses that share a target's MinHash band."""
    return _run_prediction_job(spark, sf_dir, "item_lsh")


def run_prediction_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all four prediction cases and report the output size and RMSE of each."""
    cases = list(predict_ratings.CASES)
    output_path = new_output_path(spark, "cases")
    return predict_ratings.run_cases(
        spark, *_dataset_paths(sf_dir).values(), cases, output_path
    )


def _dataset_paths(sf_dir: str) -> dict[str, str]:
    return {name: table_path(sf_dir, f"{name}_lines") for name in ("train", "val")}


def _run_prediction_job(spark: SparkSession, sf_dir: str, method: str) -> DataFrame:
    input_paths = _dataset_paths(sf_dir).values()
    output_path = new_output_path(spark, "predictions")
    return predict_ratings.predict_ratings(
        spark, *input_paths, method, output_path
    ).predictions
