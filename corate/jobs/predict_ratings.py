"""Predict ratings from training and validation text files, write a CSV and report the RMSE."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from corate.jobs.common import logger, read_and_report
from corate.operators.evaluate import rmse
from corate.operators.matrix import RatingMatrix
from corate.operators.predictors import PREDICTORS
from corate.operators.ratings import RATING_KEYS, prepare_ratings
from corate.plans.concurrency import run_both_in_parallel, parallel_map
from corate.plans.scratch import materialize, materialize_with_metrics
from corate.sources.lines import HAS_IDS, filter_valid_lines
from corate.sources.outputs import replace_table
from corate.sources.results import write_predictions

# Prediction methods that can also be selected by case number.
CASES = {1: "als", 2: "user_cf", 3: "item_cf", 4: "item_jaccard"}


@dataclass(frozen=True)
class PredictionRun:
    """The written predictions and a single-row report (method, n_predictions, n_scored, rmse)."""

    predictions: DataFrame
    report: DataFrame


def method_for_case(case_no: int) -> str:
    """Return the name of the prediction method for a case number."""
    if case_no not in CASES:
        raise ValueError(f"case must be one of {CASES}, not {case_no!r}")
    return CASES[case_no]


def predict_ratings(
    spark: SparkSession, train_path: str, validation_path: str, method: str, output: str
) -> PredictionRun:
    """Predict every validation pair into ``output/<method>/predictions``, beside a ``report``.

    Of repeated training lines the last valid one counts. Validation stars are used only for the
    RMSE, so a line without them is still predicted. Unusable lines go to ``rejected_lines`` there.
    A rerun replaces the output of this method and of no other.
    """
    if method not in PREDICTORS:
        raise ValueError(f"method must be one of {list(PREDICTORS)}, not {method!r}")
    inputs = _read_inputs(spark, train_path, validation_path, [f"{output}/{method}"])
    return _run_method(*inputs, method, output)


def run_cases(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    cases: Sequence[int],
    output: str,
) -> DataFrame:
    """Run several numbered methods as in ``predict_ratings`` and return their combined reports."""
    methods = {case_no: method_for_case(case_no) for case_no in cases}
    output_dirs = [f"{output}/{method}" for method in methods.values()]
    matrix, validation_df = _read_inputs(
        spark, train_path, validation_path, output_dirs
    )
    if sum(method != "als" for method in methods.values()) > 1:
        matrix.expect(validation_df)

    def run_case(case_no: int) -> DataFrame:
        report_df = _run_method(matrix, validation_df, methods[case_no], output).report
        return report_df.selectExpr(f"{case_no} AS case_no", "*")

    return reduce(DataFrame.unionByName, parallel_map(run_case, methods))


def _read_inputs(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    output_dirs: Sequence[str],
) -> tuple[RatingMatrix, DataFrame]:
    def read_dataset(name: str, path: str) -> DataFrame:
        return read_and_report(
            spark, path, [f"{base}/rejected_lines/{name}" for base in output_dirs]
        )

    def read_training() -> RatingMatrix:
        valid_df = filter_valid_lines(read_dataset("train", train_path))
        return RatingMatrix(prepare_ratings(valid_df, order_by="line_no"))

    def read_validation() -> DataFrame:
        return materialize(
            read_dataset("val", validation_path)
            .where(HAS_IDS)
            .select(*RATING_KEYS, "stars")
        )

    return run_both_in_parallel(read_training, read_validation)


def _run_method(
    matrix: RatingMatrix, validation_df: DataFrame, method: str, output: str
) -> PredictionRun:
    predictions_df, metrics = materialize_with_metrics(
        PREDICTORS[method](matrix, validation_df), n="count(*)"
    )
    path = f"{output}/{method}/predictions"
    (rmse_value, n_scored), _ = run_both_in_parallel(
        rmse(predictions_df, validation_df).first,
        lambda: write_predictions(predictions_df, path),
    )
    logger.info(
        "RMSE %s over %d validation lines; predictions are in %s",
        rmse_value,
        n_scored,
        path,
    )
    report_df = validation_df.sparkSession.sql(
        "SELECT ? AS method, bigint(?) AS n_predictions, bigint(?) AS n_scored, double(?) AS rmse",
        args=[method, metrics["n"], n_scored, rmse_value],
    )
    replace_table(report_df, f"{output}/{method}/report")
    return PredictionRun(predictions_df, report_df)
