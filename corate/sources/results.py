"""Read and write similar pairs and predictions as CSV, with a header in every part file."""

from pyspark.sql import DataFrame, SparkSession

from corate.sources.outputs import replace_output

PAIR_COLUMNS = ("business_id_1", "business_id_2", "similarity")
PREDICTION_COLUMNS = ("user_id", "business_id", "prediction")

# Use standard CSV quoting and disable trimming so that ids round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_similar_pairs(pairs: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the pairs as CSV, replacing the output at ``path``.

    The pairs are globally sorted by both ids, with part files named in that order. ``single_file``
    writes through one task and is only suitable for small results.
    """
    _write_csv(
        pairs.select(*PAIR_COLUMNS).orderBy(*PAIR_COLUMNS[:2]), path, single_file
    )


def write_predictions(
    predictions: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write predictions like ``write_similar_pairs``, but without sorting."""
    _write_csv(predictions.select(*PREDICTION_COLUMNS), path, single_file)


def read_similar_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read pairs from a job output or other CSV, matching columns by position, not header name."""
    return _read(spark, path, PAIR_COLUMNS)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions from CSV, matching columns by position like ``read_similar_pairs``."""
    return _read(spark, path, PREDICTION_COLUMNS)


def _write_csv(df: DataFrame, path: str, single_file: bool) -> None:
    writer = (df.coalesce(1) if single_file else df).write.options(**_CSV_OPTIONS)
    replace_output(df.sparkSession, path, writer.csv)


def _read(spark: SparkSession, path: str, columns: tuple[str, str, str]) -> DataFrame:
    reader = spark.read.schema("{} string, {} string, {} double".format(*columns))
    return reader.csv(path, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
