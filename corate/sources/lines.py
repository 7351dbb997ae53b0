"""Parse ratings CSV text: positional ``user,business,stars`` fields with no quoting.

The text is loaded as a line table (line_no, file_name, line_text), so that a later line can
override an earlier rating and an invalid line can be traced to its source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.plans.ordering import with_preceding_aggregates
from corate.plans.scratch import materialize
from corate.plans.skew import size_aware_join
from corate.sources.tables import LINES_SCHEMA

# Valid stars: a plain decimal number, possibly padded with spaces.
STARS_PATTERN = r"\A *-?[0-9]+([.][0-9]+)? *\z"

ERROR_STATUSES = ("short", "missing_id", "bad_stars")
HAS_IDS = "status != 'header' AND user_id IS NOT NULL AND business_id IS NOT NULL"
IS_VALID = "status = 'valid'"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table from Parquet if ``path`` ends in ``.parquet``, else from text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    return number_lines(with_file_metadata(spark.read.text(path)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each line of a text scan."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )


def number_lines(text_df: DataFrame, per_file: bool = False) -> DataFrame:
    """Assign 1-based line numbers to the output of ``with_file_metadata``, in file name order.

    With ``per_file``, numbering restarts in each file. Only one row per split is sorted, and the
    text is not shuffled. The scan is materialized because a rescan may produce different split
    boundaries: Spark sizes splits by the number of cores available at the time.
    """
    split_keys = ["file_name", "split"]
    lines = materialize(text_df.withColumn("position", F.monotonically_increasing_id()))
    splits = lines.groupBy(*split_keys).agg(
        F.min("position").alias("start"), F.count("*").alias("n")
    )
    offsets = with_preceding_aggregates(
        splits, ["file_name"] if per_file else [], split_keys, sums={"n_before": "n"}
    )
    return size_aware_join(lines, offsets, split_keys).selectExpr(
        "n_before + position - start + 1 AS line_no", "file_name", "line_text"
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``business_id``, ``stars`` and a ``status`` to each line.

    Missing, empty or invalid fields are null. The status is the first of ``ERROR_STATUSES`` that
    applies, or ``valid``. Quotes and spaces in ids are preserved, and extra fields are ignored.
    """
    parsed_expr = f"""struct(
        nullif(get(fields, 0), '') AS user_id,
        nullif(get(fields, 1), '') AS business_id,
        try_cast(IF(get(fields, 2) RLIKE r'{STARS_PATTERN}', fields[2], NULL) AS double) AS stars,
        size(fields) AS n_fields)"""
    status_expr = """CASE
        WHEN n_fields < 3 THEN 'short'
        WHEN user_id IS NULL OR business_id IS NULL THEN 'missing_id'
        WHEN stars IS NULL THEN 'bad_stars'
        ELSE 'valid' END"""
    # The inline generator blocks predicate pushdown, which would re-split the line for each filter.
    return (
        lines.selectExpr("*", "split(line_text, ',', 4) AS fields")
        .selectExpr("*", f"inline(array({parsed_expr}))")
        .selectExpr("*", f"{status_expr} AS status")
        .drop("fields", "n_fields")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Apply ``split_fields`` and mark every line equal to the first line as a ``header``."""
    first_line = lines.orderBy("line_no").select("line_text").first()
    is_header = F.col("line_text") == F.lit(
        first_line.line_text if first_line else None
    )
    return split_fields(lines).withColumn(
        "status", F.when(is_header, "header").otherwise(F.col("status"))
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines as typed ratings, without deduplicating."""
    return parsed.where(IS_VALID).drop("line_text", "status")


def rejected_lines(parsed: DataFrame, require_stars: bool = True) -> DataFrame:
    """Return the non-header lines that fail validation, each with its rejection ``reason``."""
    valid_condition = IS_VALID if require_stars else HAS_IDS
    rejected = parsed.where(f"status != 'header' AND NOT ({valid_condition})")
    return rejected.drop("user_id", "business_id", "stars").withColumnRenamed(
        "status", "reason"
    )


def file_report(parsed: DataFrame, *group_cols: str) -> DataFrame:
    """Count each file's lines by status, and report its first invalid line number."""
    return parsed.groupBy(*group_cols, "file_name").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(status = 'header') AS n_headers"),
        *[
            F.expr(f"count_if(status = '{status}') AS n_{status}")
            for status in (*ERROR_STATUSES, "valid")
        ],
        F.expr(
            f"min(IF(status IN {ERROR_STATUSES}, line_no, NULL)) AS first_bad_line_no"
        ),
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid lines of ratings CSV text as (line_no, user_id, business_id, stars)."""
    return filter_valid_lines(parse_lines(read_lines(spark, path))).drop("file_name")
