"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

LINES_SCHEMA = "line_no bigint, file_name string, line_text string"
_STORED_SCHEMA = "rating_id bigint, user_id string, business_id string, stars double"

SCHEMAS = {
    "train_lines": LINES_SCHEMA,
    "val_lines": LINES_SCHEMA,
    "ratings_train": _STORED_SCHEMA,
    "ratings_imported": _STORED_SCHEMA,
    "ratings_val": "user_id string, business_id string, stars double",
    "rating_feed": (
        "event_id bigint, user_id string, business_id string, stars double, withdrawn boolean, "
        "rated_at timestamp, received_at timestamp"
    ),
    "score_requests": (
        "request_id bigint, user_id string, business_id string, requested_at timestamp"
    ),
    "business_pairs": "business_id_1 string, business_id_2 string",
    "user_pairs": "user_id_1 string, user_id_2 string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_files(spark, table_path(data_dir, table_name), table_name)


def stream_files(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path`` using the schema of ``table_name``."""
    return (
        _stream_reader(spark, files_per_batch).schema(SCHEMAS[table_name]).parquet(path)
    )


def stream_text(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the text files that arrive at ``path``."""
    return _stream_reader(spark, files_per_batch).text(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table from ``data_dir``."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    return stream_files(spark, table_path(data_dir, f"{{{table_name}}}"), table_name)


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
