"""Load ratings text files into typed tables, and store ratings with dictionary-encoded ids."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.operators.dictionary import decode_ids, encode_ids, build_id_dictionary
from corate.plans.scratch import materialize
from corate.sources.lines import (
    filter_valid_lines,
    file_report,
    parse_lines,
    read_lines,
    rejected_lines,
)
from corate.sources.outputs import replace_table


def load_rating_files(
    spark: SparkSession, paths: Mapping[str, str], output: str
) -> DataFrame:
    """Load each named dataset into ``output/ratings`` and its rejected lines into ``quarantine``.

    Both tables are partitioned by dataset and overwritten on rerun. Returns the stored ratings.
    """
    parsed_df = _parse_datasets(spark, paths)
    valid_df = filter_valid_lines(parsed_df).drop("file_name")
    replace_table(rejected_lines(parsed_df), f"{output}/quarantine", "dataset")
    replace_table(valid_df, f"{output}/ratings", "dataset")
    return (
        spark.read.schema(valid_df.schema)
        .parquet(f"{output}/ratings")
        .select(*valid_df.columns)
    )


def validate_rating_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Count the header, invalid and valid lines in each file of each named dataset."""
    return file_report(_parse_datasets(spark, paths), "dataset")


def write_coded_ratings(ratings: DataFrame, output: str) -> None:
    """Write integer-encoded ratings to ``output/coded_ratings`` and the ids to ``dictionary``."""
    ratings = materialize(ratings.select("user_id", "business_id", "stars"))
    dictionary_df = build_id_dictionary({"ratings": ratings}).drop("in_ratings")
    dictionary_df.write.parquet(f"{output}/dictionary")
    stored_df = ratings.sparkSession.read.schema(dictionary_df.schema).parquet(
        f"{output}/dictionary"
    )
    encode_ids(ratings, stored_df).write.parquet(f"{output}/coded_ratings")


def read_coded_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of ``write_coded_ratings``, returning both the codes and the decoded ids."""
    dictionary_df = spark.read.parquet(f"{input_dir}/dictionary")
    return decode_ids(spark.read.parquet(f"{input_dir}/coded_ratings"), dictionary_df)


def _parse_datasets(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    dataset_dfs = [
        parse_lines(read_lines(spark, path)).select(F.lit(name).alias("dataset"), "*")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, dataset_dfs)
