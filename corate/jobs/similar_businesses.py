"""Find business pairs with similar sets of raters in ratings text files and write them to CSV."""

from pyspark.sql import DataFrame, SparkSession

from corate.functions.minhash import MinHash
from corate.jobs.common import read_and_report
from corate.operators.evaluate import pair_quality
from corate.operators.lsh import similar_businesses_lsh
from corate.operators.ratings import distinct_pairs
from corate.operators.similarity import similar_pairs
from corate.plans.concurrency import parallel_map
from corate.plans.scratch import materialize
from corate.sources.lines import HAS_IDS
from corate.sources.results import PAIR_COLUMNS, read_similar_pairs, write_similar_pairs


def find_similar_businesses(
    spark: SparkSession,
    input_path: str,
    output: str,
    threshold: float = 0.5,
    exact: bool = False,
    hash_family: MinHash = MinHash(),
) -> DataFrame:
    """Write similar pairs to ``output/pairs`` and lines missing an id to ``rejected_lines``.

    Star ratings are ignored. Uses MinHash LSH by default; set ``exact`` to find every pair. A
    rerun overwrites both outputs.
    """
    parsed_df = read_and_report(
        spark, input_path, [f"{output}/rejected_lines"], needs_stars=False
    )
    raters_df = distinct_pairs(parsed_df.where(HAS_IDS))
    if exact:
        similar_df = similar_pairs(raters_df, "business", threshold)
    else:
        similar_df = similar_businesses_lsh(raters_df, threshold, hash_family)
    pairs_df = materialize(similar_df.select(*PAIR_COLUMNS))
    write_similar_pairs(pairs_df, f"{output}/pairs")
    return pairs_df


def compare_pair_files(
    spark: SparkSession, predicted_path: str, truth_path: str
) -> DataFrame:
    """Compute the precision and recall of a pairs CSV against a ground-truth CSV."""
    predicted_df, truth_df = (
        read_similar_pairs(spark, path) for path in (predicted_path, truth_path)
    )
    return pair_quality(predicted_df, truth_df)


def check_against_exact(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write LSH results to ``output/found`` and exact results to ``truth``, then compare them."""

    def run_search(name: str) -> str:
        find_similar_businesses(
            spark, input_path, f"{output}/{name}", exact=name == "truth"
        )
        return f"{output}/{name}/pairs"

    return compare_pair_files(spark, *parallel_map(run_search, ["found", "truth"]))
