"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the columns of ``documents``. Every result is materialized in the shared checkpoint
directory, so losing an executor only reruns tasks of the current stage.

Every stage processes texts without truncation and returns an empty table for empty input.
Extra columns, whatever their names, pass unchanged through all stages but the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.columns import unpack_row, pack_row
from corate.llm.pseudonyms import pseudonymize
from corate.llm.quality import filter_by_quality
from corate.llm.queries import (
    tokenize_and_pack,
    get_pseudonym_secret,
    read_corpus,
    fit_source_mix,
)
from corate.llm.simhash import drop_near_duplicates
from corate.plans.scratch import drop_materialized, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short or repetitive, or that match no corpus language.

    Empty texts count as too short. Rows with a null language are checked against every language.
    Rows are evaluated independently, so other nulls and duplicate rows have no effect.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact or near duplicates.

    Null and empty texts form one cluster. If rows tie on id, only one is kept. A row with a null id
    is kept only if every id in its cluster is null.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in each text and adjust ``n_chars`` by the change in length.

    No rows are dropped. Nulls and empty texts are unchanged, and duplicates get the same pseudonyms.
    """
    pseudonymized = pseudonymize(
        docs.select(pack_row(), "text"), get_pseudonym_secret(spark)
    )
    length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
    return unpack_row(
        pseudonymized.withColumn("n_chars", F.col("row.n_chars") + length_delta),
        "text",
        "n_chars",
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the target source weights, emitting each row zero to three times.

    Copies keep their ``doc_id``. A null source sorts last, and null or empty texts have zero words.
    Duplicate rows are counted individually and sampled the same number of times.
    """
    return fit_source_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including copies, into sequences. Return one row per segment.

    Each segment holds its token ``ids``, which ``packing.build_sequences`` turns into padded rows.
    Null or empty texts yield only the EOS token. Doc ids may be null or repeat; a hash breaks ties.
    """
    return tokenize_and_pack(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` in order to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(spark) as checkpoint:
            result = checkpoint(stage(spark, docs, sf_dir))
        drop_materialized(docs)
        docs = result
    return docs
