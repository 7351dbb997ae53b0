"""Queries that run each corpus operator on a full table with its production parameters."""

import logging
import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.columns import text_or_empty
from corate.llm.embedding_dedup import cluster_embeddings
from corate.llm.mixing import Mix, fit_mix
from corate.llm.packing import pack_chunks, tokenize_and_chunk
from corate.llm.pseudonyms import pseudonymize
from corate.llm.quality import COUNT_COLUMNS, RESULT_COLUMNS, evaluate_quality
from corate.llm.sharding import assign_shards, shard_for_key
from corate.llm.simhash import cluster_by_simhash
from corate.llm.style_tree import extract_main_text
from corate.llm.substring_dedup import deduplicate_substrings
from corate.llm.token_files import read_token_files, write_token_files
from corate.llm.tokens import Vocabulary
from corate.plans.scratch import scratch_path
from corate.sources.tables import table_path

log = logging.getLogger(__name__)

SEQUENCE_LENGTH = 2048
N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
SECRET_SETTING = "spark.corate.pseudonymSecret"

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), starts AS (
    SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start
        ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    QUALIFY len(run) = 8
), repeated AS (
    SELECT doc_id, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step)
    GROUP BY doc_id
), lined AS (
    SELECT *, [l FOR l IN split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    len(words) < 20 OR 100 * coalesce(n, 0) > 30 * len(words) AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""


def read_corpus(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from ``sf_dir``."""
    return spark.read.parquet(table_path(sf_dir, name))


def load_byte_bpe(end_id: int, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level BPE from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), end_id)


def get_pseudonym_secret(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization secret, or an insecure public default if unset."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is unset, so anyone can reverse these pseudonyms", SECRET_SETTING
        )
    return (secret or "not a secret").encode()


def fit_source_mix(docs: DataFrame) -> Mix:
    """Allocate the total word count of ``docs`` across its sorted sources by ``SOURCE_WEIGHTS``."""

    def cycle_weights(sources: Sequence) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return fit_mix(docs, {"source": cycle_weights}, budget=1.0, max_copies=3)


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Return each document chunk with its packed sequence position, token ids and their CRC."""
    packed = pack_chunks(
        tokenize_and_chunk(docs, load_byte_bpe(end_id=1), SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
    )
    chunk_columns = [
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    ]
    return packed.selectExpr(*chunk_columns, "sequence_id", "offset", "ids")


def build_packing_index(docs: DataFrame) -> DataFrame:
    """Return each document chunk's packed sequence position and the checksum of its token ids."""
    return tokenize_and_pack(docs).drop("ids")


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, and count the words removed per document."""
    return deduplicate_substrings(read_corpus(spark, sf_dir).select("doc_id", "text"))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, sf_dir, "pages"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``build_packing_index`` on all documents."""
    return build_packing_index(read_corpus(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's counts, distances to its language reference, and quality filter result."""
    return evaluate_quality(read_corpus(spark, sf_dir)).select(
        "doc_id", *COUNT_COLUMNS, *RESULT_COLUMNS
    )


def pseudonymized_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, plus the replacement count and spans."""
    texts = pseudonymize(read_corpus(spark, sf_dir), get_pseudonym_secret(spark))
    return texts.selectExpr(
        "doc_id", "text", "size(pseudonyms) AS n_replaced", "pseudonyms"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_corpus(spark, sf_dir), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate cluster at a cosine threshold of 0.9."""
    return cluster_embeddings(read_corpus(spark, sf_dir, "embeddings"), threshold=0.9)


def token_stream_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    path = scratch_path(spark)
    write_token_files(read_corpus(spark, sf_dir), path, load_byte_bpe(end_id=0))
    documents = read_token_files(spark, path)
    return documents.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def shard_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    content = text_or_empty().cast("binary")
    digests = read_corpus(spark, sf_dir).select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(digests, N_SHARDS)
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", N_SHARDS + 1))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count ``fit_source_mix`` samples per document, with its source's target."""
    return fit_source_mix(read_corpus(spark, sf_dir)).documents.selectExpr(
        "doc_id",
        "size",
        "group_sizes[0] AS source_size",
        "targets[0] AS target",
        "copies * size AS taken",
        "copies",
        "rate",
    )
