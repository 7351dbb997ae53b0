"""Pack documents into fixed-length training sequences with little padding.

Documents are split only when they exceed the sequence length. Spark builds a histogram of chunk
lengths, and ``cutting_stock`` turns it into packing patterns. Spark then ranks the chunks of each
length and assigns them to the matching slots in those patterns.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.llm.batches import Columns, map_batches, concat_ranges
from corate.llm.columns import unpack_row, pack_row
from corate.llm.cutting_stock import Pattern, solve_cutting_stock
from corate.llm.tokens import ID_TYPE, Vocabulary, as_binary
from corate.plans.ordering import with_row_index
from corate.plans.scratch import materialize

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document and split it into chunks of at most ``max_length`` tokens.

    Returns (doc_id, start, length, doc_tokens, ids). Null or empty text yields one chunk containing
    the end token. Every row is treated as a document, including duplicates and rows with a null
    ID. Other columns are ignored.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_batches(
        texts, partial(_chunk_batch, vocabulary, max_length), PIECES_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, sequence_length: int = 2048, n_length_buckets: int = 512
) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to (doc_id, start, length) rows.

    Lengths are rounded up into ``n_length_buckets`` equal-width buckets. This bounds the size of
    the linear program and costs about half a bucket width of padding per chunk. Only the lengths
    are ranked; each row's payload is materialized once and joined back to its assigned slot.

    Every row is assigned exactly once, including duplicates and rows with a null ID. Chunks within
    a bucket are ranked by hash, so the result is deterministic. Other columns pass through unless
    their names collide with an output column. Empty input yields no rows. Raises ``ValueError``
    if a length is null or not between 1 and ``sequence_length``.
    """
    capacity = min(n_length_buckets, sequence_length)
    bucket_expr = f"int((length * {capacity}L + {sequence_length - 1}) div {sequence_length}) AS class"
    sort_hash = F.xxhash64("doc_id", "start").alias("ticket")
    row_id = F.monotonically_increasing_id().alias("serial")
    # Token IDs dominate the stored data and compress well, as their high bytes are mostly zero.
    bucketed = materialize(
        chunks.select(pack_row(), "length", F.expr(bucket_expr), sort_hash, row_id),
        compression="zstd",
    )
    invalid_count = F.expr(
        f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {sequence_length})"
    )
    bucket_counts = bucketed.groupBy("class").agg(F.count("*"), invalid_count).collect()
    if n_invalid := sum(n for _, _, n in bucket_counts):
        raise ValueError(
            f"{n_invalid} pieces are not 1 to {sequence_length} tokens long"
        )
    histogram = {bucket: n for bucket, n, _ in bucket_counts}
    rank_ranges = _build_rank_ranges(
        chunks.sparkSession, solve_cutting_stock(histogram, capacity)
    )
    ranked = with_row_index(
        bucketed.drop("row"), ["class"], ["ticket", "length", "serial"], "rank"
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    assignments = (
        ranked.join(F.broadcast(rank_ranges), "class")
        .where("rank >= first_rank AND rank < first_rank + n_places")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) % n_sequences")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    return unpack_row(
        assignments.join(bucketed.select("serial", "row"), "serial"),
        "sequence_id",
        "offset",
    )


def build_sequences(
    packed: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks in order into padded (sequence_id, doc_ids, lengths, ids) rows."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    padding_expr = f"unhex(repeat('{pad_hex}', int({sequence_length} - used)))"
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("used"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            f"aggregate(parts.ids, X'', (joined, ids) -> joined || ids) || {padding_expr} AS ids",
        )
    )


def _chunk_batch(
    vocabulary: Vocabulary, max_length: int, docs: pa.RecordBatch
) -> Columns:
    token_ids, doc_offsets = vocabulary.encode(docs["text"])
    doc_lengths = np.diff(doc_offsets)
    n_chunks = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(docs.num_rows), n_chunks)
    starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_length
    chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": starts,
        "length": np.diff(chunk_offsets),
        "doc_tokens": doc_lengths[doc_indices],
        "ids": as_binary(token_ids, chunk_offsets),
    }


def _build_rank_ranges(spark: SparkSession, plan: dict[Pattern, int]) -> DataFrame:
    """Return the range of chunk ranks assigned to each (pattern, length bucket) pair."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, n_sequences in plan.items():
        for bucket, n in Counter(pattern).items():
            rows.append(
                (
                    bucket,
                    next_rank[bucket],
                    n * n_sequences,
                    next_sequence_id,
                    n_sequences,
                )
            )
            next_rank[bucket] += n * n_sequences
        next_sequence_id += n_sequences
    col_names = ["class", "first_rank", "n_places", "first_sequence", "n_sequences"]
    columns = np.array(rows, np.int64).reshape(-1, len(col_names)).T
    return spark.createDataFrame(pa.table(dict(zip(col_names, columns))))
