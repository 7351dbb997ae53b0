"""Read and write a corpus as one Simple-8b encoded stream of token ids, ordered by ``doc_id``.

``segments/`` stores the stream with one file per partition. Each file is a sequence of segments,
and each segment holds the encoded ids of complete documents, plus block and document offsets.
``parts/`` stores each partition's start offset in the stream and is written last. Both use Parquet
as the container format, so Spark handles the file commits and any supported file system works.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.llm import simple8b
from corate.llm.batches import Columns, split_batches, map_partitions
from corate.llm.tokens import Vocabulary, as_binary

SEGMENT_TOKENS = 1 << 17
SEGMENTS_SCHEMA = (
    "part int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_offsets array<bigint>, words binary, escapes binary, escape_bytes int, "
    "word_offsets array<int>, escape_offsets array<int>"
)
PARTS_SCHEMA = "part int, stream_start bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# The data is already compressed with Simple-8b. Small row groups limit writer and reader memory.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
}


def write_token_files(docs: DataFrame, path: str, vocabulary: Vocabulary) -> None:
    """Tokenize each (doc_id, text) row and write the token ids to ``path``, which must be new.

    Null or empty text produces only the end-of-document id. Long texts are not split across
    segments. Rows with a null id sort first, ties on id are broken by a hash of the text, and
    duplicate rows are all written. Other columns are ignored. Empty input produces an empty stream.
    """
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sorted_docs = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments = map_partitions(
        sorted_docs, partial(_encode_segments, vocabulary), SEGMENTS_SCHEMA
    )
    segments.write.options(**PARQUET_OPTIONS).parquet(f"{path}/segments")

    partition_sizes = (
        _read_segments(docs.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    stream_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    partition_sizes.select("part", stream_start.alias("stream_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) per document, where ``start`` is its stream offset."""
    # Small enough to broadcast: one narrow row per task that wrote the stream.
    partition_offsets = F.broadcast(
        spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts")
    )
    return map_partitions(
        _read_segments(spark, path).join(partition_offsets, "part"),
        _decode_documents,
        DOCUMENTS_SCHEMA,
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _encode_segments(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tokens_written = 0
    for docs in split_batches(batches):
        ids, doc_offsets = vocabulary.encode(docs["text"])
        _, segment_starts = np.unique(
            doc_offsets[:-1] // SEGMENT_TOKENS, return_index=True
        )
        for start, stop in pairwise([*segment_starts, docs.num_rows]):
            encoded = simple8b.encode(ids[doc_offsets[start] : doc_offsets[stop]])
            segment = {
                "part": TaskContext.get().partitionId(),
                "part_start": tokens_written + doc_offsets[start],
                "n_tokens": doc_offsets[stop] - doc_offsets[start],
                "doc_ids": docs["doc_id"][start:stop].to_pylist(),
                "doc_offsets": doc_offsets[start : stop + 1] - doc_offsets[start],
                "words": encoded.words.astype("<u8").tobytes(),
                "escapes": encoded.escapes.astype(
                    f"<u{encoded.escapes.itemsize}"
                ).tobytes(),
                "escape_bytes": encoded.escapes.itemsize,
                "word_offsets": encoded.word_offsets.astype(np.int32),
                "escape_offsets": encoded.escape_offsets.astype(np.int32),
            }
            yield {name: [value] for name, value in segment.items()}
        tokens_written += len(ids)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for segment in batch.to_struct_array():
            encoded = simple8b.EncodedArray(
                np.frombuffer(segment["words"].as_py(), "<u8"),
                np.frombuffer(
                    segment["escapes"].as_py(), f"<u{segment['escape_bytes']}"
                ),
                segment["word_offsets"].values.to_numpy(),
                segment["escape_offsets"].values.to_numpy(),
            )
            doc_offsets = segment["doc_offsets"].values.to_numpy()
            segment_start = (
                segment["stream_start"].as_py() + segment["part_start"].as_py()
            )
            yield {
                "doc_id": segment["doc_ids"].values,
                "start": segment_start + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": as_binary(
                    simple8b.decode(encoded, 0, doc_offsets[-1]), doc_offsets
                ),
            }
