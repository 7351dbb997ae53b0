"""Utilities for hashing, merging and removing word spans in documents.

A span is (doc_id, edition, start, stop), with zero-based word offsets. ``edition`` is a hash of the
text that distinguishes rows with the same id.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from corate.functions.scalars import aliased_columns
from corate.llm.batches import ship_library, to_utf8_bytes
from corate.plans.skew import size_aware_join

DOCUMENT_KEY = ["doc_id", "edition"]

_WORD = re.compile(rb"(\S+)")


def text_version() -> Column:
    """Return a hash of the ``text`` column, aliased as ``edition``."""
    return F.hash("text").alias("edition")


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    return reduce_windows(hashes, window_size, _combine_hashes)


def reduce_windows(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window in log(window_size) passes. Combined subwindows may overlap."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def merge_spans(spans: DataFrame, **aggregations: str) -> DataFrame:
    """Merge adjacent or overlapping spans. The work per document is bounded by its length.

    ``aggregations`` maps additional columns of ``spans`` to the SQL aggregates that merge them.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*DOCUMENT_KEY, "start", "stop", *aggregations)
        .distinct()
        .withColumn("opens", F.coalesce(prev_max_stop < F.col("start"), F.lit(True)))
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            *aliased_columns(aggregations)
        )
        .drop("run")
    )


def join_spans(
    docs: DataFrame, spans: DataFrame, how: str, **aggregations: str
) -> DataFrame:
    """Join each document to its sorted ``spans`` array and SQL ``aggregations`` over its spans."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
        "spans"
    )
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        sorted_spans, *aliased_columns(aggregations)
    )
    return size_aware_join(
        docs.select("*", text_version()), spans_by_doc, DOCUMENT_KEY, how, "size(spans)"
    )


def remove_spans(docs: DataFrame, spans: DataFrame, **aggregations: str) -> DataFrame:
    """Remove spans produced by ``merge_spans`` from ``text``.

    SQL ``aggregations`` over the spans are added as columns, with 0 for documents without spans.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned = [
            doc_spans and _remove_text_spans(text, doc_spans)
            for text, doc_spans in zip(to_utf8_bytes(texts), span_lists.to_pylist())
        ]
        return pa.array(cleaned, pa.string())

    affected_text = F.when(F.isnotnull("spans"), F.col("text"))
    output_columns = {name: F.coalesce(name, F.lit(0)) for name in aggregations}
    output_columns["text"] = F.coalesce(
        remove_spans_udf(affected_text, "spans"), "text"
    )
    return (
        join_spans(docs, spans, "left", **aggregations)
        .withColumns(output_columns)
        .drop("edition", "spans")
    )


def _remove_text_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove word spans. For interior spans, keep the whitespace on the side with more newlines."""
    parts = _WORD.split(text)
    output_parts, cursor = [], 0
    for span in spans:
        before = 2 * span["start"]
        after = 2 * span["stop"]
        output_parts += parts[cursor:before]
        if before > 0 and after < len(parts) - 1:
            output_parts.append(
                max(parts[before], parts[after], key=lambda sep: sep.count(b"\n"))
            )
        cursor = after + 1
    return b"".join(output_parts + parts[cursor:])


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    # The multipliers come from the SplitMix64 generator.
    mixed = first * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed += second
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(29)
