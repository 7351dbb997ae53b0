"""Exact duplicate passage detection, independent of line boundaries.

Hashing every word window would shuffle one row per word. Instead, each window is represented by
the minimum hash of its shorter n-grams (winnowing: Schleimer, Wilkerson and Aiken, 2003). Adjacent
windows usually share this *anchor*, and identical windows always do. Only windows whose anchor
occurs in multiple documents are then compared by full hash, so there are no false negatives.

Consecutive windows with the same anchor form a *run*. A run that appears in full in an earlier
document is marked as a duplicate directly. Only the first document's copy is expanded into windows,
so a long duplicate is compared window by window only where it ends or differs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.scalars import aliased_columns
from corate.llm.batches import (
    Columns,
    map_batches,
    offsets,
    concat_ranges,
    to_utf8_bytes,
)
from corate.llm.spans import (
    DOCUMENT_KEY,
    text_version,
    merge_spans,
    reduce_windows,
    hash_windows,
    join_spans,
    hash_words,
)
from corate.plans import settings
from corate.plans.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# Anchor length as a fraction of the window. Shorter anchors give fewer rows but more false matches.
ANCHOR_FRACTION = 0.4
# Expected number of sampled rows for a key right at the hot-key threshold.
SAMPLES_PER_HOT_KEY = 32
# Caps the broadcast list of hot keys. Any key left out has a negligible share of the spans.
MAX_HOT_KEYS = 50_000

_SPANS_SCHEMA = "doc_id bigint, edition int, start int, stop int, digest bigint"
_ANCHORS_SCHEMA = f"{_SPANS_SCHEMA}, content bigint"


def find_duplicate_passages(docs: DataFrame, n_words: int) -> DataFrame:
    """Return spans covering exactly the ``n_words`` windows that also occur in a lower-id document.

    Words are lowercased (ASCII only), and windows are compared by a 64-bit hash.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    texts = docs.select("*", text_version())
    anchors = materialize(
        map_batches(texts, partial(_extract_anchors, n_words), _ANCHORS_SCHEMA)
    )
    shared_anchors = materialize(_find_shared_spans(anchors).select(*anchors.columns))
    runs = materialize(_find_shared_spans(shared_anchors, "content", "left"))
    drop_materialized(anchors, shared_anchors)
    originals = runs.where("first_id IS NULL OR doc_id = first_id").select(
        *anchors.columns
    )
    candidates = join_spans(docs, merge_spans(_find_shared_spans(originals)), "inner")
    windows = materialize(
        map_batches(candidates, partial(_extract_windows, n_words), _SPANS_SCHEMA)
    )
    return _exclude_first_document(runs).union(
        _exclude_first_document(_find_shared_spans(windows))
    )


def _find_shared_spans(
    spans: DataFrame, key: str = "digest", how: str = "inner"
) -> DataFrame:
    """Return spans whose ``key`` occurs in multiple documents, with the lowest id as ``first_id``.

    With ``how="left"``, the other spans are kept with a null ``first_id``. Spans are shuffled once,
    by key. To avoid skew, hot keys detected by sampling are salted by document, and get their
    minimum and maximum document ids from a separate aggregation.
    """
    hot_key_threshold = settings.hot_key_rows(spans.sparkSession)
    stride = max(1, hot_key_threshold // SAMPLES_PER_HOT_KEY)
    sample = spans.where(f"pmod(xxhash64(doc_id, start), {stride}) = 0")
    hot_keys, metrics = materialize_with_metrics(
        sample.groupBy(key).count().where(f"count * {stride} > {hot_key_threshold}"),
        n="count(*)",
    )
    aggs = {"first_id": "min", "last_id": "max"}
    if metrics["n"]:
        rows = spans.join(
            F.broadcast(_aggregate_hot_keys(spans, hot_keys, key)), key, "left"
        )
        window = f"OVER (PARTITION BY {key}, IF(first_id IS NULL, NULL, doc_id))"
        id_exprs = {
            name: f"coalesce({name}, {agg}(doc_id) {window})"
            for name, agg in aggs.items()
        }
    else:
        rows = spans
        id_exprs = {
            name: f"{agg}(doc_id) OVER (PARTITION BY {key})"
            for name, agg in aggs.items()
        }
    annotated = rows.select(*spans.columns, *aliased_columns(id_exprs)).selectExpr(
        *spans.columns, "IF(first_id < last_id, first_id, NULL) AS first_id"
    )
    return annotated if how == "left" else annotated.where("first_id IS NOT NULL")


def _aggregate_hot_keys(spans: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Return (key, first_id, last_id) for the top ``hot_keys``. The rest are left unsalted."""
    top_keys = hot_keys.orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS)
    with_counts = spans.join(F.broadcast(top_keys), key, "left")
    # All other keys collapse into one row, whose null join key matches no span.
    groups = with_counts.groupBy(F.expr(f"IF(count IS NULL, NULL, {key}) AS {key}"))
    return materialize(
        groups.agg(
            *aliased_columns({"first_id": "min(doc_id)", "last_id": "max(doc_id)"})
        )
    )


def _exclude_first_document(spans: DataFrame) -> DataFrame:
    return spans.where("doc_id > first_id").select(*DOCUMENT_KEY, "start", "stop")


def _extract_anchors(n_words: int, docs: pa.RecordBatch) -> Columns:
    """Return one row per run of windows with the same anchor, spanning all their words.

    ``content`` is the sum of the window hashes, and identifies runs that contain the same windows.
    """
    hashes, doc_offsets = _hash_batch_words(docs)
    anchor_words = max(1, round(ANCHOR_FRACTION * n_words))
    ngram_hashes = hash_windows(hashes, anchor_words)
    min_hashes = reduce_windows(ngram_hashes, n_words - anchor_words + 1, np.minimum)
    run_bounds = np.union1d(
        np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1, doc_offsets
    )
    starts = run_bounds[:-1]
    rows = np.searchsorted(doc_offsets, starts, "right") - 1
    stops = np.minimum(run_bounds[1:] + n_words - 1, doc_offsets[rows + 1])
    has_full_window = stops - starts >= n_words
    rows = rows[has_full_window]
    starts = starts[has_full_window]
    stops = stops[has_full_window]
    prefix_sums = np.insert(np.cumsum(hash_windows(hashes, n_words)), 0, 0)
    content = (prefix_sums[stops - n_words + 1] - prefix_sums[starts]).view(np.int64)
    return _build_span_columns(docs, doc_offsets, rows, starts, stops, min_hashes) | {
        "content": content
    }


def _extract_windows(n_words: int, docs: pa.RecordBatch) -> Columns:
    """Return one row per window within each document's ``spans``."""
    hashes, doc_offsets = _hash_batch_words(docs)
    span_rows = np.repeat(
        np.arange(docs.num_rows), docs["spans"].value_lengths().to_numpy()
    )
    span_starts, span_stops = (
        field.to_numpy() for field in docs["spans"].flatten().flatten()
    )
    n_windows = span_stops - span_starts - (n_words - 1)
    rows = np.repeat(span_rows, n_windows)
    starts = concat_ranges(doc_offsets[span_rows] + span_starts, n_windows)
    return _build_span_columns(
        docs, doc_offsets, rows, starts, starts + n_words, hash_windows(hashes, n_words)
    )


def _hash_batch_words(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the batch's word hashes, and each document's offset into it."""
    hashes = [hash_words(text.lower().split()) for text in to_utf8_bytes(docs["text"])]
    return np.concatenate(hashes), offsets(list(map(len, hashes)))


def _build_span_columns(
    docs: pa.RecordBatch,
    doc_offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    digests: np.ndarray,
) -> Columns:
    return {name: docs[name].take(rows) for name in DOCUMENT_KEY} | {
        "start": starts - doc_offsets[rows],
        "stop": stops - doc_offsets[rows],
        "digest": digests[starts].view(np.int64),
    }
