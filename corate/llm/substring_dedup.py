"""Substring deduplication: remove text found in an earlier document and keep the remainder."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.llm.columns import unpack_row, pack_row
from corate.llm.paragraphs import LshParams, find_duplicate_paragraphs
from corate.llm.passages import find_duplicate_passages
from corate.llm.spans import DOCUMENT_KEY, merge_spans, remove_spans
from corate.plans.scratch import drop_materialized, scratch_scope


def deduplicate_substrings(
    docs: DataFrame, min_words: int = 50, lsh_params: LshParams = LshParams()
) -> DataFrame:
    """Remove duplicate spans of at least ``min_words`` words from each (doc_id, text) row.

    Two passes search the original texts, and their matches are removed together. The first finds
    paragraphs whose near-duplicate cluster first appears in a document with a smaller id. These
    are removed if they cover at least ``min_words`` consecutive words or more than half of the
    document's words. This removes short copies but keeps stock phrases in otherwise new text.

    The second finds passages of ``min_words`` words that appear verbatim in a document with a
    smaller id, including across line breaks. ``paragraph_words`` counts words removed by the first
    pass, ``passage_words`` counts those found only by the second, and ``removed_words`` is the sum.

    Duplicates within a document or between rows with the same id, including identical rows, are
    kept. Rows with a null id are excluded from matching. Null text stays null, and fully duplicated
    text becomes empty. Long texts are searched in full. Other columns pass through unless their
    names collide with an output column. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError(f"a repeat has at least one word: {min_words}")
    passthrough = pack_row().withField("text", F.lit("")).alias("row")
    packed_docs = docs.select(passthrough, F.col("doc_id").cast("bigint"), "text")
    with scratch_scope(docs.sparkSession) as materialize_result:
        paragraph_spans = _select_spans_to_remove(
            find_duplicate_paragraphs(packed_docs, lsh_params), min_words
        )
        paragraph_spans = materialize_result(
            paragraph_spans.selectExpr(
                *DOCUMENT_KEY, "start", "stop", "stop - start AS paragraph_words"
            )
        )
    with scratch_scope(docs.sparkSession) as materialize_result:
        passage_spans = find_duplicate_passages(packed_docs, min_words).withColumn(
            "paragraph_words", F.lit(0)
        )
        spans_to_remove = materialize_result(
            merge_spans(
                paragraph_spans.unionByName(passage_spans),
                paragraph_words="sum(paragraph_words)",
            )
        )
    drop_materialized(paragraph_spans)
    aggregations = {
        "removed_words": "sum(stop - start)",
        "paragraph_words": "sum(paragraph_words)",
    }
    packed_docs = remove_spans(packed_docs, spans_to_remove, **aggregations)
    packed_docs = packed_docs.withColumn(
        "passage_words", F.expr("removed_words - paragraph_words")
    )
    return unpack_row(
        packed_docs, "text", "removed_words", "paragraph_words", "passage_words"
    )


def _select_spans_to_remove(paragraphs: DataFrame, min_words: int) -> DataFrame:
    n_duplicate_words = F.sum(F.col("stop") - F.col("start")).over(
        Window.partitionBy(*DOCUMENT_KEY)
    )
    return (
        merge_spans(paragraphs, doc_words="max(doc_words)")
        .withColumn("n_repeated", n_duplicate_words)
        .where(f"stop - start >= {min_words} OR 2 * n_repeated > doc_words")
    )
