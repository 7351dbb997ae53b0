"""End-to-end tests for the corpus pipeline. The low-quality text and PII are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from corate.llm.packing import build_sequences
from corate.plans.scratch import materialize
from corate.sources.tables import table_path
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_words,
    to_token_ids,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

PII_TEXT = "jo@mail.example.com born 3 September 1980"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        (100 + n, generate_text(100 + n, 200 + 10 * n)) for n in range(60)
    ] + edge_case_texts()
    rows += [(200, generate_text(200, 200).upper()), (201, generate_text(100, 200))]
    rows += [
        (202, replace_words(generate_text(159, 790), 5)),
        (203, f"{generate_text(203, 200)} {PII_TEXT}"),
    ]
    sources = ["web"] * 3 + ["books", None]
    rows = [
        (n, text, "en", sources[i % 5], len(text or ""))
        for i, (n, text) in enumerate(rows)
    ]
    return with_conflicting_columns(
        make_df(
            spark,
            [*rows, (204, generate_text(204, 99), None, None, None)],
            DOCUMENTS_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def stages(spark, documents):
    results, docs = {}, documents
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents.dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_filters_low_quality_documents_then_deduplicates(documents, stages):
    assert ids(documents.collect()) - ids(stages["quality"]) == Counter(
        [1, 2, 3, 4, 5, 200, None]
    )
    assert ids(stages["quality"]) - ids(stages["near_duplicates"]) == Counter(
        [7, 201, 202]
    )


def test_only_pii_is_rewritten(stages):
    (changed,) = set(stages["personal_data"]) - set(stages["near_duplicates"])
    assert ids(stages["personal_data"]) == ids(stages["near_duplicates"])
    assert (changed.doc_id, changed.n_chars) == (203, len(changed.text))
    assert "jo@mail" not in changed.text and "3 September 1980" not in changed.text


def test_mixing_resamples_rows_and_packing_includes_every_copy(stages):
    copy_counts = Counter(stages["mixing"])
    assert copy_counts.keys() < set(stages["personal_data"])
    assert 1 < max(copy_counts.values()) <= 3
    expected_lengths = Counter()
    packed_lengths = Counter()
    for row, n in copy_counts.items():
        expected_lengths[row.doc_id] += n * len(to_token_ids(row.text, 1))
    for chunk in stages["packing"]:
        packed_lengths[chunk.doc_id] += chunk.length
    assert packed_lengths == expected_lengths


def test_packed_tokens_match_mixed_texts(spark, stages):
    chunks = stages["packing"]
    assert all(zlib.crc32(chunk.ids) == chunk.ids_crc32 for chunk in chunks)
    sequences = build_sequences(spark.createDataFrame(chunks)).collect()
    tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    actual = [
        (c.doc_id, tokens[c.sequence_id][c.offset : c.offset + c.length])
        for c in chunks
    ]
    tokenized_docs = [
        (row.doc_id, to_token_ids(row.text, 1)) for row in stages["mixing"]
    ]
    expected = [
        (n, token_ids[s : s + 2048])
        for n, token_ids in tokenized_docs
        for s in range(0, len(token_ids), 2048)
    ]
    assert_same_rows(actual, expected)


def test_full_run_matches_stage_by_stage_output(spark, documents, stages, tmp_path):
    documents.repartition(3).write.parquet(table_path(str(tmp_path), "documents"))
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), stages["packing"])


def test_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
