"""Test quality counts against SQL, distances against NumPy, and predictions against held-out labels."""

import os
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from corate.llm import queries
from corate.llm.quality import (
    COUNT_COLUMNS,
    fit_references,
    evaluate_quality,
    filter_by_quality,
)
from tests.helpers import assert_same_rows, make_df, to_tuples
from tests.llm.corpus import (
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
CLEAN_DOCS = [
    (n, generate_text(n, 60 + 20 * (n % 9), lang), lang)
    for n, lang in enumerate(["en", "de"] * 30)
]
# Synthetic, deliberately corrupted texts.
LOW_QUALITY_DOCS = [
    (100, generate_text(100, 150).upper(), "en"),
    (101, generate_text(101, 150).replace(" ", "### "), "en"),
    (
        102,
        " ".join(word for word in generate_text(102, 400).split() if len(word) > 5),
        "en",
    ),
    (103, " ".join(str(n * 7919) for n in range(30)), "de"),
    (104, generate_text(104, 150).upper(), None),
    (105, " ".join([generate_text(105, 40)] * 3), "en"),
    (106, generate_text(106, 19), "en"),
]
UNRELIABLE_LABEL_DOCS = [
    (110, generate_text(110, 300, "de"), "en"),
    (111, generate_text(111, 300), None),
]
UNRELIABLE_LABEL_DOCS += [
    (112, " ".join(f"слово{'аб'[n % 2] * n}" for n in range(60)), "ru")
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(make_df(spark, CLEAN_DOCS, LABELLED_SCHEMA))


def run_text_counts_sql(documents: pa.Table):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return pa.table(connection.sql(queries.TEXT_COUNTS_SQL))


def jensen_shannon_distance(counts, reference_probs):
    p = np.array(counts) / sum(counts)
    q = np.array(reference_probs)

    def entropy(x):
        return -sum(x[x > 0] * np.log2(x[x > 0]))

    return np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)


def test_edge_case_counts_match_sql(spark, references):
    ngram = "a b c d e f g h"
    samples = [text for _, text in edge_case_texts()] + [
        text for _, text, _ in LOW_QUALITY_DOCS
    ]
    samples += [
        "x " * 8,
        "x " * 9,
        f"{ngram}\n{ngram}",
        f"{ngram} i z\t{ngram} i",
        "a\n \na\na\r\n\n \nb",
    ]
    samples += [
        "<a> #1 & 50% | $*",
        "go " * 30_000,
        generate_text(1, 70) + f" {generate_text(2, 15)}" * 2,
    ]
    docs = make_df(
        spark, [(n, text, "en") for n, text in enumerate(samples)], LABELLED_SCHEMA
    )
    evaluated_df = evaluate_quality(with_conflicting_columns(docs), references)
    assert_same_rows(
        evaluated_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        run_text_counts_sql(docs.toArrow()),
    )


def test_references_and_distances_match_their_definitions(spark, references):
    german, english = references
    counts = Counter(
        word
        for _, text, lang in CLEAN_DOCS
        if lang == "en"
        for word in split_words(text)
    )
    common_words = sorted(counts, key=lambda word: (-counts[word], word))[:16]
    assert (german.lang, english.common_words) == ("de", common_words)
    assert english.word_shares[:-1] == pytest.approx(
        [counts[w] / counts.total() for w in common_words]
    )

    text = f"{generate_text(500, 200)} Größe 42 % !"
    word_counts = [split_words(text).count(word) for word in common_words]
    word_counts.append(204 - sum(word_counts))
    char_class_counts = [
        len(re.findall(f"[{c}]", text)) for c in ["a-z", *" %.G", "öß", "0-9", "!"]
    ]
    row = evaluate_quality(
        make_df(spark, [(1, text, "en")], LABELLED_SCHEMA), references
    ).first()
    assert row.char_distance == pytest.approx(
        jensen_shannon_distance(char_class_counts, english.char_shares)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance(word_counts, english.word_shares)
    )


def test_drops_only_low_quality_docs_even_when_they_are_the_majority(spark):
    valid_rows = (
        CLEAN_DOCS
        + CLEAN_DOCS[:2]
        + UNRELIABLE_LABEL_DOCS
        + [(None, generate_text(7, 20_000), "en")]
    )
    rows = (
        valid_rows
        + LOW_QUALITY_DOCS
        + [LOW_QUALITY_DOCS[0]] * 200
        + [(120, None, None), (121, "", "en")]
    )
    filtered_df = filter_by_quality(
        with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA))
    )
    assert_same_rows(
        filtered_df,
        with_conflicting_columns(make_df(spark, valid_rows, LABELLED_SCHEMA)),
    )


def test_short_text_matches_a_language_only_if_it_contains_its_common_words(
    spark, references
):
    # A synthetic table and keyword list.
    keywords = [word for word in generate_text(600, 200).split() if len(word) > 5][:60]
    table_text = " ".join(f"{word} by" for word in keywords[:35])
    low_quality_rows = [
        (text, lang)
        for text in (table_text, " ".join(keywords))
        for lang in ("en", None)
    ]
    valid_rows = [(generate_text(601, 60, "de"), lang) for lang in ("de", "en", None)]
    valid_rows += [(" ".join(keywords[:49]), lang) for lang in ("en", None)]
    docs = make_df(spark, low_quality_rows + valid_rows, "text string, lang string")
    assert_same_rows(filter_by_quality(docs, references), valid_rows)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_fit_references_deduplicates_texts(request, session):
    session = request.getfixturevalue(session)
    rows = [(n, f"twice{n:02}", "en") for n in range(14)] * 2 + [(20, "once", "en")]
    duplicates_df = session.range(300_000).selectExpr("id", "'often'", "'en'")
    docs = make_df(session, [*rows, (21, "often", "de")], LABELLED_SCHEMA).union(
        duplicates_df
    )
    german, english = fit_references(docs, min_words=1)
    assert (german.common_words, german.word_shares) == (["often"], [1, 0])
    assert english.common_words == [
        "often",
        "once",
        *[f"twice{n:02}" for n in range(14)],
    ]
    assert english.word_shares == pytest.approx([1 / 16] * 16 + [0])


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS[:1]])
def test_handles_corpus_too_small_to_fit_references(spark, rows):
    assert_same_rows(filter_by_quality(make_df(spark, rows, LABELLED_SCHEMA)), rows)


def test_quality_verdicts_matches_sql_without_shuffle_or_python_udf(
    spark, medium_tables, capsys
):
    verdicts = queries.quality_verdicts(spark, medium_tables)
    verdicts.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
    expected = run_text_counts_sql(queries.read_corpus(spark, medium_tables).toArrow())
    assert_same_rows(verdicts.select(*expected.column_names), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predictions_agree_with_held_out_labels(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs, labels = (
        queries.read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    references = fit_references(docs.join(labels, "doc_id", "anti").repartition(8))
    evaluated_df = evaluate_quality(
        docs.join(labels, "doc_id").repartition(8), references
    )
    confusion_matrix = Counter(
        to_tuples(evaluated_df.where("NOT base_failed").select("quality", "kept"))
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
