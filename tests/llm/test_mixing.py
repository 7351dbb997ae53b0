"""Test entropy balancing against iterative proportional fitting, and rounded mixes against targets."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from corate.llm import queries
from corate.llm.mixing import capped_targets, fit_mix
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    edge_case_texts,
    read_columns,
    with_conflicting_columns,
    split_words,
)

GROUPED_SCHEMA = "doc_id bigint, text string, source string, lang string"


def expected_targets(sizes, weights):
    """Compute reference targets by repeatedly capping at 3x size and redistributing the excess."""
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def make_document_grid(sizes):
    """Build ten documents for each cell of a source-by-language matrix of word counts."""
    return [
        (1000 * i + 100 * j + n, "w " * (size // 10), f"s{i}", f"l{j}")
        for (i, j), size in np.ndenumerate(sizes)
        for n in range(10)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_capped_targets_redistributes_excess(seed):
    rng = random.Random(seed)
    sizes = {source: rng.choice([0, 1, 20, 300, 5000]) for source in range(7)}
    weights = dict(zip(sizes, cycle([5, 2, 1])))
    limits = [3 * size for size in sizes.values()]
    actual = capped_targets(limits, list(weights.values()), sum(sizes.values()))
    assert actual == pytest.approx(list(expected_targets(sizes, weights).values()))


@pytest.mark.parametrize("max_copies", [100, 3])
def test_two_column_rates_match_iterative_proportional_fitting(spark, max_copies):
    sizes = np.array([[4000, 900, 300], [1500, 700, 200], [500, 400, 100]])
    source_targets, lang_targets = sizes.sum() * np.array(
        [[0.4, 0.35, 0.25], [0.55, 0.3, 0.15]]
    )
    row_scale, col_scale = np.ones((3, 1)), np.ones(3)
    for _ in range(2000):
        row_scale[:, 0] *= source_targets / (
            sizes * np.minimum(row_scale * col_scale, max_copies)
        ).sum(axis=1)
        col_scale *= lang_targets / (
            sizes * np.minimum(row_scale * col_scale, max_copies)
        ).sum(axis=0)
    assert (row_scale * col_scale).max() > 3

    weights = {
        "source": {f"s{i}": weight for i, weight in enumerate(source_targets)},
        "lang": {f"l{j}": weight for j, weight in enumerate(lang_targets)},
    }
    mix = fit_mix(
        make_df(spark, make_document_grid(sizes), GROUPED_SCHEMA),
        weights,
        max_copies=max_copies,
    )
    rates = np.ndenumerate(np.minimum(row_scale * col_scale, max_copies))
    expected = [(f"s{i}", f"l{j}", rate) for (i, j), rate in rates]
    assert_same_rows(mix.cells.select("cell.*", "rate"), expected, tolerance=1e-6)


def test_rejects_conflicting_targets(spark):
    weights = {"source": {"s0": 2, "s1": 1}, "lang": {"l0": 1, "l1": 2}}
    with pytest.raises(ValueError, match="targets"):
        fit_mix(
            make_df(spark, make_document_grid(np.diag([100, 100])), GROUPED_SCHEMA),
            weights,
        )


def test_resampling_edge_cases_meets_targets_regardless_of_partitioning(strained):
    rows = [(n, text, "odd", None) for n, text in edge_case_texts()] + [
        (20, None, "wordless", None)
    ]
    sources = ["hot"] * 6 + [None, "unweighted", "cold"]
    rows += [
        (100 + n, "w " * (20 + n % 170), s, "en")
        for n, s in zip(range(900), cycle(sources))
    ]
    weights = {"source": {"hot": 2, None: 9, "cold": 1, "wordless": 1, "odd": 3}}
    docs = with_conflicting_columns(make_df(strained, rows, GROUPED_SCHEMA))
    first, second = (
        fit_mix(df, weights).apply(df).collect() for df in (docs, docs.repartition(5))
    )
    assert_same_rows(first, second)

    output_counts = Counter(first)
    input_counts = Counter(docs.collect())
    assert all(n <= 3 * input_counts[row] for row, n in output_counts.items())
    sizes = defaultdict(int)
    sampled_sizes = defaultdict(int)
    for row, n in input_counts.items():
        sizes[row.source] += n * len(split_words(row.text))
        sampled_sizes[row.source] += output_counts[row] * len(split_words(row.text))
    targets = expected_targets(sizes, defaultdict(int, weights["source"]))
    assert sampled_sizes[None] == 3 * sizes[None]
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= (20_000 if s == "odd" else 10)
        for s in sizes
    )


def test_mixed_sources_is_within_half_a_document_of_each_target(spark, medium_tables):
    rows_by_id = {
        row.doc_id: row for row in queries.mixed_sources(spark, medium_tables).collect()
    }
    rows_by_source = defaultdict(list)
    for doc_id, text, source in read_columns(
        medium_tables, "documents", "doc_id", "text", "source"
    ):
        assert rows_by_id[doc_id].size == len(split_words(text))
        rows_by_source[source].append(rows_by_id.pop(doc_id))
    assert not rows_by_id
    sizes = {
        source: sum(row.size for row in rows_by_source[source])
        for source in sorted(rows_by_source)
    }
    for source, target in expected_targets(
        sizes, dict(zip(sizes, cycle([5, 2, 1])))
    ).items():
        source_rows = rows_by_source[source]
        assert_same_rows(
            {(row.source_size, row.target) for row in source_rows},
            [(sizes[source], target)],
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(0 <= row.taken <= 3 * row.size for row in source_rows)


def test_empty_input(spark):
    docs = make_df(spark, [], GROUPED_SCHEMA)
    mix = queries.fit_source_mix(docs)
    assert mix.documents.count() == mix.apply(docs).count() == 0
