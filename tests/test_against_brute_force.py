"""Check results that plain SQL cannot express against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from corate.operators.als import AlsParams, iterate_als
from corate.operators.graph import connected_components, compute_k_core
from corate.operators.matrix import RatingMatrix
from corate.plans.scratch import scratch_path, scratch_scope
from corate.queries import ratings
from corate.queries import sql_parts as sql
from tests.helpers import (
    assert_same_rows,
    users_by_business,
    make_df,
    to_tuples,
    run_sql,
    read_stored_ratings,
)

PREDICTION_CTES = f"WITH {sql.RATINGS}, {sql.HELD_OUT}, {sql.REQUEST_STATS}, {sql.USER_CF}, {sql.ITEM_CF}"


def peeled(stars, min_degree):
    while True:
        user_degrees, business_degrees = Counter(u for u, _ in stars), Counter(
            b for _, b in stars
        )
        remaining = {
            (u, b): s
            for (u, b), s in stars.items()
            if min(user_degrees[u], business_degrees[b]) >= min_degree
        }
        if remaining == stars:
            return [
                (u, b, s, user_degrees[u], business_degrees[b])
                for (u, b), s in stars.items()
            ]
        stars = remaining


def test_k_core_matches_brute_force_on_dirty_and_skewed_data(strained, market_tables):
    expected = peeled(read_stored_ratings(market_tables), 5)
    assert expected
    assert_same_rows(ratings.dense_rating_core(strained, market_tables), expected)


def test_k_core_removes_chain_and_keeps_cycle(spark):
    chain = {(f"u{n}", f"b{n + step}"): 1.0 for n in range(6) for step in (0, 1)}
    cycle = {
        (f"v{n}", f"b{-((n + step) % 3)}"): 2.0 for n in range(3) for step in (0, 1)
    }
    actual = compute_k_core(
        make_df(spark, [(*pair, s) for pair, s in (chain | cycle).items()]), 2
    )
    assert_same_rows(actual, [(*pair, 2.0, 2, 2) for pair in cycle])


def test_iterative_algorithms_keep_bounded_number_of_scratch_tables(spark):
    chain = [(f"u{n}", f"b{n + step}", 1.0) for n in range(8) for step in (0, 1)]
    matrix = RatingMatrix(make_df(spark, chain))
    with scratch_scope(spark):
        scratch_dir = Path(urlparse(scratch_path(spark)).path).parent
        table_counts = [
            len(list(scratch_dir.iterdir()))
            for _ in iterate_als(matrix, AlsParams(iterations=4))
        ]
        assert table_counts == [1, 2, 2, 2]
        assert compute_k_core(matrix, 2).count() == 0
        assert len(list(scratch_dir.iterdir())) == 3


def test_connected_components_on_long_chains_and_large_star_graph(strained):
    shuffled = random.Random(3).sample(range(1000, 1300), 300)
    edges = [(n, n + 1) for n in range(100)] + list(zip(shuffled, shuffled[1:]))
    edges += [(5000, n) for n in range(2000, 2200)] + [(1, 0), (9999, 9999)]
    expected = [(n, 0) for n in range(101)] + [(n, 1000) for n in shuffled]
    expected += [(n, 2000) for n in (*range(2000, 2200), 5000)]
    actual = connected_components(make_df(strained, edges, "id_1 bigint, id_2 bigint"))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["medium_tables", "market_tables"])
def test_estimated_neighbor_counts_are_within_tolerance(request, strained, tables):
    data_dir = request.getfixturevalue(tables)
    user_sets = users_by_business(
        to_tuples(run_sql(data_dir, "SELECT user_id, business_id FROM ratings_train"))
    )
    neighbor_sets = defaultdict(list)
    for users in user_sets.values():
        for user in users:
            neighbor_sets[user].append(users)
    rows = ratings.estimate_user_neighbor_counts(strained, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(u, len(sets)) for u, sets in neighbor_sets.items()]
    )
    for user, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set().union(*neighbor_sets[user])), rel=0.1, abs=2
        )
