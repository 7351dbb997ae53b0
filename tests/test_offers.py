"""Test that recommendation candidates are shuffled in batches and scored in the user's partition."""

import re

import pytest

from corate.operators import recommend
from corate.queries import predictions
from tests.helpers import assert_same_rows, random_ratings, run_sql, shuffled_columns
from tests.market import write_tables

STATEMENTS = {
    predictions.recommend_by_user_neighbors: predictions.USER_NEIGHBOR_LISTS_SQL,
    predictions.recommend_by_item_neighbors: predictions.ITEM_NEIGHBOR_LISTS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_individual_candidates_are_not_shuffled_for_non_hot_users(
    unbroadcast, tmp_path, query
):
    rows = [(n, *row) for n, row in enumerate(random_ratings()) if row[0] > "u001"]
    data_dir = write_tables(tmp_path, {"ratings_train": rows})
    recommendations = query(unbroadcast, data_dir)
    assert not any(
        {"user", "business", "sum"} <= columns
        for columns in shuffled_columns(recommendations)
    )
    assert_same_rows(recommendations, run_sql(data_dir, STATEMENTS[query]))


def test_scoring_task_count_scales_with_actual_candidate_count(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: one active user with 30 ratings is the only neighbor of 14 users with two each.
    active_ratings = [("keen", f"b{n}", 1.0 + n % 2) for n in range(30)]
    sparse_ratings = [(f"u{n // 2}", f"b{n}", 3.0 + n % 2) for n in range(28)]
    rows = [(n, *row) for n, row in enumerate(active_ratings + sparse_ratings)]
    data_dir = write_tables(tmp_path, {"ratings_train": rows})
    monkeypatch.setattr(recommend, "OFFERS_PER_TASK", 100)

    recommendations = predictions.recommend_by_user_neighbors(spark, data_dir)
    plan = recommendations._jdf.queryExecution().sparkPlan().toString()
    n_tasks = max(map(int, re.findall(r"hashpartitioning\(user#\d+L, (\d+)\)", plan)))
    n_candidates_and_exclusions = 14 * 30 + 14 * 2 + len(rows)
    assert n_tasks == 3 * n_candidates_and_exclusions // 100
    assert_same_rows(
        recommendations, run_sql(data_dir, predictions.USER_NEIGHBOR_LISTS_SQL)
    )


# Synthetic data: null ids, an empty id, null and NaN stars, and three ratings for the same pair.
EDGE_CASE_ROWS = [
    (None, "b000", 4.0),
    ("u002", None, 4.0),
    ("", "b001", 2.0),
    ("u003", "b002", None),
    ("u004", "b002", float("nan")),
    *[("u005", "b000", stars) for stars in (1.0, 5.0, 5.0)],
]


@pytest.mark.parametrize(
    "ratings",
    [[], EDGE_CASE_ROWS, random_ratings() + EDGE_CASE_ROWS],
    ids=["empty", "no neighbours", "mixed"],
)
def test_recommendations_match_sql_on_edge_case_rows(unbroadcast, tmp_path, ratings):
    data_dir = write_tables(
        tmp_path, {"ratings_train": [(n, *row) for n, row in enumerate(ratings)]}
    )
    recommendations = predictions.recommend_by_user_neighbors(unbroadcast, data_dir)
    assert_same_rows(
        recommendations, run_sql(data_dir, predictions.USER_NEIGHBOR_LISTS_SQL)
    )
