"""Tests that user-pair weights are aggregated locally at each pair's first co-occurrence."""

import pytest

from corate.operators.matrix import RatingMatrix
from corate.queries import weights
from corate.queries.inputs import load_training_ratings
from tests.helpers import (
    assert_same_rows,
    random_ratings,
    run_sql,
    new_session,
    shuffled_columns,
)
from tests.market import write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write ratings with one large basket that shares only two businesses with other users."""
    outlier = [
        ("loner", name, 1.0 + n % 5)
        for n, name in enumerate(["b000", "b001", *"cdefghijk"])
    ]
    rows = [(n, *row) for n, row in enumerate(random_ratings() + outlier)]
    return write_tables(tmp_path_factory.mktemp("user_pairs"), {"ratings_train": rows})


def test_pairs_of_small_baskets_are_not_shuffled(unbroadcast, folder):
    pairs = weights.user_pearson_weights(unbroadcast, folder)
    assert not any(
        {"id_2", "user_id_2"} & columns for columns in shuffled_columns(pairs)
    )
    assert_same_rows(pairs, run_sql(folder, weights.USER_PEARSON_SQL))


def test_no_pairs_are_dropped_with_large_baskets_and_multiple_hubs(spark, folder):
    session = new_session(
        spark, {"spark.corate.tileRows": 7, "spark.corate.pairsPerRow": 4}
    )
    users = RatingMatrix(load_training_ratings(session, folder)).by("user")
    assert (len(users.hubs), users.tail().crowded) == (3, False)
    pairs = weights.user_pearson_weights(session, folder)
    assert_same_rows(pairs, run_sql(folder, weights.USER_PEARSON_SQL))
