"""Test that blending neither writes example ids nor shuffles user pairs with non-hub overlap."""

import random

import pytest

from corate.functions.measures import JACCARD
from corate.operators import neighborhoods
from corate.operators.blend import blend_predictions
from corate.operators.matrix import RatingMatrix
from corate.operators.predict import (
    USER_CF,
    PredictionMethod,
    PredictionRequests,
    predict,
)
from tests.helpers import (
    assert_same_rows,
    make_df,
    new_session,
    shuffled_columns,
    written_columns,
)

COLUMNS = ["user_id", "business_id", "prediction", "basis"]
REQUESTS = [
    (f"u{n}", target, 1.0 + n % 5)
    for n in range(0, 90, 2)
    for target in ("h0", "h2", "b1")
]


def make_ratings_with_hubs() -> list[tuple]:
    rng = random.Random(5)
    return [
        (f"u{user}", business, float(rng.randint(1, 5)))
        for user in range(80)
        for business in [hub for hub in ("h0", "h1", "h2") if rng.random() < 0.7]
        + [f"b{n}" for n in rng.sample(range(60), 3)]
    ]


@pytest.mark.parametrize(
    "method", [USER_CF, PredictionMethod("user", JACCARD)], ids=["pearson", "jaccard"]
)
def test_hub_requests_do_not_shuffle_neighbor_pairs(spark, method):
    session = new_session(spark, {"spark.corate.pairsPerRow": 4})
    requests = PredictionRequests(
        make_df(session, make_ratings_with_hubs()), make_df(session, REQUESTS)
    )
    user_neighborhoods = requests.neighborhoods(method)
    assert len(user_neighborhoods.vectors.hubs) == 3
    pairs = neighborhoods._neighbors_with_non_hub_overlap(
        user_neighborhoods.vectors,
        user_neighborhoods.askers,
        user_neighborhoods.voters,
        method.measure,
    )
    assert not any("id_2" in columns for columns in shuffled_columns(pairs))
    expected = predict(
        make_df(spark, make_ratings_with_hubs()), make_df(spark, REQUESTS), method
    )
    assert_same_rows(requests.predict(method).select(*COLUMNS), expected)


def test_blend_examples_are_materialized_without_ids(spark):
    matrix = RatingMatrix(make_df(spark, make_ratings_with_hubs()))
    with written_columns(spark) as written:
        blend = blend_predictions(matrix, make_df(spark, REQUESTS + REQUESTS[:5]))
    assert {row.n for row in blend.collect()} == {len(REQUESTS) + 5}
    assert written and not any("user_id" in columns for columns in written)


def test_vector_size_bound_is_not_inflated_by_total_rating_count(spark):
    session = new_session(spark, {"spark.corate.tileRows": 3})
    ratings = session.range(50_000).selectExpr(
        "id DIV 2 AS user_id", "id % 100 AS business_id"
    )
    assert RatingMatrix(ratings).size_bound("user") == 2


def test_long_vector_overlaps_use_only_entries_of_requested_pairs(spark, monkeypatch):
    rows = make_ratings_with_hubs() + [("long", f"b{n}", 1.0 + n % 5) for n in range(8)]
    requests = [(f"u{n + k}", f"b{n}", 3.0) for n in range(60) for k in range(3)] + [
        rows[-1]
    ]
    session = new_session(
        spark, {"spark.corate.tileRows": 6, "spark.corate.pairsPerRow": 4}
    )
    entry_counts = []
    original_listed_overlaps = neighborhoods.listed_overlaps

    def spy_listed_overlaps(vectors, pairs):
        entry_counts.append(vectors.entries.count())
        return original_listed_overlaps(vectors, pairs)

    expected = predict(make_df(spark, rows), make_df(spark, requests), USER_CF)
    monkeypatch.setattr(neighborhoods, "listed_overlaps", spy_listed_overlaps)
    assert_same_rows(
        predict(make_df(session, rows), make_df(session, requests), USER_CF), expected
    )
    assert len(entry_counts) == 1 and entry_counts[0] < len(rows) / 2
