"""Test that ALS factors are independent of the block count, even with hot keys on both axes."""

import numpy as np
import pytest

from corate.operators import als
from tests.helpers import (
    assert_same_rows,
    make_df,
    random_ratings,
    solve_ridge,
    to_tuples,
    new_session,
)


def solve_ridge_factors(ratings, fixed_factors):
    observations = {}
    for entity_id, other_id, stars in ratings:
        observations.setdefault(entity_id, []).append((fixed_factors[other_id], stars))
    return {entity_id: solve_ridge(rows) for entity_id, rows in observations.items()}


@pytest.mark.parametrize(
    "rows, block_ratings",
    [(random_ratings(), 70), ([(f"u{n}", "only", 1.0 + n % 5) for n in range(21)], 6)],
    ids=["hot_ids_on_both_axes", "one_hot_business"],
)
def test_blocked_als_matches_reference_and_materializes_twice(
    spark, monkeypatch, rows, block_ratings
):
    settings = {
        "spark.corate.blockRatings": block_ratings,
        "spark.corate.hotKeyRows": 20,
    }
    ratings = make_df(new_session(spark, settings), rows)
    init_exprs = ", ".join(
        f"0.5 + xxhash64(business_id, 0, {i}) / 2e19" for i in range(4)
    )
    initial_factors = to_tuples(
        ratings.selectExpr("business_id", f"array({init_exprs})")
    )
    business_factors = {
        business_id: np.array(vector) for business_id, vector in initial_factors
    }
    for _ in range(4):
        user_factors = solve_ridge_factors(rows, business_factors)
        business_factors = solve_ridge_factors(
            [(b, u, stars) for u, b, stars in rows], user_factors
        )

    writes, original_materialize = [], als.materialize
    monkeypatch.setattr(
        als, "materialize", lambda df: writes.append(df) or original_materialize(df)
    )
    model = als.fit_als(ratings, als.AlsParams(iterations=4))
    assert_same_rows(
        model.factors.select("id", "factors"), (user_factors | business_factors).items()
    )
    assert len(writes) == 2


def test_each_vector_is_sent_once_for_disconnected_components(spark):
    rows = [
        (
            f"u{user}-{component}",
            f"b{component}-{business}",
            1.0 + (user + business + component) % 5,
        )
        for component in range(60)
        for user in range(3)
        for business in range(3)
    ]
    session = new_session(spark, {"spark.corate.blockRatings": 200})
    with als._managed_layout(als.RatingMatrix(make_df(session, rows))) as layout:
        for blocks in (layout.users, layout.businesses):
            routing_table = blocks.layout.where("kind = 'sent'").toArrow()
            sent_indices = [
                np.frombuffer(als.kernels._decompress_scalar(data), np.int32)
                for data in routing_table["data"]
            ]
            assert sum(map(len, sent_indices)) == 180
            assert set(routing_table["block"].to_pylist()) == {0, 1, 2}
