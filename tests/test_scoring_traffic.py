"""Tests that scoring a small request set excludes unrelated factor vectors from the joins."""

from corate.operators.als import FACTORS_SCHEMA, AlsParams, FactorModel
from tests.helpers import assert_same_rows, make_df

FACTORS = [
    (axis, str(n), 2, 1.0 + n % 5, [n / 100, 1.0, 0.5, float(axis == "user")])
    for axis in ("user", "business")
    for n in range(500)
]


def test_pruned_model_returns_same_scores_with_fewer_factors(unbroadcast):
    model = FactorModel.of(make_df(unbroadcast, FACTORS, FACTORS_SCHEMA), AlsParams())
    pairs = [
        ("1", "2"),
        ("1", "2"),
        ("3", "new"),
        ("new", "4"),
        ("new", "new"),
        (None, "9"),
    ]
    requests = make_df(unbroadcast, pairs, "user_id string, business_id string")
    pruned_model = model.narrowed_to(requests)
    assert_same_rows(pruned_model.score(requests), model.score(requests))
    assert pruned_model.factors.count() < len(FACTORS) / 10


def test_pruning_keeps_factors_for_non_string_ids(spark):
    model = FactorModel.of(make_df(spark, FACTORS, FACTORS_SCHEMA), AlsParams())
    requests = make_df(spark, [(1, 2)], "user_id bigint, business_id bigint")
    assert model.narrowed_to(requests).score(requests).first().basis == "model"
