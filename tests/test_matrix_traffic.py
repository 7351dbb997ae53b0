"""Test that ratings are encoded without reshuffling their long string ids."""

import re

from corate.operators import matrix
from tests.helpers import assert_same_rows, make_df, random_ratings


def test_rating_encoding_joins_on_hashed_ids(unbroadcast, monkeypatch, capsys):
    rating_matrix = matrix.RatingMatrix(make_df(unbroadcast, random_ratings()))
    original_materialize = matrix.materialize
    monkeypatch.setattr(
        matrix, "materialize", lambda df, **_: df.explain() or original_materialize(df)
    )
    expected = rating_matrix.locate(rating_matrix.ratings).drop(
        "user_id", "business_id"
    )
    assert_same_rows(rating_matrix.entries, expected)
    key_type_suffixes = re.findall(
        r"Exchange hashpartitioning\(\w+_id#\d+(L?)", capsys.readouterr().out
    )
    assert key_type_suffixes == ["L"] * 4
