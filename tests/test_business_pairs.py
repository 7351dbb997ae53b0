"""Test that business weights are aggregated by pair only for pairs with multiple co-raters."""

from corate.queries import weights
from tests.helpers import assert_same_rows, random_ratings, run_sql, shuffled_columns
from tests.market import write_tables


def test_computed_weights_are_not_reshuffled(unbroadcast, tmp_path):
    rows = [(n, *row) for n, row in enumerate(random_ratings())]
    data_dir = write_tables(tmp_path, {"ratings_train": rows})
    pairs = weights.item_pearson_weights(unbroadcast, data_dir)
    assert not any("n_common" in columns for columns in shuffled_columns(pairs))
    assert_same_rows(pairs, run_sql(data_dir, weights.ITEM_PEARSON_SQL))
