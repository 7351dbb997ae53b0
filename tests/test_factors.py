"""Tests for ALS reproducibility and held-out accuracy, with reference vector search helpers."""

import numpy as np
import pytest

from corate.operators.als import AlsParams, FactorModel, fit_als, predict_als
from corate.operators.evaluate import rmse
from corate.queries import sql_parts as sql
from tests.helpers import (
    assert_same_rows,
    make_df,
    to_tuples,
    run_sql,
    read_stored_ratings,
)


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def get_factor_vectors(rows):
    """Return the user and business factor vectors as two dicts keyed by id."""
    return [
        {row.id: np.array(row.factors) for row in rows if row.axis == axis}
        for axis in ("user", "business")
    ]


def load_held_out_ratings(data_dir):
    return to_tuples(run_sql(data_dir, f"WITH {sql.HELD_OUT} FROM truth"))


@pytest.fixture(scope="module")
def stars(medium_tables):
    return read_stored_ratings(medium_tables)


def test_factors_are_independent_of_settings_and_unrelated_ratings(
    spark, strained, market_tables
):
    rows = [
        (*pair, stars) for pair, stars in read_stored_ratings(market_tables).items()
    ]
    unrelated = [(f"0 user {n}", f"0 business {n}", 1.0) for n in range(3)]
    baseline, augmented = (
        fit_als(df, AlsParams(iterations=4)).factors
        for df in (
            make_df(spark, rows),
            make_df(strained, rows + unrelated).repartition(5),
        )
    )
    assert_same_rows(augmented.where("id NOT LIKE '0 %'"), baseline, tolerance=1e-7)


def test_model_recovers_low_rank_matrix_after_save_and_load(spark, tmp_path):
    rng = np.random.default_rng(5)
    low_rank_matrix = rng.uniform(0.5, 1.5, (60, 2)) @ rng.uniform(0.5, 1.5, (2, 40))
    rows = [
        (f"u{u}", f"b{b}", value) for (u, b), value in np.ndenumerate(low_rank_matrix)
    ]
    held_out = set(rows[::7])
    params = AlsParams(rank=2, reg_param=0.005)
    fit_als(make_df(spark, set(rows) - held_out), params).save(str(tmp_path))
    model = FactorModel.load(spark, str(tmp_path))
    ground_truth = make_df(spark, held_out)
    error, n = rmse(predict_als(model, ground_truth), ground_truth).first()
    assert (model.params, n) == (params, len(held_out))
    assert error < 0.15 * low_rank_matrix.std()


def get_top_ten_by_dot_product(queries, items, excluded):
    item_ids = sorted(items)
    matrix = np.array([items[item_id] for item_id in item_ids])
    for query, vector in queries.items():
        scores = sum(matrix[:, i] * value for i, value in enumerate(vector))
        order = np.argsort(-scores, kind="stable")
        eligible = (n for n in order if (query, item_ids[n]) not in excluded)
        for rank_no, n in zip(range(1, 11), eligible):
            yield query, rank_no, item_ids[n], scores[n]


def get_top_ten_by_cosine(business_factors):
    unit_vectors = {
        business: v / (np.sqrt(sum(v * v)) or 1)
        for business, v in business_factors.items()
    }
    return get_top_ten_by_dot_product(
        unit_vectors, unit_vectors, {(business, business) for business in unit_vectors}
    )
