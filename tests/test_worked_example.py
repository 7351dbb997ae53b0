"""Worked example of 19 ratings that covers every predictor branch and can be checked by hand."""

import pytest

from corate.operators import predict
from corate.operators.evaluate import pair_quality, rmse
from corate.operators.matrix import RatingMatrix
from corate.operators.ratings import prepare_ratings
from corate.operators.similarity import similar_pairs
from tests.helpers import assert_same_rows, make_df

STARS = {
    "u1": {"A": 5, "B": 3, "C": 4},
    "u2": {"A": 4, "B": 2, "C": 5, "D": 1},
    "u3": {"A": 1, "B": 5, "D": 4},
    "u4": {"A": 2, "C": 3},
    "u5": {"E": 4},
    "u6": {"F": 1, "G": 4},
    "u7": {"F": 4, "G": 1, "H": 5},
    "u8": {"F": 3},
}
NEAR = "neighbors"
NONE = "no_neighbors"
ZERO = "zero_weight"

# Maps each held-out rating to its expected user_cf, item_cf and item_jaccard predictions.
PREDICTIONS = {
    ("u1", "D", 2): [(2.0, NEAR), (3.333333, NEAR), (3.0, NEAR)],
    ("u1", "Z", 4): [(4.0, "cold_item")] * 3,
    ("u3", "C", 3): [(4.041758, NEAR), (2.130091, NEAR), (1.0, NEAR)],
    ("u4", "B", 4): [(2.388889, NEAR), (2.0, NEAR), (2.0, NEAR)],
    ("u5", "A", 5): [(4.0, NONE)] * 3,
    ("u6", "H", 2): [(2.5, ZERO), (2.5, NEAR), (2.5, NONE)],
    ("u8", "G", 3): [(2.583333, NEAR), (3.0, ZERO), (3.0, NEAR)],
    ("u9", "A", 3): [(3.0, "cold_user")] * 3,
    ("u9", "Z", 1): [(61 / 19, "cold_both")] * 3,
}


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix(
        make_df(spark, [(u, b, s) for u in STARS for b, s in STARS[u].items()])
    )


def test_similarity_threshold_is_inclusive(matrix):
    expected = {
        "AB": 3 / 4,
        "AC": 3 / 4,
        "AD": 0.5,
        "BC": 0.5,
        "BD": 2 / 3,
        "FG": 2 / 3,
        "GH": 0.5,
    }
    actual = similar_pairs(matrix).drop("n_common")
    assert_same_rows(
        actual, [(*pair, value) for pair, value in expected.items()], tolerance=0
    )


def test_similar_pairs_rejects_zero_threshold(matrix):
    with pytest.raises(ValueError, match="threshold"):
        similar_pairs(matrix, threshold=0)


@pytest.mark.parametrize(
    ("column", "predictor", "error"),
    [
        (0, predict.predict_user_cf, 1.053617),
        (1, predict.predict_item_cf, 1.186542),
        (2, predict.predict_item_jaccard, 1.296852),
    ],
)
def test_predictions_and_rmse_match_expected_values(
    spark, matrix, column, predictor, error
):
    ground_truth = make_df(spark, [*PREDICTIONS, *PREDICTIONS])
    predictions = predictor(matrix, ground_truth)
    expected = [(u, b, *results[column]) for (u, b, _), results in PREDICTIONS.items()]
    assert_same_rows(predictions, expected, tolerance=1e-6)
    assert_same_rows(rmse(predictions, ground_truth), [(error, 18)], tolerance=1e-6)


def test_prepare_ratings_maps_custom_columns_and_averages_unordered_duplicates(spark):
    raw_df = make_df(
        spark, [(1, 7, 2), (1, 7, 5), (2, None, 1)], "who int, what int, score int"
    )
    assert_same_rows(
        prepare_ratings(raw_df, "who", "what", "score"), [("1", "7", 3.5, 2)]
    )


def test_pair_quality_ignores_order_and_duplicates(spark):
    schema = "business_id_1 string, business_id_2 string"
    predicted_pairs = make_df(spark, ["ab", "ba", "cd"], schema)
    ground_truth = make_df(spark, ["ab", "ef", "gh"], schema)
    assert_same_rows(
        pair_quality(predicted_pairs, ground_truth), [(3, 2, 1, 0.5, 1 / 3)]
    )
    assert_same_rows(
        pair_quality(predicted_pairs.limit(0), ground_truth), [(3, 0, 0, None, 0.0)]
    )
