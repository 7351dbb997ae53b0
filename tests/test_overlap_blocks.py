"""Test that blockwise neighbor weighting matches a pairwise comparison of all vectors."""

from collections import defaultdict

import pytest

from corate.operators.matrix import RatingMatrix
from corate.operators.overlap import (
    all_overlaps,
    overlaps_for_requests,
    overlaps_by_vector,
    overlaps_for_entries,
)
from corate.operators.predict import ITEM_CF, METHODS, PredictionRequests, predict
from tests.helpers import (
    assert_same_rows,
    make_df,
    random_ratings,
    to_tuples,
    new_session,
    shuffled_columns,
)

SMALL_BLOCKS_CONF = {
    "spark.corate.blockRatings": 2000,
    "spark.sql.shuffle.partitions": 2,
}
PAIRS = [
    (f"u{u:03d}", f"b{b:03d}", 3.0) for u in range(0, 62, 3) for b in range(0, 42, 2)
]


@pytest.fixture(scope="module")
def matrix(spark):
    session = new_session(spark, SMALL_BLOCKS_CONF | {"spark.corate.hotKeyRows": 32})
    return RatingMatrix(make_df(session, random_ratings()))


def test_blockwise_overlaps_match_join_overlaps(matrix):
    vectors = matrix.by("business")
    assert not vectors.crowded and matrix.hot_codes("business")
    expected = to_tuples(overlaps_for_entries(vectors, vectors.entries))
    assert_same_rows(overlaps_by_vector(vectors), expected)
    assert_same_rows(
        all_overlaps(vectors), [row for row in expected if row[0] < row[1]]
    )


@pytest.mark.parametrize("site", ["id", "feature"])
def test_request_overlaps_include_all_neighbors_for_either_partition_key(matrix, site):
    vectors = matrix.by("user")
    entries_by_id = defaultdict(dict)
    for vector_id, feature, value in to_tuples(
        vectors.entries.select("id", "feature", "value")
    ):
        entries_by_id[vector_id][feature] = value
    raters = {
        f: [b for b in entries_by_id if f in entries_by_id[b]]
        for f in set().union(*entries_by_id.values())
    }
    requests = [
        (a, len(entries_by_id[a]), target, len(raters[target]))
        for a in sorted(entries_by_id)[::4]
        for target in sorted(raters)[::5]
    ]
    expected = [
        (
            a,
            target,
            b,
            len(entries_by_id[b]),
            entries_by_id[b][target],
            len(co_rated),
            sum(entries_by_id[a][f] for f in co_rated),
        )
        for a, _, target, _ in requests
        for b in raters[target]
        if (co_rated := entries_by_id[a].keys() & entries_by_id[b].keys())
    ]
    schema = "id bigint, size bigint, target bigint, target_size bigint"
    actual = overlaps_for_requests(
        vectors, make_df(matrix.ids.sparkSession, requests, schema), site, ["size"]
    )
    columns = ["id_1", "target", "id_2", "size_2", "value_2", "n_common", "sum_1"]
    assert_same_rows(actual.select(*columns), expected)


def test_hot_key_handling_does_not_change_predictions(spark, matrix):
    method = METHODS["user_cf"]
    expected = predict(make_df(spark, random_ratings()), make_df(spark, PAIRS), method)
    assert_same_rows(
        predict(matrix, make_df(matrix.ids.sparkSession, PAIRS), method), expected
    )


def test_neighbor_pairs_are_not_shuffled(spark):
    session = new_session(spark, SMALL_BLOCKS_CONF)
    requests = PredictionRequests(
        make_df(session, random_ratings()), make_df(session, PAIRS)
    )
    shuffles = shuffled_columns(requests.neighborhoods(ITEM_CF).tally())
    assert shuffles and not any("id_2" in columns for columns in shuffles)
