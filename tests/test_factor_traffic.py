"""Test that factor vectors are shuffled only to the blocks that need them."""

import numpy as np

from corate.operators import als
from tests.helpers import assert_same_rows, make_df, new_session


def test_vectors_are_not_shuffled_across_blocks_for_disconnected_components(
    spark, monkeypatch
):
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
    params = als.AlsParams(iterations=1)
    expected = als.fit_als(make_df(spark, rows), params).factors
    matrix = als.RatingMatrix(
        make_df(new_session(spark, {"spark.corate.blockRatings": 200}), rows)
    )
    shuffled_messages = []
    original_shuffle = als._delivered

    def spy_shuffle(messages, n_blocks):
        shuffled_messages.extend(messages.collect())
        return original_shuffle(messages, n_blocks)

    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    n_cached = get_cached_rdds().size()
    with als._managed_layout(matrix) as layout:
        monkeypatch.setattr(als, "_delivered", spy_shuffle)
        (checkpoint,) = als._run_iterations(layout, params)
    fitted = matrix.ids.join(layout.vectors(checkpoint, params.rank), "code")
    assert_same_rows(fitted.select("id", "factors"), expected.select("id", "factors"))
    vectors = als.kernels._rows_to_table(
        message for message in shuffled_messages if message[1] == "vectors"
    )
    assert [als.kernels._decompress_scalar(data) for data in vectors["data"]] == [
        b""
    ] * 12
    assert get_cached_rdds().size() <= n_cached
