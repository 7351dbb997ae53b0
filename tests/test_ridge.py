"""Tests for the partitioning and caching of repeated joins that feed grouped ridge regression."""

from functools import partial

import numpy as np
import pytest
from corate.operators.matrix import RatingMatrix
from corate.operators.ratings import AXES, other_axis
from corate.plans.skew import HotKeys
from tests.helpers import make_df, solve_ridge, to_tuples, new_session


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_repeated_join_colocates_user_rows_and_splits_hot_business(
    spark, broadcast_rows
):
    settings = {
        "spark.corate.broadcastRows": broadcast_rows,
        "spark.corate.hotKeyRows": 12,
    }
    ratings = [
        (f"u{n}", business, 3.0)
        for n in range(60)
        for business in ("hot", f"b{n % 20}")
    ]
    matrix = RatingMatrix(make_df(new_session(spark, settings), ratings))
    for axis, n_split in zip(AXES, (0, 1)):
        join_key = other_axis(axis)
        cluster_by_axis = partial(matrix.clustered, axis=axis)
        with matrix.hot.repeated_join(
            matrix.entries, join_key, matrix.n_ids, cluster_by_axis
        ) as join:
            joined = join(matrix.lookup(join_key).select(join_key))
            partition_assignments = to_tuples(
                joined.selectExpr(axis, "spark_partition_id()")
            )
        codes = [code for code, _ in set(partition_assignments)]
        assert len(partition_assignments) == len(ratings)
        assert len({code for code in codes if codes.count(code) > 1}) == n_split


def test_exiting_nested_repeated_join_preserves_outer_cache(spark, capsys):
    df = spark.range(10)
    with HotKeys().repeated_join(df, "id", 5) as join:
        with HotKeys().repeated_join(df, "id", 5):
            pass
        join(spark.range(5)).explain()
    assert "InMemoryTableScan" in capsys.readouterr().out
