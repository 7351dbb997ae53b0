"""Test that prediction cases run together share a single lookup of the validation pairs."""

from corate.jobs.predict_ratings import run_cases
from corate.operators.matrix import RatingMatrix
from tests.helpers import assert_same_rows


def test_cases_share_one_lookup(spark, monkeypatch, tmp_path):
    train = tmp_path / "train.csv"
    validation = tmp_path / "val.csv"
    train.write_text("user_id,business_id,stars\na,x,1\nb,x,2\nb,y,5\n")
    validation.write_text("user_id,business_id,stars\na,y,3\n")
    lookups, original_locate = [], RatingMatrix.locate
    monkeypatch.setattr(
        RatingMatrix,
        "locate",
        lambda matrix, df: lookups.append(df) or original_locate(matrix, df),
    )
    reports = run_cases(
        spark, str(train), str(validation), [3, 4], str(tmp_path / "out")
    )
    assert_same_rows(
        reports, [(3, "item_cf", 1, 1, 2.0), (4, "item_jaccard", 1, 1, 2.0)]
    )
    assert [df.columns for df in lookups].count(["user_id", "business_id"]) == 1
