"""End-to-end tests for the CLI jobs. All input files, including malformed lines, are synthetic."""

import csv
import math

import pytest

from corate.cli import STATE_STORE_SETTING, main
from corate.jobs.predict_ratings import run_cases
from corate.queries import files
from corate.queries import sql_parts as sql
from corate.sources.results import read_predictions
from corate.sources.tables import table_path
from corate.streaming.ratings import CurrentRatings
from tests.helpers import assert_same_rows, to_tuples, run_sql
from tests.market import HEADER


def write_text_file(path, *lines):
    path.write_text("\n".join([HEADER, *lines]))
    return str(path)


def read_table(spark, path):
    return spark.read.parquet(str(path))


def read_csv_rows(output_dir):
    """Return the header shared by all CSV part files, followed by their data rows."""
    parts = [
        list(csv.reader(part.open(newline="")))
        for part in sorted(output_dir.glob("*.csv"))
    ]
    (header,) = {tuple(part[0]) for part in parts}
    return [list(header), *(row for part in parts for row in part[1:])]


@pytest.mark.parametrize("options", [[], ["--exact"]])
def test_similar_rerun_overwrites_pairs_and_preserves_input(spark, tmp_path, options):
    header = ["business_id_1", "business_id_2", "similarity"]
    source = write_text_file(
        tmp_path / "in.csv", "u,b", "u,a,none", HEADER, "v,a,3", "u,a,1", ",a,3"
    )
    main(["similar", source, str(tmp_path), *options])
    assert read_csv_rows(tmp_path / "pairs") == [header, ["a", "b", "0.5"]]
    rejected = read_table(spark, tmp_path / "rejected_lines").drop("file_name")
    assert_same_rows(rejected, [(7, ",a,3", "missing_id")])

    main(["similar", write_text_file(tmp_path / "in.csv"), str(tmp_path), *options])
    assert read_csv_rows(tmp_path / "pairs") == [header]
    assert spark.read.csv(str(tmp_path / "pairs"), header=True).count() == 0
    assert (tmp_path / "in.csv").read_text() == HEADER


def test_prediction_by_case_number(spark, tmp_path, capsys):
    train = write_text_file(
        tmp_path / "t.csv", "u,a,1", "u,a,4", "u,a,bad", "v,a,2", "v,b,5"
    )
    validation = write_text_file(tmp_path / "v.csv", "u,b,3", "u,b,3", "w,b,", "short")
    main(["predict", train, validation, "3", str(tmp_path / "out")])
    header, *rows = read_csv_rows(tmp_path / "out/item_cf/predictions")
    assert header == ["user_id", "business_id", "prediction"]
    assert sorted(rows) == [["u", "b", "4.0"], ["w", "b", "5.0"]]
    assert_same_rows(
        read_table(spark, tmp_path / "out/item_cf/report"), [("item_cf", 2, 2, 1.0)]
    )
    assert "item_cf" in capsys.readouterr().out
    for name, reasons in {
        "train": ["bad_stars"],
        "val": ["bad_stars", "short"],
    }.items():
        rejected = read_table(spark, tmp_path / "out/item_cf/rejected_lines" / name)
        assert sorted(row.reason for row in rejected.collect()) == reasons


def test_lsh_prediction_from_text_to_csv(spark, tmp_path):
    train_lines = [
        "u,a,4",
        "u,far,1",
        *(f"{user},{business},3" for user in "mnopqrst" for business in "ab"),
    ]
    train_lines += [f"other{n},far,2" for n in range(200)]
    train = write_text_file(tmp_path / "t", *train_lines)
    validation = write_text_file(tmp_path / "v", "u,b,5")
    main(["predict", train, validation, "item_lsh", str(tmp_path)])
    assert read_csv_rows(tmp_path / "item_lsh/predictions")[1:] == [["u", "b", "4.0"]]
    assert_same_rows(
        read_table(spark, tmp_path / "item_lsh/report"), [("item_lsh", 1, 1, 1.0)]
    )


def test_score_uses_model_saved_by_fit(spark, market_tables, tmp_path):
    model_path = str(tmp_path / "model")
    requests_path = table_path(market_tables, "score_requests")
    main(["fit", table_path(market_tables, "ratings_train"), model_path])
    main(["score", model_path, requests_path, str(tmp_path)])
    vectors = {
        row[:2]: row.factors
        for row in read_table(spark, f"{model_path}/factors").collect()
    }
    predictions = {
        (("user", u), ("business", b)): p
        for u, b, p in read_csv_rows(tmp_path / "predictions")
    }
    known_pairs = [pair for pair in predictions if vectors.keys() >= set(pair)]
    assert len(known_pairs) > 10
    dot_products = [math.sumprod(*map(vectors.get, pair)) for pair in known_pairs]
    assert [float(predictions[pair]) for pair in known_pairs] == pytest.approx(
        dot_products
    )


@pytest.mark.parametrize("case", ["0", "5", "best"])
def test_unknown_case_fails_fast(case):
    with pytest.raises(SystemExit, match="2"):
        main(["predict", "train", "validation", case, "output"])
    with pytest.raises(ValueError, match="case"):
        run_cases(None, "train", "validation", [1, case], "output")


def test_case_reports_match_output_and_rerun_preserves_other_cases(
    spark, market_tables, tmp_path
):
    paths = [table_path(market_tables, name) for name in ("train_lines", "val_lines")]
    reports = run_cases(spark, *paths, [1, 2, 3, 4], str(tmp_path)).collect()
    ground_truth = to_tuples(
        run_sql(market_tables, f"WITH {sql.FILE_INPUTS} FROM truth")
    )
    expected = []
    for case, method in enumerate(
        ["als", "user_cf", "item_cf", "item_jaccard"], start=1
    ):
        output_rows = read_predictions(
            spark, f"{tmp_path}/{method}/predictions"
        ).collect()
        predictions = {(u, b): value for u, b, value in output_rows}
        squared_errors = [
            (s - predictions[u, b]) ** 2
            for u, b, s in ground_truth
            if (u, b) in predictions
        ]
        rmse = math.sqrt(sum(squared_errors) / len(squared_errors))
        expected.append((case, method, len(output_rows), len(squared_errors), rmse))
    assert_same_rows(reports, expected)
    expected_jaccard = run_sql(
        market_tables, files.JACCARD_FILE_PREDICTIONS_SQL
    ).drop_columns("basis")
    assert_same_rows(output_rows, expected_jaccard)

    def list_output_files():
        return [set((tmp_path / row.method).rglob("*")) for row in reports]

    files_before = list_output_files()
    run_cases(spark, *paths, [4], str(tmp_path))
    assert [old != new for old, new in zip(files_before, list_output_files())] == [
        r.case_no == 4 for r in reports
    ]


def test_load_is_idempotent(spark, tmp_path, capsys):
    train = write_text_file(tmp_path / "t", "u,a,1", "u")
    validation = write_text_file(tmp_path / "v", "u,b,2")
    for _ in range(2):
        main(["load", train, validation, str(tmp_path / "out")])
    ratings = read_table(spark, tmp_path / "out/ratings")
    assert_same_rows(ratings, [(2, "u", "a", 1.0, "train"), (2, "u", "b", 2.0, "val")])
    quarantine = read_table(spark, tmp_path / "out/quarantine").drop("file_name")
    assert_same_rows(quarantine, [(3, "u", "short", "train")])
    main(["validate", train])
    assert train in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, market_tables, tmp_path):
    with pytest.raises(SystemExit, match="--feed"):
        main(["stream", "current-ratings", str(tmp_path)])
    main(
        [
            "stream",
            "current-ratings",
            str(tmp_path),
            "--feed",
            f"{market_tables}/rating_feed*",
        ]
    )
    assert CurrentRatings(spark, str(tmp_path)).current.read().count() > 0
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    spark.conf.unset(STATE_STORE_SETTING)
