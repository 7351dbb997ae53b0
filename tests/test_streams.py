"""Tests for streaming jobs with out-of-order input batches and mid-batch interruptions."""

import numpy as np
import pytest

from corate.operators.als import AlsParams
from corate.sources.tables import read_table, stream_text
from corate.streaming.ratings import (
    BusinessMeans,
    CurrentRatings,
    DailyActivity,
    TextLoader,
)
from corate.streaming.scoring import PredictionFeedback, RequestScorer
from tests.helpers import assert_same_rows
from tests.market import HEADER

N_BATCHES = 3


def test_text_files_are_loaded_incrementally(spark, tmp_path):
    job = TextLoader(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name in "ab":
        (input_dir / f"{name}.csv").write_text(f"{HEADER}\nu,{name},4\n\nv,{name},2\n")
        job.catch_up(stream_text(spark, str(input_dir)))
    expected = [
        (n, u, name, s) for name in "ab" for n, u, s in ((2, "u", 4.0), (4, "v", 2.0))
    ]
    assert_same_rows(job.ratings.read().drop("file_name"), expected)
    reasons = job.quarantine.read().select("line_no", "reason")
    assert_same_rows(reasons, [(1, "bad_stars"), (3, "short")] * 2)
