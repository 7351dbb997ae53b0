"""Test that a feedback batch sorts only the affected requests and the events for their pairs."""

from datetime import UTC, datetime, timedelta

from corate.sources.tables import SCHEMAS
from corate.streaming import scoring
from tests.helpers import assert_same_rows, make_df, to_tuples

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def make_event(event_id: int, user: str, stars: float, offset_hours: int) -> tuple:
    return (
        event_id,
        user,
        "x",
        stars,
        False,
        *[NOON + timedelta(hours=offset_hours)] * 2,
    )


def test_batch_skips_unrelated_events_and_unaffected_requests(
    spark, tmp_path, monkeypatch
):
    job = scoring.PredictionFeedback(
        spark, str(tmp_path), make_df(spark, [("a", "x", 3.0)])
    )
    calls = []
    original_with_outcomes = scoring.with_outcomes

    def spy_with_outcomes(requests, events, hours):
        calls.append(
            (sorted(to_tuples(requests.select("request_id"))), events.count() < 20)
        )
        return original_with_outcomes(requests, events, hours)

    def apply_batch(requests, events, version):
        requests_df = make_df(spark, requests, SCHEMAS["score_requests"])
        job.apply(
            job.together(requests_df, make_df(spark, events, SCHEMAS["rating_feed"])),
            version,
        )

    monkeypatch.setattr(scoring, "with_outcomes", spy_with_outcomes)
    unrelated_events = [make_event(n, f"u{n}", 1.0, 1) for n in range(200)]
    matching_events = [make_event(200, "a", 5.0, 2), make_event(201, "b", 4.0, 2)]
    apply_batch(
        [(1, "a", "x", NOON), (2, "b", "x", NOON)],
        unrelated_events + matching_events,
        1,
    )
    apply_batch([(3, "a", "x", NOON)], [make_event(202, "b", 2.0, 1)], 2)
    outcomes = job.outcomes.read().select("request_id", "stars")
    assert_same_rows(outcomes, [(1, 5.0), (2, 2.0), (3, 5.0)])
    assert_same_rows(job.daily.read(), [(NOON.date(), 3, 3, 9.0, 3**0.5)])
    assert calls == [([(1,), (2,)], True), ([(2,), (3,)], True)]
