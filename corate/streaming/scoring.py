"""Streaming jobs that score prediction requests and track prediction accuracy."""

from pyspark.sql import DataFrame, SparkSession

from corate.functions.scalars import utc_date
from corate.operators.feed import GIVES_STARS, with_outcomes
from corate.operators.matrix import RatingMatrix, Ratings
from corate.operators.predict import ITEM_CF, PredictionMethod, predict
from corate.operators.ratings import HAS_IDS, RATING_KEYS
from corate.plans.scratch import materialize
from corate.plans.skew import build_key_filter, prefilter_by_keys
from corate.sources.tables import SCHEMAS
from corate.streaming.job import StreamingJob

_PREDICTIONS_SCHEMA = f"{SCHEMAS['score_requests']}, prediction double"


class RequestScorer(StreamingJob):
    """Appends one prediction per request to ``answers``. Requests missing an id go to ``set_aside``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratings: Ratings,
        method: PredictionMethod = ITEM_CF,
    ) -> None:
        super().__init__(spark, folder)
        self.matrix = RatingMatrix.of(ratings)
        self.method = method
        self.answers = self.table("answers", _PREDICTIONS_SCHEMA)
        self.set_aside = self.table("set_aside", SCHEMAS["score_requests"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["request_id"])

    def apply(self, batch: DataFrame, version: int) -> None:
        self.set_aside.write_changes(batch.where(f"NOT ({HAS_IDS})"), version)
        self.answers.write_changes(
            _score_requests(self.matrix, batch, self.method), version
        )


class PredictionFeedback(StreamingJob):
    """Joins each request to the rating that follows it, and maintains the ``daily`` RMSE.

    Run it on ``together(requests, feed)``. Either side may arrive first, and a late event may
    replace a request's outcome with an earlier one, so both sides are stored. Each micro-batch
    computes outcomes for its own requests and for earlier requests that its events may match, then
    applies the resulting deltas to the daily totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratings: Ratings,
        method: PredictionMethod = ITEM_CF,
        within_hours: int = 168,
    ) -> None:
        super().__init__(spark, folder)
        self.matrix = RatingMatrix.of(ratings)
        self.method = method
        self.within_hours = within_hours
        self.answers = self.table("answers", _PREDICTIONS_SCHEMA)
        self.events = self.table(
            "events",
            "event_id bigint, user_id string, business_id string, stars double, rated_at timestamp",
        )
        self.outcomes = self.table(
            "outcomes",
            "request_id bigint, requested_on date, prediction double, stars double",
            "request_id",
        )
        self.daily = self.table(
            "daily",
            "requested_on date, n_requests bigint, n_answered bigint, squares double, rmse double",
            "requested_on",
        )

    @staticmethod
    def together(requests: DataFrame, feed: DataFrame) -> DataFrame:
        """Union the request and rating streams so that a single checkpoint tracks both."""
        valid_requests = requests.where(HAS_IDS).dropDuplicates(["request_id"])
        return valid_requests.unionByName(
            feed.where(GIVES_STARS), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        requests = batch.where("request_id IS NOT NULL")
        self.answers.write_changes(
            _score_requests(self.matrix, requests, self.method), version
        )
        self.events.write_changes(
            batch.where("event_id IS NOT NULL").distinct(), version
        )

        predictions = self._unsettled(version)
        events = prefilter_by_keys(self.events.read(version), predictions, *RATING_KEYS)
        outcomes = with_outcomes(predictions, events, self.within_hours)
        date_expr = f"{utc_date('requested_at')} AS requested_on"
        self.outcomes.write_changes(outcomes.selectExpr("*", date_expr), version)

        totals = self.daily.totals_with(
            self.differences(version),
            version - 1,
            n_requests="sum(sign)",
            n_answered="sum(IF(stars IS NULL, 0, sign))",
            squares="sum(sign * pow(stars - prediction, 2))",
        )
        # Retracting squared errors can leave a zero total slightly negative due to rounding.
        rmse_expr = "sqrt(try_divide(abs(squares), n_answered)) AS rmse"
        self.daily.write_changes(totals.selectExpr("*", rmse_expr), version)

    def differences(self, version: int) -> DataFrame:
        """Return the outcomes written in ``version`` (``sign`` 1) and those they replace (-1)."""
        new = self.outcomes.changes(version - 1, version)
        old = self.outcomes.lookup(new, version - 1)
        return new.selectExpr("*", "1 AS sign").union(old.selectExpr("*", "-1"))

    def _unsettled(self, version: int) -> DataFrame:
        """Return the predictions from ``version``, plus earlier ones whose keys match its events."""
        new = self.answers.changes(version - 1, version)
        previous = self.answers.read(version - 1)
        if previous.isEmpty():
            return new
        filter_newly_rated = build_key_filter(
            self.events.changes(version - 1, version), *RATING_KEYS
        )
        return new.unionByName(materialize(filter_newly_rated(previous)))


def _score_requests(
    matrix: RatingMatrix, requests: DataFrame, method: PredictionMethod
) -> DataFrame:
    return requests.join(predict(matrix, requests, method), RATING_KEYS)
