"""Streaming jobs that incrementally update ratings and their aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions.scalars import aliased_columns, utc_date
from corate.jobs.rating_store import RatingStore
from corate.operators.feed import COUNTS, deciding_events, is_late
from corate.operators.ratings import RATING_KEYS
from corate.sources.lines import (
    filter_valid_lines,
    number_lines,
    rejected_lines,
    split_fields,
    with_file_metadata,
)
from corate.sources.tables import LINES_SCHEMA, SCHEMAS
from corate.sources.versioned import VersionedTable
from corate.streaming.job import StreamingJob


class LineLoader(StreamingJob):
    """Appends the valid rows of a line table to ``ratings``, and invalid rows to ``quarantine``.

    A stream has no first line, so headers are quarantined like any line without valid stars.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "line_no bigint, file_name string, user_id string, business_id string, stars double"
        self.ratings = self.table("ratings", schema)
        self.quarantine = self.table("quarantine", f"{LINES_SCHEMA}, reason string")

    def apply(self, batch: DataFrame, version: int) -> None:
        parsed = split_fields(batch)
        self.quarantine.write_changes(rejected_lines(parsed), version)
        self.ratings.write_changes(filter_valid_lines(parsed), version)


class TextLoader(LineLoader):
    """Loads a stream of plain text files, and numbers the lines within each file."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_file_metadata(stream)

    def stage(self, batch: DataFrame) -> DataFrame:
        return super().stage(number_lines(batch, per_file=True))


class CurrentRatings(StreamingJob):
    """Upserts the latest effective feed event for each (user, business) pair into ``current``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "user_id string, business_id string, stars double, "
            "withdrawn boolean, event_id bigint, rated_at timestamp"
        )
        self.current = self.table("current", schema, *RATING_KEYS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deciding_events(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.current.write_changes(batch, version)


class BusinessMeans(StreamingJob):
    """Maintains each business's mean rating. Updates and withdrawals retract the previous stars."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = RatingStore(spark, folder)
        schema = "business_id string, n_ratings bigint, total_stars double, mean_stars double"
        self.means = self.table("means", schema, "business_id")

    def seed(self, ratings: DataFrame) -> None:
        """Initialize the store and means from ``ratings``, unless they are already seeded."""
        self.store.create(ratings)
        agg_exprs = {
            "n_ratings": "count(*)",
            "total_stars": "sum(stars)",
            "mean_stars": "avg(stars)",
        }
        means = (
            self.store.ratings(0)
            .groupBy("business_id")
            .agg(*aliased_columns(agg_exprs))
        )
        self.means.write_snapshot(means, 0)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.store.merge(batch, version)
        totals = _compute_updated_totals(
            self.means,
            self.store.changes(version - 1, version),
            version,
            n_ratings="count(stars) - count(previous_stars)",
            total_stars="sum(coalesce(stars, 0) - coalesce(previous_stars, 0))",
        )
        self.means.write_changes(totals, version, deleted="n_ratings = 0")


class DailyActivity(StreamingJob):
    """Counts events per business and UTC day. Late events are counted and stored separately."""

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        self.is_late = is_late(late_after_hours)
        schema = (
            "business_id string, rated_on date, n_ratings bigint, n_withdrawals bigint, "
            "n_late bigint, total_stars double, mean_stars double"
        )
        self.activity = self.table("activity", schema, "business_id", "rated_on")
        self.late_events = self.table("late_events", SCHEMAS["rating_feed"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.where(COUNTS).dropDuplicates(["event_id"])

    def apply(self, batch: DataFrame, version: int) -> None:
        self.late_events.write_changes(batch.where(self.is_late), version)
        events = batch.selectExpr(
            "*", f"{utc_date('rated_at')} AS rated_on", f"{self.is_late} AS late"
        )
        totals = _compute_updated_totals(
            self.activity,
            events,
            version,
            n_ratings="count_if(NOT late AND NOT withdrawn)",
            n_withdrawals="count_if(NOT late AND withdrawn)",
            n_late="count_if(late)",
            total_stars="sum(IF(late OR withdrawn, 0, stars))",
        )
        self.activity.write_changes(totals, version)


def _compute_updated_totals(
    table: VersionedTable, changes: DataFrame, version: int, **delta_exprs: str
) -> DataFrame:
    """Return the updated totals and mean for the keys of ``table`` that occur in ``changes``."""
    totals = table.totals_with(changes, version - 1, **delta_exprs)
    return totals.withColumn("mean_stars", F.try_divide("total_stars", "n_ratings"))
