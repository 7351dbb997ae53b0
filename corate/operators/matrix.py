"""The rating matrix, prepared once for the operators that compare its rows or its columns.

Comparing vectors shuffles many times more rows than there are ratings. Ids are therefore encoded
as order-preserving 64-bit codes, each entry includes the sizes and means of both of its ids, and
skew is measured before a plan is chosen.
"""

from contextvars import copy_context
from dataclasses import dataclass, replace
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.scalars import double
from corate.operators.ratings import (
    AXES,
    RATING_KEYS,
    distinct_pairs,
    mean_ratings,
    other_axis,
)
from corate.plans import settings
from corate.plans.ordering import collect_top_rows
from corate.plans.scratch import materialize, materialize_with_metrics
from corate.plans.skew import MAX_HOT_KEYS, HotKeys, repartition_for_fanout

IS_WARM = "user IS NOT NULL AND business IS NOT NULL"
FALLBACK_BASIS = """CASE
    WHEN user_mean IS NOT NULL THEN 'user_mean'
    WHEN business_mean IS NOT NULL THEN 'business_mean'
    ELSE 'global_mean' END"""

# An id is a hub if the pairs it generates on its own exceed this fraction of the pair budget.
HUB_SHARE = 0.25


@dataclass(frozen=True)
class Vectors:
    """A view of the matrix along one axis: each ``id`` is a sparse vector over the other axis.

    ``entries`` has the columns id, size, mean, feature, feature_size and value. Two vectors
    co-occur once per shared feature, and ``n_meetings`` is the total co-occurrence count. ``hubs``
    maps the few features that account for a large part of that count to their sizes.
    ``widest_tail`` is an upper bound on non-hub feature size, and ``longest`` on vector size.
    """

    entries: DataFrame
    hot: HotKeys
    hubs: dict[int, int]
    widest_tail: int
    longest: int
    n_entries: int
    n_meetings: float

    @property
    def crowded(self) -> bool:
        """Whether there are too many co-occurrences per entry to enumerate them all."""
        return (
            self.n_meetings
            > settings.pairs_per_row(self.entries.sparkSession) * self.n_entries
        )

    @property
    def group_bound(self) -> str | int:
        """The ``bound`` for a tiled join on the feature: a constant if no group needs tiling."""
        max_feature_size = max(self.hubs.values(), default=self.widest_tail)
        fits_in_tile = max_feature_size <= settings.tile_rows(self.entries.sparkSession)
        return max_feature_size if fits_in_tile else "feature_size"

    def is_hub(self, column: str = "feature") -> str:
        """Return a SQL predicate that checks whether the feature in ``column`` is a hub."""
        codes = ", ".join(f"{hub}L" for hub in self.hubs)
        return f"{column} IN ({codes})" if codes else "false"

    def tail(self) -> "Vectors":
        """Drop the hub entries. Sizes and means still describe the full vectors."""
        n_hub_cooccurrences = sum(size * (size - 1) / 2 for size in self.hubs.values())
        entries = self.entries.where(f"NOT {self.is_hub()}")
        return replace(
            self,
            entries=entries,
            hubs={},
            n_meetings=self.n_meetings - n_hub_cooccurrences,
        )

    def as_sets(self) -> "Vectors":
        """Binarize the vectors by setting every value to 1."""
        return replace(self, entries=self.entries.withColumn("value", F.lit(1.0)))

    def where(self, condition: str) -> "Vectors":
        """Return the vectors whose id, size and mean satisfy ``condition``."""
        return replace(self, entries=self.entries.where(condition))

    def join(self, table: DataFrame, how: str) -> "Vectors":
        """Filter or enrich the vectors by joining a table with one row per ``id``."""
        return replace(self, entries=self.hot.join(self.entries, table, "id", how))

    def marked(self, ids: DataFrame) -> "Vectors":
        """Add a boolean ``fresh`` column indicating whether the vector's id is in ``ids``."""
        flagged = self.join(materialize(ids.selectExpr("id", "true AS fresh")), "left")
        return replace(self, entries=flagged.entries.fillna(False, "fresh"))


class RatingMatrix:
    """Ratings with one row per user and business, treated as binary if ``stars`` is absent.

    The ``passthrough_columns`` are preserved on each rating and its entries.
    """

    def __init__(self, ratings: DataFrame, *passthrough_columns: str) -> None:
        spark = ratings.sparkSession
        self._scope, self._lock = copy_context(), Lock()
        self._entries: DataFrame | None = None
        self._expected: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()
        self._carried = passthrough_columns
        stars = "stars" if "stars" in ratings.columns else "1D AS stars"
        sorted_ratings = ratings.selectExpr(
            *RATING_KEYS, stars, *passthrough_columns
        ).sortWithinPartitions("user_id")
        self.ratings = materialize(sorted_ratings, compression="zstd")
        self.ids, metrics = materialize_with_metrics(
            mean_ratings(self.ratings)
            .toDF("axis", "id", "mean", "size")
            .orderBy("axis", "id")
            .withColumn("code", F.monotonically_increasing_id()),
            n_ids="count(*)",
            n_ratings="coalesce(sum(size), 0) DIV 2",
            mean="try_divide(sum(mean * size), sum(size))",
            **{
                axis: f"sum(IF(axis = '{axis}', size / 2 * (size - 1), 0))"
                for axis in AXES
            },
        )
        self.n_ids: int = metrics["n_ids"]
        self.n_ratings: int = metrics["n_ratings"]
        self.mean: float | None = metrics["mean"]
        self._meetings_in = {axis: metrics[axis] or 0.0 for axis in AXES}
        self._hub_meetings = HUB_SHARE * settings.pairs_per_row(spark) * self.n_ratings

        # Only a bounded number of ids can exceed this size, regardless of id cardinality.
        self._light_size = self.n_ratings // (10 * MAX_HOT_KEYS)
        heavy_hitters = self.ids.where(f"size > {self._light_size}").selectExpr(
            "axis",
            "code",
            "size",
            "array(xxhash64(id), xxhash64(code))",
            "xxhash64(xxhash64(id))",
        )
        self._heaviest = collect_top_rows(
            heavy_hitters, [F.desc("size"), "code"], MAX_HOT_KEYS
        )
        if len(self._heaviest) == MAX_HOT_KEYS:
            self._light_size = self._heaviest[-1].size
        self._light_sizes = self._largest_unlisted()
        self.hot = HotKeys.from_hashes(
            spark,
            [(key, size) for _, _, size, hashes, _ in self._heaviest for key in hashes],
        )

    @classmethod
    def of(cls, ratings: "Ratings") -> "RatingMatrix":
        """Build a matrix from a ratings DataFrame, or return an existing matrix unchanged."""
        return ratings if isinstance(ratings, cls) else cls(ratings)

    @property
    def entries(self) -> DataFrame:
        """The encoded ratings, with the columns that ``locate`` adds. Materialized lazily."""
        with self._lock:
            if self._entries is None:
                # The first access may happen in a shorter-lived scratch scope than the matrix's.
                self._entries = self._scope.run(
                    materialize, self._coded(), compression="zstd"
                )
            return self._entries

    @property
    def fallback(self) -> str:
        """SQL fallback for ``locate`` output: user mean, then business mean, then global mean."""
        return f"coalesce(user_mean, business_mean, {double(self.mean)})"

    def by(self, axis: str) -> Vectors:
        """Return users as vectors over businesses, or businesses as vectors over users."""
        feature_axis = other_axis(axis)
        entries = self.entries.selectExpr(
            f"{axis} AS id",
            f"{axis}_size AS size",
            f"{axis}_mean AS mean",
            f"{feature_axis} AS feature",
            f"{feature_axis}_size AS feature_size",
            "stars AS value",
            *self._carried,
        )
        features = [
            (row.code, row.size) for row in self._heaviest if row.axis == feature_axis
        ]
        hubs = [
            (code, n) for code, n in features if n * (n - 1) / 2 > self._hub_meetings
        ]
        hubs = hubs[: settings.max_hubs(entries.sparkSession)]
        return Vectors(
            entries,
            self.hot,
            hubs=dict(hubs),
            widest_tail=self.size_bound(feature_axis, skipping=len(hubs)),
            longest=self.size_bound(axis),
            n_entries=self.n_ratings,
            n_meetings=self._meetings_in[feature_axis],
        )

    def hot_codes(self, axis: str) -> list[int]:
        """Return the codes of ``axis`` with too many ratings for one task, in ascending order."""
        limit = settings.hot_key_rows(self.ratings.sparkSession)
        return sorted(
            row.code for row in self._heaviest if row.axis == axis and row.size > limit
        )

    def clustered(self, df: DataFrame, axis: str) -> DataFrame:
        """Repartition by the codes of ``axis``, splitting hot keys across partitions.

        If the axis has no hot keys, grouping by it afterwards needs no further shuffle.
        """
        if self.size_bound(axis) <= settings.hot_key_rows(df.sparkSession):
            return repartition_for_fanout(df, axis)
        return self.hot.clustered(df, axis)

    def lookup(self, axis: str) -> DataFrame:
        """Return an axis's ids with code, size and mean, e.g. (user_id, user, user_size, ...)."""
        return self._axis(axis).selectExpr(
            f"id AS {axis}_id",
            f"code AS {axis}",
            f"size AS {axis}_size",
            f"mean AS {axis}_mean",
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``lookup`` columns of both axes. They are null for an id without ratings."""
        for axis in AXES:
            df = self.hot.join(df, self.lookup(axis), f"{axis}_id", "left")
        return df

    def located_pairs(self, requests: DataFrame) -> DataFrame:
        """Return the distinct (user_id, business_id) in ``requests``, with ``locate`` columns."""
        if requests in self._expected:
            return self._expected[requests]
        return self.locate(distinct_pairs(requests))

    def expect(self, requests: DataFrame) -> None:
        """Materialize and cache the ``located_pairs`` of ``requests`` for reuse across methods."""
        self._expected[requests] = materialize(
            self.located_pairs(requests), compression="zstd"
        )

    def codes(self, df: DataFrame, axis: str) -> DataFrame:
        """Return the codes of the known users or businesses in ``df`` as an ``id`` column."""
        distinct_ids = df.selectExpr(f"{axis}_id AS id").distinct()
        return (
            self._axis(axis)
            .join(distinct_ids, "id", "left_semi")
            .selectExpr("code AS id")
        )

    def decode(self, df: DataFrame, axis: str, **column_mapping: str) -> DataFrame:
        """Add the original ids for encoded columns, given as ``code_column="id_column"``."""
        hot_keys = self.hot if self.hot_codes(axis) else HotKeys()
        for code_column, id_column in column_mapping.items():
            ids = self._axis(axis).selectExpr(
                f"code AS {code_column}", f"id AS {id_column}"
            )
            df = hot_keys.join(df, ids, code_column)
        return df

    def decode_pairs(self, pairs: DataFrame, axis: str, *columns: str) -> DataFrame:
        """Select the original ids for ``id_1`` and ``id_2``, followed by the SQL ``columns``."""
        left_id, right_id = f"{axis}_id_1", f"{axis}_id_2"
        return self.decode(pairs, axis, id_1=left_id, id_2=right_id).selectExpr(
            left_id, right_id, *columns
        )

    def size_bound(self, axis: str, skipping: int = 0) -> int:
        """Return an upper bound on ratings per ``axis`` id, excluding the ``skipping`` largest."""
        sizes = [row.size for row in self._heaviest if row.axis == axis][skipping:]
        return sizes[0] if sizes else self._light_sizes.get(axis, self._light_size)

    def _largest_unlisted(self) -> dict[str, int]:
        """Return the maximum size per axis among ids that are not heavy hitters.

        The default bound grows with the number of ratings. Once it exceeds the tile size it could
        select plans for long vectors when there are none, so only then is the actual size computed.
        """
        if self._light_size <= settings.tile_rows(self.ids.sparkSession):
            return {}
        infrequent_ids = self.ids.where(f"size <= {self._light_size}")
        return dict(infrequent_ids.groupBy("axis").max("size").collect())

    def _coded(self) -> DataFrame:
        """Encode the ids, joining on their hashes if cardinality is high and no hashes collide."""
        spark = self.ratings.sparkSession
        hash_collisions = (
            self.ids.groupBy("axis", F.xxhash64("id")).count().where("count > 1")
        )
        key_types_match = (
            len({dtype for _, dtype in self.ratings.select(*RATING_KEYS).dtypes}) == 1
        )
        exceeds_broadcast_limit = self.n_ids > settings.broadcast_rows(spark)
        if not (
            exceeds_broadcast_limit and key_types_match and hash_collisions.isEmpty()
        ):
            return self.locate(self.ratings).drop(*RATING_KEYS)
        hot_keys = HotKeys.from_hashes(
            spark, [(key, size) for _, _, size, _, key in self._heaviest]
        )
        df = self.ratings.withColumns(
            {join_key: F.xxhash64(join_key) for join_key in RATING_KEYS}
        )
        for axis, join_key in zip(AXES, RATING_KEYS):
            id_lookup = self.lookup(axis).where(f"{join_key} IS NOT NULL")
            df = hot_keys.join(
                df,
                id_lookup.withColumn(join_key, F.xxhash64(join_key)),
                join_key,
                "left",
            )
        return df.drop(*RATING_KEYS)

    def _axis(self, axis: str) -> DataFrame:
        return self.ids.where(f"axis = '{axis}'")


Ratings = DataFrame | RatingMatrix
