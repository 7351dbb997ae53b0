"""Cleaning, deduplication and summary statistics for ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.scalars import is_finite, aliased_columns
from corate.plans.scratch import materialize
from corate.plans.skew import HotKeys

AXES = ("user", "business")
RATING_KEYS = ["user_id", "business_id"]
BUSINESS_PAIR_COLUMNS = ["business_id_1", "business_id_2"]
HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"
IS_VALID_RATING = f"{HAS_IDS} AND {is_finite('stars')}"


def other_axis(axis: str) -> str:
    """Return the opposite axis: ``business`` for ``user``, and vice versa."""
    if axis not in AXES:
        raise ValueError(f"axis must be one of {AXES}, not {axis!r}")
    return "business" if axis == "user" else "user"


def prepare_ratings(
    df: DataFrame,
    user: str = "user_id",
    business: str = "business_id",
    stars: str = "stars",
    order_by: str | None = None,
) -> DataFrame:
    """Clean and deduplicate a table to one rating per user and business.

    Rows with a null id or without finite stars are dropped first, so they never override a valid
    rating. ``n_versions`` counts the remaining rows per pair. If ``order_by`` is given, the rating
    with the highest value in that column is kept and the column is included in the output.
    Otherwise, duplicate ratings are averaged.
    """
    valid_ratings = df.select(
        F.col(user).cast("string").alias("user_id"),
        F.col(business).cast("string").alias("business_id"),
        F.col(stars).cast("double").alias("stars"),
        *([order_by] if order_by else []),
    ).where(IS_VALID_RATING)
    if order_by:
        aggregates = [
            F.max_by("stars", order_by).alias("stars"),
            F.max(order_by).alias(order_by),
        ]
    else:
        aggregates = [F.avg("stars").alias("stars")]
    # Range partitioning colocates a user's ratings for better compression, while still splitting
    # very active users across partitions.
    partitioned = valid_ratings.repartitionByRange(*RATING_KEYS)
    return partitioned.groupBy(*RATING_KEYS).agg(
        *aggregates, F.count("*").alias("n_versions")
    )


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct (user_id, business_id) pairs with non-null ids, regardless of stars."""
    return df.where(HAS_IDS).select(*RATING_KEYS).distinct()


def unpivot_axes(df: DataFrame) -> DataFrame:
    """Unpivot each row into two (axis, id, other_id) rows, keyed by user and by business."""
    stack_expr = (
        "stack(2, 'user', user_id, business_id, 'business', business_id, user_id)"
    )
    other_columns = [name for name in df.columns if name not in RATING_KEYS]
    return df.selectExpr(f"{stack_expr} AS (axis, id, other_id)", *other_columns)


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """Return (axis, id, mean_stars, n_ratings) for every user and business."""
    aggregates = {"mean_stars": "avg(stars)", "n_ratings": "count(*)"}
    return unpivot_axes(ratings).groupBy("axis", "id").agg(*aliased_columns(aggregates))


def matrix_profile(ratings: DataFrame) -> DataFrame:
    """Count ids, ratings and co-rating pairs per axis, in power-of-two buckets of ratings per id."""
    degrees = mean_ratings(ratings).selectExpr(
        "axis",
        "n_ratings AS degree",
        "shiftleft(1L, length(bin(n_ratings)) - 1) AS min_degree",
    )
    aggregates = {
        "n_ids": "count(*)",
        "n_ratings": "sum(degree)",
        "max_degree": "max(degree)",
        "n_co_ratings": "sum(degree * (degree - 1) DIV 2)",
    }
    return (
        degrees.groupBy("axis", "min_degree")
        .agg(*aliased_columns(aggregates))
        .selectExpr(
            "*", "n_ratings / sum(n_ratings) OVER (PARTITION BY axis) AS rating_share"
        )
    )


def estimate_neighbor_counts(
    rating_pairs: DataFrame, precision_bits: int = 11
) -> DataFrame:
    """Estimate, for each user, how many users rated at least one of the same businesses.

    ``rating_pairs`` holds distinct (user_id, business_id) rows, and the result is (user_id,
    n_businesses, n_neighbors). Each business is aggregated into a bounded-size HyperLogLog sketch,
    and the sketches are merged per user. At 11 bits the standard error is 2.3%.
    """
    # Hash the ids first, because the sketch ignores empty strings.
    sketch_aggregate = {
        "sketch": f"hll_sketch_agg(xxhash64(user_id), {precision_bits})"
    }
    user_aggregates = {
        "n_businesses": "count(*)",
        "n_neighbors": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    rating_pairs = materialize(rating_pairs)
    hot_keys = HotKeys.of(rating_pairs, "business_id")
    business_sketches = (
        hot_keys.clustered(rating_pairs, "business_id")
        .groupBy("business_id")
        .agg(*aliased_columns(sketch_aggregate))
    )
    return (
        hot_keys.join(rating_pairs, business_sketches, "business_id")
        .groupBy("user_id")
        .agg(*aliased_columns(user_aggregates))
    )
