"""Exact Jaccard similarity of businesses by their raters, and of users by their businesses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.measures import JACCARD, jaccard, jaccard_upper_bound
from corate.functions.scalars import double
from corate.operators.copies import find_duplicate_groups
from corate.operators.matrix import RatingMatrix, Ratings, Vectors
from corate.operators.nearest import find_nearest_neighbors
from corate.operators.overlap import listed_overlaps, aggregate_overlaps
from corate.operators.ratings import RATING_KEYS
from corate.plans.ordering import with_row_index
from corate.plans.scratch import materialize
from corate.plans.skew import HotKeys, tiled_self_join


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` for a threshold outside (0, 1], which matches every pair or none."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")


def similar_vectors(vectors: Vectors, threshold: float) -> DataFrame:
    """Return the overlaps and Jaccard ``similarity`` of all pairs at or above ``threshold``.

    Vectors with a bounded number of co-occurrences per entry are self-joined and counted directly.
    ``crowded`` ones are prefix-filtered on their rarest features and then verified (Xiao, Wang, Lin
    and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). The result is exact.
    """
    validate_threshold(threshold)
    if vectors.crowded:
        overlaps = listed_overlaps(
            vectors, _prefix_filter_candidates(vectors, threshold)
        )
    else:
        matches = tiled_self_join(vectors.entries, ["feature"], vectors.group_bound)
        overlaps = aggregate_overlaps(
            matches.where(F.expr(jaccard_upper_bound()) >= threshold)
        )
    scored = overlaps.withColumn("similarity", F.expr(jaccard()))
    return scored.where(F.col("similarity") >= threshold)


def similar_pairs(
    ratings: Ratings,
    axis: str = "business",
    threshold: float = 0.5,
    min_size: int = 1,
    involving: DataFrame | None = None,
) -> DataFrame:
    """Return (id, id, n_common, similarity) for all pairs on ``axis`` at or above ``threshold``.

    Ids with fewer than ``min_size`` ratings are excluded. If ``involving`` is given, only pairs
    with at least one id in that table are computed.
    """
    matrix = RatingMatrix.of(ratings)
    vectors = matrix.by(axis).where(f"size >= {min_size}")
    if involving is not None:
        vectors = vectors.marked(matrix.codes(involving, axis))
    return matrix.decode_pairs(
        similar_vectors(vectors, threshold), axis, "n_common", "similarity"
    )


def top_similar_businesses(ratings: Ratings, k: int = 10) -> DataFrame:
    """Return each business's top ``k`` neighbors by Jaccard index, breaking ties by smaller id."""
    matrix = RatingMatrix.of(ratings)
    return _decode_ranked_neighbors(
        matrix,
        find_nearest_neighbors(matrix.by("business").as_sets(), JACCARD, k),
        "neighbor_id",
    )


def match_new_businesses(
    existing: DataFrame, incoming: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most similar existing businesses for each one found only in ``incoming``.

    Both inputs must contain distinct (user_id, business_id) rows.
    """
    existing = materialize(existing.select(*RATING_KEYS))
    incoming = materialize(incoming)
    existing_ids = existing.select("business_id").distinct()
    new_ratings = materialize(
        HotKeys.of(incoming, "business_id").join(
            incoming, existing_ids, "business_id", "left_anti"
        )
    )
    matrix = RatingMatrix(existing.unionByName(new_ratings.select(*RATING_KEYS)))
    vectors = matrix.by("business").marked(matrix.codes(new_ratings, "business"))
    matches = find_nearest_neighbors(
        vectors.where("fresh"), JACCARD, k, candidates=vectors.where("NOT fresh")
    )
    return _decode_ranked_neighbors(matrix, matches, "match_id")


def identical_audience_groups(ratings: Ratings) -> DataFrame:
    """Return (business_id, group_id, group_size, n_users) for businesses with identical raters."""
    matrix = RatingMatrix.of(ratings)
    groups = find_duplicate_groups(matrix.by("business").as_sets())
    return matrix.decode(
        groups, "business", id="business_id", leader="group_id"
    ).selectExpr("business_id", "group_id", "n_copies AS group_size", "size AS n_users")


def _prefix_filter_candidates(vectors: Vectors, threshold: float) -> DataFrame:
    """Return pairs that could reach ``threshold`` if all features after a shared one matched too.

    Features are ordered rarest first. At a pair's first shared feature, both vectors must have
    enough features left to match a subset, and the shorter enough to match a vector of its size.
    """
    by_rarity = with_row_index(
        vectors.entries, ["id"], ["feature_size", "feature"], "n_rarer"
    )
    is_requested = "fresh" if "fresh" in by_rarity.columns else "true"
    prefix_entries = (
        by_rarity.selectExpr(
            "*", "size - n_rarer AS n_left", f"{is_requested} AS wanted"
        )
        .where(f"feature_size > 1 AND n_left / size >= {double(threshold)}")
        .withColumn("fresh", F.expr("n_left / (2 * size - n_left)") >= threshold)
    )
    matches = tiled_self_join(
        materialize(prefix_entries), ["feature"], vectors.group_bound
    )
    upper_bounds = matches.selectExpr("*", "least(n_left_1, n_left_2) AS n_common")
    return upper_bounds.where(
        f"(wanted_1 OR wanted_2) AND {jaccard()} >= {double(threshold)}"
    )


def _decode_ranked_neighbors(
    matrix: RatingMatrix, neighbors: DataFrame, neighbor_column: str
) -> DataFrame:
    return matrix.decode(
        neighbors, "business", id_1="business_id", id_2=neighbor_column
    ).selectExpr(
        "business_id", "rank_no", neighbor_column, "n_common", "weight AS similarity"
    )
