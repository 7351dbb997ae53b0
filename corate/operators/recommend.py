"""Top-k recommendations of unrated businesses for every user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.measures import JACCARD, PEARSON
from corate.functions.scalars import round_to_billionths, aliased_columns
from corate.operators.hubs import find_hub_only_candidates, hub_members
from corate.operators.matrix import RatingMatrix, Ratings, Vectors
from corate.operators.nearest import find_nearest_neighbors
from corate.operators.overlap import ID_PAIR_COLUMNS
from corate.operators.ratings import AXES
from corate.plans import settings
from corate.plans.ordering import with_row_index, top_k
from corate.plans.scratch import materialize, materialize_with_metrics
from corate.plans.skew import HotKeys, explode_range, repartition_for_fanout

LIST_COLUMNS = ["user_id", "rank_no", "business_id"]
# Approximate number of candidate rows that a task can score without spilling.
OFFERS_PER_TASK = 1_500_000
# Similar users mostly contribute different businesses, so aggregation barely reduces the row count.
# A task then holds each candidate in the partial aggregate, the final aggregate and the top-k sort.
REPLICAS_PER_USER_CANDIDATE = 3


def recommend_by_item_neighbors(
    ratings: Ratings, k: int = 10, n_neighbors: int = 20, users: DataFrame | None = None
) -> DataFrame:
    """Return (user_id, rank_no, business_id, score, n_sources) for ``users`` (default: all).

    Each business that a user rated contributes its rating, weighted by the Jaccard index, to the
    score of each of its ``n_neighbors`` most similar businesses.
    """
    matrix = RatingMatrix.of(ratings)
    neighbors = materialize(
        find_nearest_neighbors(matrix.by("business").as_sets(), JACCARD, n_neighbors)
        .groupBy("id_1")
        .agg(F.expr("collect_list(struct(id_2, weight)) AS cells"))
        .selectExpr(
            "id_1 AS feature", "cells.id_2 AS businesses", "cells.weight AS amounts"
        )
    )
    user_vectors = matrix.by("user")
    if users is not None:
        user_vectors = user_vectors.join(matrix.codes(users, "user"), "left_semi")
    candidates = matrix.hot.join(
        user_vectors.entries, neighbors, "feature"
    ).withColumnRenamed("id", "user")
    n_candidates = n_neighbors * matrix.n_ratings
    return _top_k_unrated(matrix, candidates, n_candidates, "sum(amount * value)", k)


def recommend_by_user_neighbors(
    ratings: Ratings, k: int = 10, n_neighbors: int = 20
) -> DataFrame:
    """Return (user_id, rank_no, business_id, score, n_sources) based on the most similar users.

    Neighbors are the ``n_neighbors`` users with the highest positive correlation. The score is
    the user-based prediction from the neighbors who rated the business.
    """
    matrix = RatingMatrix.of(ratings)
    users = matrix.by("user")
    businesses = matrix.by("business")
    similar_users = find_nearest_neighbors(
        users,
        PEARSON,
        n_neighbors,
        min_common=2,
        condition=f"{round_to_billionths('weight - 1')} > 0",
    )
    neighbors, metrics = materialize_with_metrics(
        similar_users.join(
            matrix.ids.selectExpr("code AS id_1", "mean"), "id_1"
        ).selectExpr("id_2 AS id", "id_1 AS user", "mean AS own_mean", "weight"),
        n_fans=f"count_if({businesses.is_hub('id')})",
    )
    user_ratings = users.entries.withColumnRenamed("feature", "business")
    baskets = _build_baskets(user_ratings.where(f"NOT {businesses.is_hub('id')}"))
    candidates = HotKeys.of(neighbors, "id").join(neighbors, baskets, "id")
    if businesses.hubs:
        hub_neighbors = neighbors.where(businesses.is_hub("id"))
        seen_pairs = candidates.selectExpr("user", "explode(businesses)").union(
            matrix.entries.select(*AXES)
        )
        hub_candidates = _select_hub_candidates(
            businesses, hub_neighbors, seen_pairs, k
        ).join(hub_neighbors, "user")
        hub_ratings = hub_candidates.join(user_ratings, ["id", "business"]).withColumns(
            {"businesses": F.array("business"), "amounts": F.array("value")}
        )
        candidates = candidates.union(hub_ratings.select(*candidates.columns))
    # Each hub neighbor adds about k new candidates. Tasks also hold one exclusion row per rating.
    n_candidates = (
        _count_candidates(matrix, neighbors) + k * metrics["n_fans"] + matrix.n_ratings
    )
    score = "max(own_mean) + sum(weight * (amount - mean)) / sum(weight)"
    return _top_k_unrated(
        matrix, candidates, REPLICAS_PER_USER_CANDIDATE * n_candidates, score, k
    )


def recommend_popular(
    ratings: Ratings, k: int = 10, users: DataFrame | None = None
) -> DataFrame:
    """Return (user_id, rank_no, business_id) for the most-rated businesses a user has not rated.

    For a user with n ratings these are among the n + k most popular, so only ratings of the top
    businesses are shuffled. Their ranks are collected into one row per user, except for hot users.
    """
    matrix = RatingMatrix.of(ratings)
    businesses = matrix.ids.where("axis = 'business'").selectExpr(
        "id AS business_id", "size"
    )
    ranked = with_row_index(
        businesses, [], [F.desc("size"), "business_id"], "place"
    ).drop("size")
    top_businesses = materialize(
        ranked.where(f"place < {matrix.size_bound('user') + k}")
    )
    target_users = matrix.ids.where("axis = 'user'").selectExpr("id AS user_id", "size")
    if users is not None:
        target_users = target_users.join(
            users.select("user_id").distinct(), "user_id", "left_semi"
        )
    rated = matrix.hot.join(matrix.ratings, top_businesses, "business_id")

    is_hot = F.expr(
        matrix.hot.contains("user_id") if matrix.hot_codes("user") else "false"
    )
    unrated_ranks_expr = (
        f"slice(array_except(sequence(0L, size(taken) + {k}), taken), 1, {k})"
    )
    recommendations = (
        target_users.where(~is_hot)
        .join(rated.where(~is_hot), "user_id", "left")
        .groupBy("user_id")
        .agg(F.expr("collect_list(place) AS taken"))
        .selectExpr("user_id", f"posexplode({unrated_ranks_expr}) AS (n_before, place)")
        .selectExpr("user_id", "place", "n_before + 1 AS rank_no")
    )
    if matrix.hot_codes("user"):
        candidate_ranks = explode_range(
            target_users.where(is_hot), f"size + {k}", "place"
        )
        unrated = candidate_ranks.join(
            rated.where(is_hot), ["user_id", "place"], "anti"
        )
        recommendations = recommendations.union(
            top_k(unrated, ["user_id"], "place", k).select(*recommendations.columns)
        )
    recommendations = materialize(recommendations)
    return (
        HotKeys.of(recommendations, "place")
        .join(recommendations, top_businesses, "place")
        .select(*LIST_COLUMNS)
    )


def _count_candidates(matrix: RatingMatrix, neighbors: DataFrame) -> int:
    """Count the ratings of non-hub ``neighbors``, once per (user, neighbor) pair."""
    sizes = matrix.lookup("user").selectExpr("user AS id", "user_size")
    non_hub_neighbors = neighbors.where(f"NOT {matrix.by('business').is_hub('id')}")
    neighbor_counts = non_hub_neighbors.groupBy("id").count().join(sizes, "id")
    return neighbor_counts.selectExpr("coalesce(sum(count * user_size), 0)").first()[0]


def _select_hub_candidates(
    businesses: Vectors, hub_neighbors: DataFrame, seen_pairs: DataFrame, k: int
) -> DataFrame:
    """Return pruned (user, business) candidates for users with a hub neighbor.

    Businesses that come only from hub neighbors have equal scores if their hub profiles are equal.
    So ``seen_pairs`` plus the first few per profile can replace everything the hub has rated.
    """
    queries = hub_neighbors.selectExpr(
        "id AS target",
        "user AS id",
        "0L AS size",
        f"array_repeat(1D, {len(businesses.hubs)}) AS profile",
    )
    known_pairs = materialize(
        seen_pairs.toDF(*ID_PAIR_COLUMNS)
        .join(queries.selectExpr("target", "id AS id_1"), "id_1")
        .distinct()
    )
    hub_only_pairs = find_hub_only_candidates(
        businesses, queries, hub_members(businesses), known_pairs, None, k
    )
    return (
        known_pairs.select(*ID_PAIR_COLUMNS)
        .union(hub_only_pairs.select(*ID_PAIR_COLUMNS))
        .distinct()
        .toDF(*AXES)
    )


def _build_baskets(user_ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into (id, mean, businesses, amounts) rows of bounded length."""
    bucket_expr = f"pmod(xxhash64(business), ceil(size / {settings.tile_rows(user_ratings.sparkSession)}))"
    return (
        repartition_for_fanout(
            user_ratings.withColumn("page", F.expr(bucket_expr)), "id", "page"
        )
        .groupBy("id", "mean", "page")
        .agg(F.expr("sort_array(collect_list(struct(value, business))) AS cells"))
        .selectExpr(
            "id", "mean", "cells.business AS businesses", "cells.value AS amounts"
        )
    )


def _top_k_unrated(
    matrix: RatingMatrix, candidates: DataFrame, n_candidates: float, score: str, k: int
) -> DataFrame:
    """Return each user's top ``k`` unrated ``candidates``, given as (user, businesses, amounts).

    Arrays are exploded after partitioning by user, so only hot users' exploded rows are shuffled.
    """
    # Exclude already-rated businesses within the aggregation to save a shuffle of the candidates.
    exclusions = matrix.entries.selectExpr(
        "user", "array(business) AS businesses", "true AS is_rated"
    )
    candidates = candidates.unionByName(exclusions, allowMissingColumns=True)
    aggregates = {
        "score": score,
        "n_sources": "count(*)",
        "n_vetoes": "count(is_rated)",
    }

    def rank_candidates(df: DataFrame) -> DataFrame:
        scored = (
            df.selectExpr("*", "posexplode(businesses) AS (place, business)")
            .selectExpr("*", "amounts[place] AS amount")
            .groupBy("user", "business")
            .agg(*aliased_columns(aggregates))
            .where("n_vetoes = 0")
        )
        return top_k(
            scored, ["user"], f"{round_to_billionths('score')} DESC, business", k
        )

    n_partitions = max(
        settings.shuffle_partitions(candidates.sparkSession),
        n_candidates // OFFERS_PER_TASK,
    )
    hot_users = matrix.hot_codes("user")
    ranked = rank_candidates(
        candidates.where(~F.col("user").isin(hot_users)).repartition(
            int(n_partitions), "user"
        )
    )
    if hot_users:
        ranked = ranked.union(
            rank_candidates(candidates.where(F.col("user").isin(hot_users)))
        )
    ranked = matrix.decode(ranked, "user", user="user_id")
    ranked = matrix.decode(ranked, "business", business="business_id")
    return ranked.select(*LIST_COLUMNS, "score", "n_sources")
