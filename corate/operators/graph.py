"""Iterative graph algorithms: connected components of similar businesses and the ratings k-core."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.scalars import aliased_columns
from corate.operators.copies import deduplicate_vectors
from corate.operators.matrix import RatingMatrix, Ratings
from corate.operators.overlap import ID_PAIR_COLUMNS, symmetrize_pairs
from corate.operators.ratings import AXES, RATING_KEYS
from corate.operators.similarity import similar_vectors
from corate.plans import settings
from corate.plans.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)
from corate.plans.skew import HotKeys, broadcast_if_small, with_group_totals


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, root) per node of the (id_1, id_2) edges; root is its component's smallest id.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The number of steps is logarithmic in
    the longest path, and the number of edges never grows. The algorithm converges once two
    consecutive steps, in either order, change no edges.
    """
    ordered = edges.selectExpr(
        "greatest(id_1, id_2) AS high", "least(id_1, id_2) AS low"
    )
    edges, metrics = _deduplicate_edges(
        ordered.where("high != low").selectExpr("*", "true AS moved")
    )
    steps = cycle([_large_star, _small_star])
    n_stable_steps = 0
    while metrics["n_edges"] and n_stable_steps < 2:
        previous = edges
        edges, metrics = _deduplicate_edges(next(steps)(previous, metrics["n_edges"]))
        drop_materialized(previous)
        n_stable_steps = 0 if metrics["n_moved"] else n_stable_steps + 1
    return edges.selectExpr("explode(array(high, low)) AS id", "low AS root").distinct()


def similar_business_groups(ratings: Ratings, threshold: float = 0.5) -> DataFrame:
    """Return (business_id, group_id, group_size, n_links) for businesses similar to another.

    Two businesses share an edge if their Jaccard index is at least ``threshold``, and each group
    is a connected component. Edges within large groups of identical rater sets are counted without
    being enumerated.
    """
    matrix = RatingMatrix.of(ratings)
    vectors, duplicates = deduplicate_vectors(matrix.by("business").as_sets())
    edges = materialize(similar_vectors(vectors, threshold).select(*ID_PAIR_COLUMNS))
    leaders = duplicates.where("id = leader").selectExpr("id AS id_2", "n_copies")
    degrees = (
        symmetrize_pairs(edges)
        .join(leaders, "id_2", "left")
        .selectExpr("id_1 AS leader", "coalesce(n_copies, 1) AS n")
        .union(leaders.selectExpr("id_2", "n_copies - 1"))
        .groupBy("leader")
        .agg(F.expr("sum(n) AS n_links"))
    )
    components = connected_components(edges.union(duplicates.select("id", "leader")))
    members = (
        with_group_totals(materialize(components), ["root"], group_size="count(*)")
        .join(duplicates, "id", "left")
        .selectExpr("id", "root", "group_size", "coalesce(leader, id) AS leader")
    )
    joined = HotKeys.from_counts(leaders, "id_2", "n_copies").join(
        members, degrees, "leader"
    )
    return matrix.decode(joined, "business", id="business_id", root="group_id").select(
        "business_id", "group_id", "group_size", "n_links"
    )


def compute_k_core(ratings: Ratings, min_ratings: int = 5) -> DataFrame:
    """Return the largest subset of ratings with at least ``min_ratings`` per user and business.

    Nodes below the minimum are removed iteratively, which lowers their neighbours' degrees. Each
    pass writes only the nodes affected so far. The full edge and degree tables are rewritten only
    once a large fraction of nodes is affected, and superseded tables are dropped.
    """
    matrix = RatingMatrix.of(ratings)
    edges = symmetrize_pairs(
        matrix.entries.selectExpr("user AS id_1", "business AS id_2")
    )
    degrees = matrix.ids.selectExpr("code AS id_1", "size AS degree")
    n_ids = matrix.n_ids
    while True:
        affected, converged = _peel_low_degree_nodes(
            edges, degrees, min_ratings, n_ids // 4, matrix.hot
        )
        joined = degrees.join(affected.select("id_1", "lost", "fallen"), "id_1", "left")
        remaining, metrics = materialize_with_metrics(
            joined.where("fallen IS NOT TRUE").selectExpr(
                "id_1", "degree - nvl(lost, 0) AS degree"
            ),
            n_ids="count(*)",
        )
        drop_materialized(affected, degrees)
        degrees = remaining
        n_ids = metrics["n_ids"]
        previous_edges = edges
        if converged:
            drop_materialized(edges)
            break
        for endpoint in ID_PAIR_COLUMNS:
            active_nodes = broadcast_if_small(
                degrees.selectExpr(f"id_1 AS {endpoint}"), n_ids
            )
            edges = matrix.hot.join(edges, active_nodes, endpoint, "left_semi")
        edges = materialize(edges)
        drop_materialized(previous_edges)

    core = matrix.ratings
    for axis in AXES:
        active_nodes = degrees.toDF(axis, f"{axis}_degree").join(
            matrix.lookup(axis), axis
        )
        core = matrix.hot.join(core, active_nodes, f"{axis}_id")
    return core.select(*RATING_KEYS, "stars", "user_degree", "business_degree")


def _peel_low_degree_nodes(
    edges: DataFrame,
    degrees: DataFrame,
    min_degree: int,
    max_affected: int,
    hot_keys: HotKeys,
) -> tuple[DataFrame, bool]:
    """Remove low-degree nodes until convergence or until more than ``max_affected`` are affected.

    Returns the affected nodes and a convergence flag. ``lost`` counts each node's removed edges,
    and ``fallen`` marks nodes already removed and subtracted from their neighbours' degrees.
    """
    metric_exprs = {
        "n_worn": "count(*)",
        "n_falling": "count_if(falling)",
        "reach": "sum(IF(falling, degree, 0))",
    }
    low_degree = degrees.where(f"degree < {min_degree}")
    affected, metrics = materialize_with_metrics(
        low_degree.selectExpr("*", "0L AS lost", "false AS fallen", "true AS falling"),
        **metric_exprs,
    )
    while metrics["n_falling"]:
        to_remove = broadcast_if_small(
            affected.where("falling").select("id_1"), metrics["n_falling"]
        )
        decrements = hot_keys.join(edges, to_remove, "id_1", "left_semi").selectExpr(
            "id_2", "1L", "false"
        )
        totals = (
            affected.selectExpr("id_1", "lost", "fallen OR falling AS fallen")
            .union(decrements)
            .groupBy("id_1")
            .agg(*aliased_columns({"lost": "sum(lost)", "fallen": "bool_or(fallen)"}))
        )
        updated = degrees.join(
            broadcast_if_small(totals, metrics["n_worn"] + metrics["reach"]), "id_1"
        )
        previous = affected
        should_remove = F.expr(f"NOT fallen AND degree - lost < {min_degree}")
        affected, metrics = materialize_with_metrics(
            updated.withColumn("falling", should_remove), **metric_exprs
        )
        drop_materialized(previous)
        if metrics["n_worn"] > max_affected:
            break
    return affected, not metrics["n_falling"]


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    distinct_edges = edges.groupBy("high", "low").agg(F.expr("bool_or(moved) AS moved"))
    return materialize_with_metrics(
        distinct_edges, n_edges="count(*)", n_moved="count_if(moved)"
    )


def _with_min_neighbor(adjacency: DataFrame, n_edges: int) -> DataFrame:
    min_neighbors = adjacency.groupBy("node").agg(
        F.expr("least(node, min(neighbor)) AS lowest")
    )
    if 2 * n_edges <= settings.broadcast_rows(adjacency.sparkSession):
        return adjacency.join(F.broadcast(min_neighbors), "node")
    return HotKeys.of(adjacency, "node").join(adjacency, min_neighbors, "node")


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbor)")
    return (
        _with_min_neighbor(adjacency, n_edges)
        .where("neighbor > node")
        .selectExpr("neighbor AS high", "lowest AS low", "lowest != node AS moved")
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    adjacency = edges.selectExpr("high AS node", "low AS neighbor")
    return _with_min_neighbor(adjacency, n_edges).selectExpr(
        "IF(neighbor = lowest, node, neighbor) AS high",
        "lowest AS low",
        "neighbor != lowest AS moved",
    )
