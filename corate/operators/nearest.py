"""Exact k-nearest-neighbor search over sparse vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.measures import SimilarityMeasure
from corate.operators.copies import find_duplicate_groups
from corate.operators.hubs import (
    largest_shared_hub_expr,
    find_hub_only_candidates,
    hub_members,
    build_hub_profiles,
    aggregate_overlaps_with_hubs,
)
from corate.operators.matrix import Vectors
from corate.operators.overlap import (
    ID_PAIR_COLUMNS,
    symmetrize_pairs,
    overlaps_by_vector,
    aggregate_overlaps,
)
from corate.operators.repeated import multi_feature_overlaps
from corate.plans.ordering import top_k
from corate.plans.scratch import materialize
from corate.plans.skew import tiled_join, tiled_self_join

_COLUMNS = [*ID_PAIR_COLUMNS, "n_common", "weight"]


def find_nearest_neighbors(
    sources: Vectors,
    measure: SimilarityMeasure,
    k: int,
    candidates: Vectors | None = None,
    min_common: int = 1,
    condition: str = "true",
) -> DataFrame:
    """Return (id_1, id_2, n_common, weight, rank_no) for each source's top ``k`` other vectors.

    Neighbors come from ``candidates``, which defaults to the sources. They must share at least
    ``min_common`` features, and ``condition`` is a SQL predicate setting a minimum ``weight``.

    Two large classes of pairs are mostly pruned before being generated, because enough others are
    known to outrank them: those with a low-ranked member of a duplicate group, and those with a
    low-ranked member of a hub profile group.
    """
    is_self_join = candidates is None
    candidates = candidates or sources
    if sources.tail().crowded:
        candidates = _drop_excess_duplicates(candidates, k + 1)
    find_pairs = (
        _multi_feature_non_hub_pairs
        if is_self_join and min_common > 1
        else _non_hub_pairs
    )
    pairs = find_pairs(sources, candidates, measure)
    if len(sources.hubs) >= min_common:
        pairs = materialize(pairs)
        hub_only_pairs = find_hub_only_candidates(
            sources,
            hub_members(sources),
            hub_members(candidates),
            pairs.where("target IS NOT NULL").select("target", *ID_PAIR_COLUMNS),
            measure,
            k,
            f"n_common >= {min_common} AND target = {largest_shared_hub_expr(sources, 'profile_1', 'profile_2')}",
        ).withColumn("weight", F.expr(measure.weight()))
        pairs = pairs.select(*_COLUMNS).unionByName(hub_only_pairs.select(*_COLUMNS))
    eligible = pairs.where(f"id_1 != id_2 AND n_common >= {min_common} AND {condition}")
    return top_k(eligible.select(*_COLUMNS), ["id_1"], measure.best_first, k)


def _non_hub_pairs(
    sources: Vectors, candidates: Vectors, measure: SimilarityMeasure
) -> DataFrame:
    """Return pairs that share a non-hub feature; ``target`` is their largest shared hub, if any."""

    def get_non_hub_entries(vectors: Vectors) -> DataFrame:
        if not vectors.hubs:
            return vectors.entries
        return materialize(
            vectors.tail().join(build_hub_profiles(vectors), "left").entries
        )

    is_symmetric = candidates is sources
    bound = sources.tail().group_bound
    if is_symmetric and not sources.hubs and not sources.crowded:
        overlaps = overlaps_by_vector(sources).where("id_1 != id_2")
        weight_expr = f"{measure.weight()} AS weight"
        return overlaps.selectExpr(
            *ID_PAIR_COLUMNS, "n_common", weight_expr, "bigint(NULL) AS target"
        )
    if is_symmetric:
        shared_entries = tiled_self_join(
            get_non_hub_entries(sources), ["feature"], bound
        )
    else:
        left = get_non_hub_entries(sources)
        right = get_non_hub_entries(candidates)
        shared_entries = tiled_join(left, right, ["feature"], bound)
    if sources.hubs:
        shared_hub = largest_shared_hub_expr(sources, "profile_1", "profile_2")
        overlaps = aggregate_overlaps_with_hubs(
            sources, shared_entries, target=f"max({shared_hub})"
        )
    else:
        overlaps = aggregate_overlaps(shared_entries).selectExpr(
            "*", "bigint(NULL) AS target"
        )
    weighted = overlaps.withColumn("weight", F.expr(measure.weight()))
    columns = ["n_common", "weight", "target"]
    return (
        symmetrize_pairs(weighted, *columns)
        if is_symmetric
        else weighted.select(*ID_PAIR_COLUMNS, *columns)
    )


def _multi_feature_non_hub_pairs(
    sources: Vectors, candidates: Vectors, measure: SimilarityMeasure
) -> DataFrame:
    """Return the ``_non_hub_pairs`` that share at least two features.

    ``candidates`` must be a subset of ``sources``.
    """
    if candidates is not sources:
        sources = sources.marked(candidates.entries.select("id").distinct())
    overlaps = multi_feature_overlaps(sources, with_strangers=False)
    weighted = overlaps.withColumn("weight", F.expr(measure.weight()))
    return symmetrize_pairs(weighted, "n_common", "weight", "target")


def _drop_excess_duplicates(vectors: Vectors, max_per_group: int) -> Vectors:
    members = materialize(find_duplicate_groups(vectors))
    top_members = top_k(members, ["leader"], "id", max_per_group)
    return vectors.join(
        members.select("id").subtract(top_members.select("id")), "left_anti"
    )
