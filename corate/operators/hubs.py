"""Compute exact overlaps without enumerating pairs that share only hub features.

If half of all users rated one business, a quarter of all user pairs co-occur in it. The hubs'
contribution to a pair's overlap depends only on the two *profiles*: the vectors' values in the
few hubs. Pairs are therefore generated from non-hub features only, and the profiles supply the
rest of their sums. *Hub-only* pairs, which share no other feature, are processed per profile.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.measures import MOMENTS, SimilarityMeasure, optional_moment_terms
from corate.functions.scalars import aliased_columns
from corate.operators.matrix import Vectors
from corate.operators.overlap import ID_PAIR_COLUMNS, SIZE_AGGREGATES
from corate.plans.ordering import with_row_index
from corate.plans.scratch import materialize
from corate.plans.skew import HotKeys, explode_range, side, tiled_join


def hub_profile_expr(vectors: Vectors, window: str = "") -> str:
    """Return a SQL aggregate that builds an array of a vector's value, or null, for each hub."""
    values = (
        f"max(IF(feature = {hub}L, value, NULL)) {window}" for hub in vectors.hubs
    )
    return f"array({', '.join(values)})"


def hub_members(vectors: Vectors, *columns: str) -> DataFrame:
    """Return (target, id, size, profile) and SQL ``columns`` per hub entry; target is the hub."""
    profile = f"{hub_profile_expr(vectors, 'OVER (PARTITION BY id)')} AS profile"
    hub_entries = vectors.entries.where(vectors.is_hub())
    return hub_entries.selectExpr("feature AS target", "id", "size", profile, *columns)


def build_hub_profiles(vectors: Vectors) -> DataFrame:
    """Return (id, profile) for every vector with at least one hub entry."""
    hub_entries = vectors.entries.where(vectors.is_hub())
    return hub_entries.groupBy("id").agg(
        F.expr(f"{hub_profile_expr(vectors)} AS profile")
    )


def hub_sum_exprs(vectors: Vectors) -> dict[str, str]:
    """Return SQL for a pair's sums over hub features only, from ``profile_1`` and ``profile_2``."""
    terms_per_hub = [
        optional_moment_terms(f"profile_1[{index}]", f"profile_2[{index}]")
        for index in range(len(vectors.hubs))
    ]
    return {
        name: " + ".join(terms[name] for terms in terms_per_hub) for name in MOMENTS
    }


def largest_shared_hub_expr(vectors: Vectors, *profile_columns: str) -> str:
    """Return SQL for the largest hub that is non-null in all of the given profiles."""
    cases = []
    for index, hub in enumerate(vectors.hubs):
        all_not_null = " AND ".join(
            f"{name}[{index}] IS NOT NULL" for name in profile_columns
        )
        cases.append(f"WHEN {all_not_null} THEN {hub}L")
    return f"CASE {' '.join(cases)} END"


def aggregate_overlaps_with_hubs(
    vectors: Vectors,
    shared_entries: DataFrame,
    keys: Sequence[str] = tuple(ID_PAIR_COLUMNS),
    **extra_aggs: str,
) -> DataFrame:
    """Aggregate full overlaps from each pair's shared non-hub entries and hub profiles.

    The sums over hub features only are also returned, with the prefix ``hub_``.
    """
    tail_terms = optional_moment_terms("value_1", "value_2")
    hub_sums = hub_sum_exprs(vectors)
    sums = {
        name: f"sum({tail_terms[name]}) + max({hub_sums[name]})" for name in tail_terms
    }
    sums |= {f"hub_{name}": f"max({total})" for name, total in hub_sums.items()}
    return shared_entries.groupBy(*keys).agg(
        *aliased_columns(SIZE_AGGREGATES | sums | extra_aggs)
    )


def find_hub_only_candidates(
    vectors: Vectors,
    sources: DataFrame,
    candidates: DataFrame,
    non_hub_pairs: DataFrame,
    measure: SimilarityMeasure | None,
    k: int,
    condition: str = "true",
) -> DataFrame:
    """Return enough hub-only candidates to cover each source's top ``k`` plus the source itself.

    ``sources`` and ``candidates`` have the columns target, id, size and profile, and are joined on
    target. ``non_hub_pairs`` lists the (target, id_1, id_2) that also share a non-hub feature.
    ``condition`` filters the candidate profiles by their sums over the hubs.

    Candidates with the same profile rank in the same order for any hub-only source: by size if the
    measure uses it, then by id. Each source therefore reads only the top rows of a profile group,
    with the limit raised by its number of non-hub pairs in that group. Without a ``measure``, the
    top rows of every group are returned.

    The result has the sums over the hubs, and the candidates' columns with the suffix ``_2``.
    """
    group_keys = ["target", "profile_2"]
    order_by = ["size", "id"] if measure and measure.uses_sizes else ["id"]
    ranked = materialize(
        with_row_index(candidates, ["target", "profile"], order_by, "place")
    )
    ranked_right = side(ranked, 2, ["target", "place"])

    group_sizes = ranked.groupBy("target", "profile").agg(
        *aliased_columns({"id": "min(id)", "n": "count(*)"})
    )
    non_hub_counts = (
        non_hub_pairs.join(ranked_right, ["target", "id_2"])
        .groupBy("id_1", *group_keys)
        .agg(F.expr("count(*) AS n_known"))
    )
    profile_matches = (
        tiled_join(sources, group_sizes, ["target"])
        .select(
            "id_1",
            "size_1",
            "profile_1",
            "n_2",
            *group_keys,
            *aliased_columns(hub_sum_exprs(vectors)),
        )
        .where(f"n_common > 0 AND {condition}")
        .join(non_hub_counts, ["id_1", *group_keys], "left")
        .fillna(0, "n_known")
    )
    if measure and not measure.uses_sizes:
        profile_matches = _prune_outranked(profile_matches, measure, k + 1)
    probes = explode_range(
        materialize(profile_matches), f"least({k + 1} + n_known, n_2)", "place"
    )
    # The join is skewed: nearly every source looks up the same top-ranked rows.
    join_keys = [*group_keys, "place"]
    probes, ranked_right = (
        df.withColumn("spot", F.xxhash64(*join_keys)) for df in (probes, ranked_right)
    )
    top_candidates = (
        HotKeys.of(probes, "spot")
        .join(probes, ranked_right, ["spot", *join_keys])
        .drop("spot")
    )
    return top_candidates.join(non_hub_pairs, ["target", *ID_PAIR_COLUMNS], "left_anti")


def _prune_outranked(
    profile_matches: DataFrame, measure: SimilarityMeasure, limit: int
) -> DataFrame:
    """Drop profiles outranked by at least ``limit`` hub-only candidates.

    Only valid when the ranking score depends on the profiles alone.
    """
    order_by = ", ".join(f"{term} DESC" for term in measure.merit)
    cumulative_count, tied_count = (
        f"sum(n_2 - n_known) OVER (PARTITION BY id_1, target ORDER BY {order_by} RANGE {frame_start})"
        for frame_start in ("UNBOUNDED PRECEDING", "CURRENT ROW")
    )
    return (
        profile_matches.withColumn("weight", F.expr(measure.weight()))
        .selectExpr("*", f"{cumulative_count} - {tied_count} AS n_better")
        .where(f"n_better < {limit}")
    )
