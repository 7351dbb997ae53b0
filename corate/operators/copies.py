"""Duplicate vector detection without all-pairs comparison."""

from functools import reduce

from pyspark.sql import DataFrame

from corate.functions.scalars import aliased_columns
from corate.operators.matrix import Vectors
from corate.operators.overlap import join_shared_entries
from corate.plans.scratch import materialize, materialize_with_metrics
from corate.plans.skew import with_group_totals


def find_duplicate_groups(vectors: Vectors, fingerprint_bits: int = 64) -> DataFrame:
    """Return (id, size, leader, n_copies) for each vector that has a duplicate.

    Candidates are grouped by an order-independent fingerprint, then verified entry by entry
    against the ``leader``, the smallest id in the group. Mismatches caused by hash collisions are
    regrouped and checked again, so the result is exact for any fingerprint width.
    """
    fingerprint = f"shiftrightunsigned(bit_xor(xxhash64(feature, value)), {64 - fingerprint_bits})"
    pending = materialize(
        vectors.entries.groupBy("id", "size").agg(
            *aliased_columns({"fingerprint": fingerprint})
        )
    )
    confirmed = []
    while True:
        checked, metrics = materialize_with_metrics(
            _verify_duplicates(vectors, pending), n_failed="count_if(NOT is_copy)"
        )
        confirmed.append(checked.where("is_copy").select("id", "size", "leader"))
        if not metrics["n_failed"]:
            break
        pending = checked.where("NOT is_copy").select(*pending.columns)
    members = reduce(DataFrame.unionByName, confirmed)
    return with_group_totals(members, ["leader"], n_copies="count(*)").where(
        "n_copies > 1"
    )


def deduplicate_vectors(vectors: Vectors) -> tuple[Vectors, DataFrame]:
    """Return the deduplicated vectors and the groups from ``find_duplicate_groups``.

    Only the leader of each group is kept. Deduplication is skipped unless ``vectors.crowded`` is
    set, since no large group can exist otherwise.
    """
    if not vectors.crowded:
        return vectors, vectors.entries.selectExpr(
            "id", "id AS leader", "1L AS n_copies"
        ).limit(0)
    groups = materialize(find_duplicate_groups(vectors))
    return vectors.join(groups.where("id != leader").select("id"), "left_anti"), groups


def _verify_duplicates(vectors: Vectors, pending: DataFrame) -> DataFrame:
    grouped = with_group_totals(
        pending, ["fingerprint", "size"], leader="min(id)", n="count(*)"
    )
    candidates = materialize(grouped.where("n > 1"))
    pairs = candidates.selectExpr(
        "id AS id_1", "leader AS id_2", "size AS size_1", "size AS size_2"
    )
    match_counts = (
        join_shared_entries(vectors.entries, pairs, vectors.hot)
        .where("value_1 = value_2")
        .selectExpr("id_1 AS id")
        .groupBy("id")
        .count()
    )
    return candidates.join(match_counts, "id", "left").selectExpr(
        "*", "count <=> size AS is_copy"
    )
