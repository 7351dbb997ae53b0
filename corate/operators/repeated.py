"""Find vector pairs that share at least two features, without enumerating those that share one.

In sparse data nearly all co-occurring pairs share just one feature. So a short vector is indexed
by each of its *feature pairs*, and every match on that key qualifies. A vector with more feature
pairs than co-occurrences joins on *single features* instead (the ``walks`` flag). It can skip its
most frequent feature, since a qualifying pair shares another, and look it up for the pairs found.

Both strategies shuffle every qualifying pair. When there are few enough co-occurrences to scan,
vectors that fit in a row are instead compared in full at their rarest shared feature, and their
pairs are never shuffled.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from corate.functions.measures import MOMENTS, moment_terms, optional_moment_terms
from corate.functions.scalars import aliased_columns
from corate.operators.hubs import (
    largest_shared_hub_expr,
    hub_sum_exprs,
    hub_profile_expr,
)
from corate.operators.matrix import Vectors
from corate.operators.overlap import (
    ID_PAIR_COLUMNS,
    SIZED_PAIR_COLUMNS,
    SIZE_AGGREGATES,
)
from corate.plans import settings
from corate.plans.scratch import materialize
from corate.plans.skew import repartition_for_fanout, tiled_join, tiled_self_join

# Sharing c features yields c * (c - 1) / 2 matches, so longer vectors join on single features.
MAX_SIZE_FOR_FEATURE_PAIRS = 64

_RESULT_COLUMNS = [*SIZED_PAIR_COLUMNS, *MOMENTS, "target"]
_SWAPPED_COLUMNS = [
    ("id_1", "id_2"),
    ("size_1", "size_2"),
    ("sum_1", "sum_2"),
    ("sum_11", "sum_22"),
]


def multi_feature_overlaps(vectors: Vectors, with_strangers: bool = True) -> DataFrame:
    """Return the overlaps of pairs that share at least two features, smaller id first.

    ``target`` is the pair's largest shared hub. Pairs that share only hubs are excluded unless
    ``with_strangers`` is set. If the vectors are ``marked``, each pair needs a ``fresh`` vector.
    """
    local_parts, shuffled_parts = split_overlaps(vectors, with_strangers)
    return reduce(
        DataFrame.union,
        (pairs.select(*_RESULT_COLUMNS) for pairs in local_parts + shuffled_parts),
    )


def split_overlaps(
    vectors: Vectors, with_strangers: bool = True, labels: DataFrame | None = None
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split ``multi_feature_overlaps`` into locally computed parts and parts shuffled by pair.

    Local parts also have the columns of ``labels``, a table with one row per ``id``, for both ids.
    """
    if vectors.tail().crowded or "fresh" in vectors.entries.columns:
        return [], [_shuffled_overlaps(vectors, with_strangers)]
    max_size = settings.tile_rows(vectors.entries.sparkSession)
    local_pairs = _local_overlaps(
        vectors.where(f"size <= {max_size}"), with_strangers, labels
    )
    if vectors.longest <= max_size:
        return [local_pairs], []
    marked = replace(
        vectors, entries=vectors.entries.selectExpr("*", f"size > {max_size} AS fresh")
    )
    return [local_pairs], [_shuffled_overlaps(marked, with_strangers)]


def prepare_entries(vectors: Vectors) -> DataFrame:
    """Add each vector's most frequent feature (``top``), hub profile and ``walks`` to its entries.

    Values of hub features are set to null because the profiles already account for them.
    """
    max_size = min(
        MAX_SIZE_FOR_FEATURE_PAIRS, settings.tile_rows(vectors.entries.sparkSession)
    )
    tail_value = f"IF({vectors.is_hub()}, NULL, value)"
    n_cooccurrences = "sum(feature_size - 1) - max(feature_size - 1)"
    aggregates = {
        "top": f"max(struct(feature_size, -feature AS rank, feature, {tail_value} AS value))",
        "walks": f"count(*) > {max_size} OR count(*) * (count(*) - 1) / 2 > {n_cooccurrences}",
        "profile": hub_profile_expr(vectors) if vectors.hubs else "false",
    }
    shared = vectors.where("size > 1 AND feature_size > 1")
    enriched = shared.join(
        shared.entries.groupBy("id").agg(*aliased_columns(aggregates)), "inner"
    ).entries
    return materialize(
        enriched.selectExpr(
            *(
                name
                for name in enriched.columns
                if name not in ("mean", "value", "top")
            ),
            f"{tail_value} AS value",
            "top.feature AS top",
            "top.value AS top_value",
        )
    )


def couple_matches(
    vectors: Vectors, entries: DataFrame, with_strangers: bool
) -> DataFrame:
    """Return one row per feature pair shared by two vectors for which ``walks`` is false."""
    short_entries = entries.where("NOT walks")
    frequent_side = short_entries.selectExpr(
        "id", "feature AS other", "feature_size AS other_size", "value AS other_value"
    )
    rare_side = (
        short_entries
        if with_strangers
        else short_entries.where(f"NOT {vectors.is_hub()}")
    )
    order_condition = (
        "feature_size < other_size OR feature_size = other_size AND feature > other"
    )
    feature_pairs = rare_side.join(frequent_side, "id").where(order_condition)
    feature_pairs = materialize(
        feature_pairs.drop("walks", "top", "top_value", "other_size")
    )
    return tiled_self_join(
        feature_pairs, ["feature", "other"], _group_size_bound(vectors, with_strangers)
    )


def walk_matches(
    vectors: Vectors, entries: DataFrame, with_strangers: bool
) -> DataFrame:
    """Return one row per non-``top`` feature that a ``walks`` vector ``id_1`` shares with another."""
    probes = entries.where("walks AND feature != top")
    if not with_strangers or len(vectors.hubs) < 2:
        probes, entries = (
            df.where(f"NOT {vectors.is_hub()}") for df in (probes, entries)
        )

    def join_on_feature(left: DataFrame, right: DataFrame) -> DataFrame:
        matches = tiled_join(
            left, right, ["feature"], _group_size_bound(vectors, with_strangers)
        )
        return matches.where("id_1 < id_2 OR NOT walks_2")

    if "fresh" not in entries.columns:
        return join_on_feature(probes, entries)
    marked = probes.where("fresh")
    unmarked = probes.where("NOT fresh")
    return join_on_feature(marked, entries).union(
        join_on_feature(unmarked, entries.where("fresh"))
    )


def _local_overlaps(
    vectors: Vectors, with_strangers: bool, labels: DataFrame | None
) -> DataFrame:
    """Index vectors by all but their most frequent feature; emit pairs at the rarest shared one."""
    entries_expr = "sort_array(collect_list(struct(feature_size, -feature AS rank, feature, value)))"
    shared = repartition_for_fanout(
        vectors.entries.where("size > 1 AND feature_size > 1"), "id"
    )
    vector_rows = shared.groupBy("id").agg(
        *aliased_columns({"size": "max(size)", "cells": entries_expr})
    )
    if labels is not None:
        vector_rows = vector_rows.join(labels, "id")
    vector_columns = [name for name in vector_rows.columns if name != "cells"]
    inverted_index = vector_rows.selectExpr(
        *vector_columns,
        "cells.feature AS features",
        "cells.value AS values",
        "posexplode(slice(cells, 1, size(cells) - 1)) AS (place, cell)",
    ).selectExpr(
        *vector_columns,
        "cell.feature",
        "cell.feature_size",
        "double(cell.value) AS value",
        "slice(features, 1, place) AS smaller",
        "slice(features, place + 2, size(features)) AS larger",
        "slice(values, place + 2, size(features)) AS values",
    )
    if not with_strangers:
        inverted_index = inverted_index.where(f"NOT {vectors.is_hub()}")
    matches = tiled_self_join(
        inverted_index.hint("merge"),
        ["feature"],
        _group_size_bound(vectors, with_strangers),
    )
    pairs = matches.where(
        "IF(id_1 < id_2 AND arrays_overlap(larger_1, larger_2), "
        "NOT arrays_overlap(smaller_1, smaller_2), false)"
    )

    initial_terms = moment_terms("value_1", "value_2")
    merge_terms = moment_terms("v.x1", "v.x2")
    initial_fields = ", ".join(
        f"{term} AS {name}" for name, term in initial_terms.items()
    )
    merge_fields = ", ".join(
        f"s.{name} + {term} AS {name}" for name, term in merge_terms.items()
    )
    value_fields = ", ".join(
        f"values_{n}[array_position(larger_{n}, f) - 1] AS x{n}" for n in (1, 2)
    )
    sums = (
        f"aggregate(transform(common, f -> struct({value_fields})), "
        f"struct({initial_fields}), (s, v) -> struct({merge_fields}))"
    )
    top_shared_feature = "try_element_at(common, -1)"
    return pairs.selectExpr(
        "*", "array_intersect(larger_1, larger_2) AS common"
    ).selectExpr(
        *(f"{name}_{n}" for name in vector_columns for n in (1, 2)),
        f"IF({vectors.is_hub(top_shared_feature)}, {top_shared_feature}, NULL) AS target",
        f"inline(array({sums}))",
    )


def _shuffled_overlaps(vectors: Vectors, with_strangers: bool) -> DataFrame:
    entries = prepare_entries(vectors)
    by_feature_pair = _aggregate_feature_pairs(
        vectors, couple_matches(vectors, entries, with_strangers)
    )
    by_feature = _aggregate_feature_matches(
        vectors, walk_matches(vectors, entries, with_strangers), entries
    )
    return by_feature_pair.select(*_RESULT_COLUMNS).union(
        by_feature.select(*_RESULT_COLUMNS)
    )


def _aggregate_feature_pairs(vectors: Vectors, matches: DataFrame) -> DataFrame:
    """Sum matches per pair and divide by c - 1, the times each of c shared features is counted."""
    first_terms = optional_moment_terms("value_1", "value_2")
    second_terms = optional_moment_terms("other_value_1", "other_value_2")
    totals = _sum_by_pair(
        vectors,
        matches,
        {name: f"{first_terms[name]} + {second_terms[name]}" for name in first_terms},
    )
    # With t shared non-hub features and h shared hubs, tail_n_common is t * (t + h - 1).
    sqrt_discriminant = "sqrt(pow(hub_n_common - 1, 2) + 4 * tail_n_common)"
    with_counts = totals.selectExpr(
        "*", f"bigint(rint((hub_n_common + 1 + {sqrt_discriminant}) / 2)) AS n_common"
    )
    sums = (
        f"tail_{name} / (n_common - 1) + hub_{name} AS {name}" for name in MOMENTS[1:]
    )
    return with_counts.selectExpr("*", *sums)


def _aggregate_feature_matches(
    vectors: Vectors, matches: DataFrame, entries: DataFrame
) -> DataFrame:
    terms = optional_moment_terms("value_1", "value_2")
    totals = _sum_by_pair(
        vectors, matches, terms, feature="max(top_1)", value_1="max(top_value_1)"
    )
    candidates = totals.where("tail_n_common + hub_n_common > 1 OR value_1 IS NOT NULL")
    value_lookup = entries.selectExpr("id AS id_2", "feature", "value AS value_2")
    sums = (f"tail_{name} + hub_{name} + {terms[name]} AS {name}" for name in MOMENTS)
    pairs = vectors.hot.join(
        candidates, value_lookup, ["id_2", "feature"], "left"
    ).selectExpr("*", *sums)
    swap_map = dict(_SWAPPED_COLUMNS) | {
        right: left for left, right in _SWAPPED_COLUMNS
    }
    ordered_exprs = (
        f"IF(id_1 < id_2, {name}, {swap_map.get(name, name)}) AS {name}"
        for name in _RESULT_COLUMNS
    )
    return pairs.where("n_common > 1").selectExpr(*ordered_exprs)


def _sum_by_pair(
    vectors: Vectors, matches: DataFrame, terms: dict[str, str], **extra_aggregates: str
) -> DataFrame:
    """Sum ``terms`` per pair into ``tail_`` columns, and add the hub sums as ``hub_`` columns."""
    sums = {f"tail_{name}": f"sum({term})" for name, term in terms.items()}
    if vectors.hubs:
        sums |= {
            f"hub_{name}": f"max({total})"
            for name, total in hub_sum_exprs(vectors).items()
        }
        sums["target"] = (
            f"max({largest_shared_hub_expr(vectors, 'profile_1', 'profile_2')})"
        )
    else:
        sums |= {f"hub_{name}": "0" for name in MOMENTS} | {"target": "bigint(NULL)"}
    return matches.groupBy(*ID_PAIR_COLUMNS).agg(
        *aliased_columns(SIZE_AGGREGATES | sums | extra_aggregates)
    )


def _group_size_bound(vectors: Vectors, with_strangers: bool) -> str | int:
    """Bound the rows per join key; hubs count only if one can be the rarer of two shared features."""
    return (
        vectors if with_strangers and len(vectors.hubs) > 1 else vectors.tail()
    ).group_bound
