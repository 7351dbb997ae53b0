"""Pairwise intersections of sparse vectors and aggregates over their shared entries.

An overlap is a row (id_1, id_2, size_1, size_2) with the sums defined in ``functions.measures``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from corate.functions import overlap_blocks as kernels
from corate.functions.bundles import bundle_schema
from corate.functions.measures import MOMENTS, moment_terms
from corate.functions.scalars import aliased_columns
from corate.operators.matrix import Vectors
from corate.plans import settings
from corate.plans.blocks import block_count
from corate.plans.scratch import materialize, materialize_with_metrics
from corate.plans.skew import (
    HotKeys,
    side,
    apply_bloom_filter,
    repartition_for_fanout,
    tiled_join,
)

ID_PAIR_COLUMNS = ["id_1", "id_2"]
SIZED_PAIR_COLUMNS = [*ID_PAIR_COLUMNS, "size_1", "size_2"]
SIZE_AGGREGATES = {"size_1": "max(size_1)", "size_2": "max(size_2)"}

# Tasks that send entry lists copy each one several times, so their input shrinks by this factor.
SENDER_LOAD = 4

_OPPOSITE_COLUMN = {"id": "feature", "feature": "id"}
_SIZE_COLUMNS = {"id": "size", "feature": "feature_size"}
_COLUMN_TYPES = {"id": "bigint", "size": "bigint", "n_common": "bigint"}


def join_shared_entries(
    entries: DataFrame, pairs: DataFrame, hot_keys: HotKeys, few: bool = False
) -> DataFrame:
    """Expand each pair to one row per shared feature, adding (feature, value_1, value_2).

    ``entries`` has id, feature and value, and ``pairs`` has ``SIZED_PAIR_COLUMNS``. Only the
    shorter vector is expanded, and the longer one is probed by (id, feature). The cost per pair is
    therefore the smaller size, and no vector is ever collected into a single row or task.

    Set ``few`` when ``pairs`` is small relative to ``entries``. Each step is then materialized, so
    Spark knows its size and can filter the entries at scan time instead of shuffling all of them.
    """
    maybe_materialize = materialize if few else lambda df: df

    def choose_by_size(if_first_shorter: str, otherwise: str) -> str:
        return f"IF(size_1 <= size_2, {if_first_shorter}, {otherwise})"

    directed_pairs = pairs.selectExpr(
        f"{choose_by_size('id_1', 'id_2')} AS id",
        f"{choose_by_size('id_2', 'id_1')} AS other",
        *SIZE_AGGREGATES,
    )
    shorter_entries = maybe_materialize(
        hot_keys.join(
            entries.select("id", "feature", "value"),
            maybe_materialize(directed_pairs),
            "id",
        )
    )
    lookup_entries = entries.selectExpr(
        "id AS other", "feature", "value AS other_value"
    )
    return shorter_entries.join(lookup_entries, ["other", "feature"]).selectExpr(
        f"{choose_by_size('id', 'other')} AS id_1",
        f"{choose_by_size('other', 'id')} AS id_2",
        *SIZE_AGGREGATES,
        "feature",
        f"{choose_by_size('value', 'other_value')} AS value_1",
        f"{choose_by_size('other_value', 'value')} AS value_2",
    )


def pack_vectors(vectors: Vectors, max_size: int) -> DataFrame:
    """Return one (id, size, mean, features, values) row per vector of up to ``max_size`` entries."""
    short_entries = vectors.entries.where(f"size <= {max_size}")
    return (
        repartition_for_fanout(short_entries, "id")
        .groupBy("id", "size", "mean")
        .agg(*aliased_columns({"cells": "collect_list(struct(feature, value))"}))
        .selectExpr(
            "id", "size", "mean", "cells.feature AS features", "cells.value AS values"
        )
    )


def intersect_packed_vectors(pairs: DataFrame) -> DataFrame:
    """Like ``join_shared_entries``, for rows that hold two vectors from ``pack_vectors``."""
    value_exprs = (
        f"values_{n}[array_position(features_{n}, feature) - 1] AS value_{n}"
        for n in (1, 2)
    )
    shared_features = pairs.selectExpr(
        "*", "explode(array_intersect(features_1, features_2)) AS feature"
    )
    return shared_features.selectExpr("*", *value_exprs)


def aggregate_overlaps(
    shared_entries: DataFrame,
    keys: Sequence[str] = tuple(ID_PAIR_COLUMNS),
    **extra_aggregates: str,
) -> DataFrame:
    """Aggregate shared entries into one overlap per pair. Spark prunes unused sums."""
    sums = {
        name: f"sum({term})"
        for name, term in moment_terms("value_1", "value_2").items()
    }
    return shared_entries.groupBy(*keys).agg(
        *aliased_columns(SIZE_AGGREGATES | sums | extra_aggregates)
    )


def listed_overlaps(vectors: Vectors, pairs: DataFrame, few: bool = False) -> DataFrame:
    """Return one overlap for each distinct pair in ``pairs`` that shares at least one feature."""
    distinct_pairs = pairs.select(*SIZED_PAIR_COLUMNS).distinct()
    return aggregate_overlaps(
        join_shared_entries(vectors.entries, distinct_pairs, vectors.hot, few)
    )


def all_overlaps(vectors: Vectors, with_self: bool = False) -> DataFrame:
    """Return the overlap of every pair of vectors that share a feature, smaller id first.

    The cost is linear in the number of co-occurrences. Unless the result is itself that large,
    check first that the vectors are not ``crowded``.
    """
    order_filter = "id_1 <= id_2" if with_self else "id_1 < id_2"
    if vectors.crowded:
        return overlaps_for_entries(vectors, vectors.entries).where(order_filter)
    return overlaps_by_vector(vectors, onward=True).where(order_filter)


def overlaps_for_entries(vectors: Vectors, entries: DataFrame) -> DataFrame:
    """Return the overlaps between the vectors in ``entries`` and all ``vectors``.

    The join produces one intermediate row per co-occurrence.
    """
    return aggregate_overlaps(
        tiled_join(entries, vectors.entries, ["feature"], vectors.group_bound)
    )


def overlaps_by_vector(vectors: Vectors, onward: bool = False) -> DataFrame:
    """Return all overlaps in both orders, including self-pairs, for non-``crowded`` vectors.

    Each vector's overlaps are aggregated within its block from the posting lists of its features,
    so pairs are shuffled only for hot vectors. If ``onward`` is set, pairs with ``id_2 < id_1``
    may be omitted.
    """
    hot_threshold = settings.hot_key_rows(vectors.entries.sparkSession)
    overlaps = overlaps_in_blocks(
        vectors.entries, f"size <= {hot_threshold}", ["size"], onward
    )
    if vectors.longest <= hot_threshold:
        return overlaps
    return overlaps.unionByName(
        overlaps_for_entries(vectors, vectors.entries.where(f"size > {hot_threshold}"))
    )


def overlaps_in_blocks(
    entries: DataFrame,
    query_filter: str,
    passthrough_columns: Sequence[str],
    onward: bool = False,
) -> DataFrame:
    """Return the overlaps between the vectors matching ``query_filter`` and all vectors.

    The filter must exclude hot vectors. Each of ``passthrough_columns`` holds one number per
    vector and is returned for both sides.
    """
    flagged_entries = entries.selectExpr(
        "*", f"{query_filter} AS is_wanted", "false AS is_request"
    )
    return _shuffle_entries_to_blocks(
        flagged_entries, "feature", passthrough_columns, onward
    ).mapInArrow(
        partial(kernels.all_pairs, passthrough_columns),
        _overlap_schema(passthrough_columns),
    )


def overlaps_for_requests(
    vectors: Vectors,
    requests: DataFrame,
    partition_key: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each request's overlaps with the vectors that contain its target.

    Requests are (id, size, target, target_size) rows, assigned to blocks by ``partition_key``,
    whose values must not be hot. With ``id``, a block receives the posting lists of its ids'
    features. With ``feature``, it receives the vectors that contain one of its targets.
    ``value_2`` is the other vector's value at the target. Size and mean are returned, for both
    sides, only if listed in ``passthrough_columns``.
    """
    request_entries = requests.withColumnsRenamed(
        {"target": "feature", "target_size": "feature_size"}
    )
    size_column = _SIZE_COLUMNS[partition_key]
    n_keys, max_size = request_entries.selectExpr(
        f"approx_count_distinct({partition_key})", f"coalesce(max({size_column}), 0)"
    ).first()
    maybe_matched, unmatched = (
        apply_bloom_filter(vectors.entries, request_entries, partition_key, n_keys, how)
        for how in ("semi", "anti")
    )
    # The size limit excludes hot keys that pass the Bloom filter as false positives.
    flagged_entries = (
        maybe_matched.selectExpr(
            "*", f"{size_column} <= {max_size} AS is_wanted", "false AS is_request"
        )
        .union(unmatched.selectExpr("*", "false", "false"))
        .unionByName(
            request_entries.selectExpr("*", "true AS is_wanted", "true AS is_request"),
            allowMissingColumns=True,
        )
    )
    return _shuffle_entries_to_blocks(
        flagged_entries, _OPPOSITE_COLUMN[partition_key], passthrough_columns
    ).mapInArrow(
        partial(
            kernels.asked_pairs, _OPPOSITE_COLUMN[partition_key], passthrough_columns
        ),
        f"{_overlap_schema(passthrough_columns)}, target bigint, value_2 double",
    )


def split_singleton_matches(cooccurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split co-occurrences into those whose (id_1, id_2) is guaranteed unique, and the rest.

    In sparse data most pairs occur once and need no aggregation. Only a hash of each row's pair
    is shuffled to identify them.
    """
    hashed = cooccurrences.selectExpr("*", "xxhash64(id_1, id_2) AS _pair")
    duplicate_hashes, metrics = materialize_with_metrics(
        hashed.groupBy("_pair").count().where("count > 1").select("_pair"), n="count(*)"
    )
    singletons, possible_duplicates = (
        apply_bloom_filter(hashed, duplicate_hashes, "_pair", metrics["n"], how)
        for how in ("anti", "semi")
    )
    return singletons.drop("_pair"), possible_duplicates.drop("_pair")


def symmetrize_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Emit each pair of distinct ids in both orders. ``columns`` must not depend on pair order."""
    return pairs.selectExpr(
        "stack(2, id_1, id_2, id_2, id_1) AS (id_1, id_2)", *columns
    )


def join_on_both_ids(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join a lookup table with one row per ``id`` on both ``id_1`` and ``id_2``."""
    hot_keys = HotKeys.of(pairs, *ID_PAIR_COLUMNS)
    for suffix in (1, 2):
        pairs = hot_keys.join(pairs, side(lookup, suffix), f"id_{suffix}", "left")
    return pairs


def _shuffle_entries_to_blocks(
    entries: DataFrame,
    group_key: str,
    passthrough_columns: Sequence[str],
    onward: bool = False,
) -> DataFrame:
    """Group entries by ``group_key`` and send each group to the blocks of its ``is_wanted`` rows."""
    spark = entries.sparkSession
    partition_key = _OPPOSITE_COLUMN[group_key]
    entries = entries.where("id IS NOT NULL AND feature IS NOT NULL")
    n_rows, n_shuffled = entries.selectExpr(
        "count(*)", f"coalesce(sum(IF(is_wanted, {_SIZE_COLUMNS[group_key]}, 0)), 0)"
    ).first()
    n_blocks = block_count(spark, n_shuffled)
    columns = ["id", "feature", *passthrough_columns]
    block_expr = (
        f"int(IF(is_wanted, pmod(xxhash64({partition_key}), {n_blocks}), -1)) AS block"
    )
    return (
        entries.repartition(block_count(spark, SENDER_LOAD * n_rows), group_key)
        .selectExpr(*columns, "double(value) AS value", "is_request", block_expr)
        .mapInArrow(
            partial(kernels.send_lists, group_key, onward),
            bundle_schema([*columns, "value", *kernels.LIST_ARRAYS]),
        )
        .repartitionById(n_blocks, "block")
    )


def _overlap_schema(passthrough_columns: Sequence[str]) -> str:
    pair_columns = [
        (f"{name}_{suffix}", name)
        for name in ("id", *passthrough_columns)
        for suffix in (1, 2)
    ]
    columns = [*pair_columns, *zip(MOMENTS, MOMENTS)]
    return ", ".join(
        f"{column} {_COLUMN_TYPES.get(name, 'double')}" for column, name in columns
    )
