"""Neighbor search and vote aggregation for collaborative filtering.

A request is a query for the value of vector ``id`` at feature ``target``. Its neighbors are the
vectors that contain the target and share at least one feature with the query vector. User vectors
give user-based filtering, and business vectors give item-based filtering.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.measures import MOMENTS, SimilarityMeasure
from corate.functions.scalars import double, aliased_columns
from corate.operators.hubs import (
    find_hub_only_candidates,
    hub_members,
    hub_sum_exprs,
    build_hub_profiles,
    aggregate_overlaps_with_hubs,
)
from corate.operators.matrix import Vectors
from corate.operators.overlap import (
    ID_PAIR_COLUMNS,
    all_overlaps,
    overlaps_for_requests,
    intersect_packed_vectors,
    listed_overlaps,
    overlaps_in_blocks,
    overlaps_for_entries,
    pack_vectors,
    aggregate_overlaps,
)
from corate.plans import settings
from corate.plans.concurrency import parallel_map
from corate.plans.ordering import collect_top_rows, top_k
from corate.plans.scratch import materialize
from corate.plans.skew import MAX_HOT_KEYS, HotKeys, build_key_filter, side, tiled_join

REQUEST_KEYS = ["id_1", "target"]
_NEIGHBOR_COLUMNS = [*REQUEST_KEYS, "id_2", "vote", "n_common", "weight"]

# Approximate cost of one pair lookup, relative to one co-occurrence in an all-pairs pass.
LOOKUP_COST = 8

# Aggregation terms for a group of ``n`` neighbors with equal weight whose votes sum to ``votes``.
_VOTE_SUM_TERMS = {
    "n_neighbors": "n",
    "n_weighted": "IF(weight > 0, n, 0)",
    "weight_sum": "weight * n",
    "vote_sum": "weight * votes",
}


@dataclass(frozen=True)
class Neighborhoods:
    """All neighbors of a set of requests, represented explicitly or through hub profiles.

    For a non-hub target, ``listed`` has one row per neighbor. A hub target would need requests
    times raters rows, so only neighbors that share a non-hub feature with the query vector are
    listed. The rest are derived from the hub profiles of the query vectors (``askers``) and the
    candidate neighbors (``voters``). If a listed neighbor also matches through its profile,
    ``hub_weight`` holds the weight computed from the profile alone.
    """

    vectors: Vectors
    measure: SimilarityMeasure
    listed: DataFrame
    askers: DataFrame | None = None
    voters: DataFrame | None = None

    @classmethod
    def of(
        cls,
        vectors: Vectors,
        requests: DataFrame,
        measure: SimilarityMeasure,
        vote: str,
    ) -> "Neighborhoods":
        """Build neighborhoods for distinct (id, size, target, target_size) ``requests``.

        ``vote`` is a SQL expression over a neighbor's size, mean and value at the target.
        """
        non_hub_requests = requests.where(f"NOT {vectors.is_hub('target')}")
        neighbors = _all_neighbors(vectors, non_hub_requests, measure, vote)
        neighbors = neighbors.selectExpr("*", "double(NULL) AS hub_weight")
        if not vectors.hubs:
            return cls(vectors, measure, neighbors)

        hub_requests = requests.where(vectors.is_hub("target")).select(
            "id", "size", "target"
        )
        queries = hub_requests.join(build_hub_profiles(vectors), "id", "left")
        candidates = hub_members(vectors, f"{vote} AS vote")
        queries, candidates = parallel_map(materialize, [queries, candidates])
        neighbors = neighbors.unionByName(
            _neighbors_with_non_hub_overlap(vectors, queries, candidates, measure)
        )
        queries_with_profile = queries.where("profile IS NOT NULL")
        if queries_with_profile.isEmpty():
            return cls(vectors, measure, neighbors)
        return cls(vectors, measure, neighbors, queries_with_profile, candidates)

    def materialized(self) -> "Neighborhoods":
        """Return a copy with ``listed`` materialized for reuse."""
        return replace(self, listed=materialize(self.listed))

    def tally(self, condition: str = "true", level: str = "0") -> DataFrame:
        """Aggregate n_neighbors, n_weighted, weight_sum and vote_sum per request and ``level``.

        Only neighbors that satisfy ``condition`` are included. Both arguments are SQL expressions
        over ``weight``.
        """

        def select_terms(groups: DataFrame, keys: list[str]) -> DataFrame:
            eligible = groups.where(f"weight IS NOT NULL AND {condition}")
            return eligible.select(
                *keys, *aliased_columns({"level": level} | _VOTE_SUM_TERMS)
            )

        def sum_terms(df: DataFrame, keys: list[str]) -> DataFrame:
            return df.groupBy(*keys, "level").agg(
                *aliased_columns({name: f"sum({name})" for name in _VOTE_SUM_TERMS})
            )

        if self.askers is None:
            neighbor_votes = self.listed.selectExpr(
                *REQUEST_KEYS, "weight", "1L AS n", "vote AS votes"
            )
            return sum_terms(select_terms(neighbor_votes, REQUEST_KEYS), REQUEST_KEYS)

        # To avoid double counting, subtract each listed neighbor from its profile group's totals
        # and add it back at its actual weight.
        corrections = self.listed.selectExpr(
            *REQUEST_KEYS,
            "stack(2, weight, 1L, vote, hub_weight, -1L, -vote) AS (weight, n, votes)",
        )
        group_keys = [
            "profile_1",
            "target",
            *(["size_1"] if self.measure.uses_sizes else []),
        ]
        group_totals = sum_terms(select_terms(self._crowds(), group_keys), group_keys)
        queries = side(self.askers, 1, ["target"])
        hub_totals = HotKeys.of(queries, "profile_1").join(
            queries, group_totals, group_keys
        )
        all_terms = select_terms(corrections, REQUEST_KEYS).unionByName(
            hub_totals.select(*REQUEST_KEYS, "level", *_VOTE_SUM_TERMS)
        )
        return sum_terms(all_terms, REQUEST_KEYS).where("n_neighbors > 0")

    def tally_each(self, thresholds: Sequence[float]) -> DataFrame:
        """Compute ``tally`` for each component of a measure built by ``combine_measures``.

        Only supports vectors without hubs. ``level`` is the component index, and a neighbor is
        included if its weight is at least that component's threshold.
        """
        neighbor_votes = self.listed.selectExpr(
            *REQUEST_KEYS,
            "posexplode(weight) AS (level, weight)",
            "1L AS n",
            "vote AS votes",
        )
        eligible = neighbor_votes.where(
            f"weight >= array({', '.join(map(double, thresholds))})[level]"
        )
        aggregates = {name: f"sum({term})" for name, term in _VOTE_SUM_TERMS.items()}
        return eligible.groupBy(*REQUEST_KEYS, "level").agg(
            *aliased_columns(aggregates)
        )

    def best(self, k: int, condition: str = "true") -> DataFrame:
        """Return the top ``k`` positive-weight neighbors per request, with their ``rank_no``.

        ``condition`` may exclude at most one neighbor per request, such as the query vector itself.
        """
        if self.askers is None:
            neighbors = self.listed.select(*_NEIGHBOR_COLUMNS)
        else:
            listed = materialize(self.listed)
            excluded_pairs = listed.where("hub_weight IS NOT NULL").select(
                "target", *ID_PAIR_COLUMNS
            )
            hub_only_neighbors = find_hub_only_candidates(
                self.vectors, self.askers, self.voters, excluded_pairs, self.measure, k
            ).withColumns(
                {"vote": F.col("vote_2"), "weight": F.expr(self.measure.weight())}
            )
            neighbors = listed.select(*_NEIGHBOR_COLUMNS).unionByName(
                hub_only_neighbors.select(*_NEIGHBOR_COLUMNS)
            )
        eligible = neighbors.where(f"weight > 0 AND {condition}")
        return top_k(eligible, REQUEST_KEYS, self.measure.best_first, k)

    def _crowds(self) -> DataFrame:
        """Return the weight, count and vote sum per pair of query and candidate profile groups."""
        group_keys = [
            "target",
            "profile",
            *(["size"] if self.measure.uses_sizes else []),
        ]
        aggregates = {"id": "min(id)", "n": "count(*)", "votes": "sum(vote)"}
        query_groups = self.askers.groupBy(*group_keys).agg(F.min("id").alias("id"))
        candidate_groups = self.voters.groupBy(*group_keys).agg(
            *aliased_columns(aggregates)
        )
        return (
            tiled_join(query_groups, candidate_groups, ["target"])
            .select("*", *aliased_columns(hub_sum_exprs(self.vectors)))
            .where("n_common > 0")
            .selectExpr(
                "*",
                f"{self.measure.weight()} AS weight",
                "n_2 AS n",
                "votes_2 AS votes",
            )
        )


def _all_neighbors(
    vectors: Vectors, requests: DataFrame, measure: SimilarityMeasure, vote: str
) -> DataFrame:
    """Return all weighted neighbors for non-hub targets, choosing a strategy by estimated cost.

    If the requests need a large share of all pairs, weights are computed in one pass over the
    co-occurrences, partitioned by query vector unless the vectors are ``crowded``. If they need
    very few, each pair is looked up entry by entry. Otherwise, short vectors are compared per
    target, and only pairs involving a long vector are looked up.
    """
    spark = requests.sparkSession
    n_candidate_pairs, max_requests_per_target, n_targets = (
        requests.groupBy("target", "target_size")
        .count()
        .selectExpr(
            "coalesce(sum(count * target_size), 0)",
            "coalesce(max(count), 0)",
            "count(*)",
        )
        .first()
    )
    if not vectors.crowded and vectors.n_entries <= LOOKUP_COST * n_candidate_pairs:
        return _neighbors_by_query_block(vectors, requests, measure, vote)
    candidate_pairs = _candidate_neighbors(vectors, requests, vote)
    if (
        vectors.n_meetings
        <= min(LOOKUP_COST, settings.pairs_per_row(spark)) * n_candidate_pairs
    ):
        return _join_weights(
            candidate_pairs, all_overlaps(vectors, with_self=True), measure
        )
    if n_candidate_pairs < vectors.n_entries:
        candidate_pairs = materialize(candidate_pairs)
        return _join_weights(
            candidate_pairs,
            listed_overlaps(vectors, candidate_pairs, few=True),
            measure,
        )

    max_size = settings.tile_rows(spark)
    is_long = f"size > {max_size}"
    regular_requests, hot_requests = _split_hot_requests(
        requests.where(f"NOT {is_long}")
    )
    neighbors = _neighbors_in_blocks(
        vectors.where(f"NOT {is_long}"), regular_requests, measure, vote, "feature"
    )
    if hot_requests is not None:
        tiled_neighbors = _short_vector_neighbors(
            vectors, hot_requests, measure, vote, n_targets, max_requests_per_target
        )
        neighbors = neighbors.unionByName(tiled_neighbors)
    if vectors.longest <= max_size:
        return neighbors
    return neighbors.unionByName(
        _long_vector_neighbors(vectors, requests, measure, vote, is_long)
    )


def _long_vector_neighbors(
    vectors: Vectors,
    requests: DataFrame,
    measure: SimilarityMeasure,
    vote: str,
    is_long: str,
) -> DataFrame:
    """Return neighbors where either vector matches ``is_long``, shuffling only their entries."""
    long_queries = requests.where(is_long)
    target_entries = build_key_filter(long_queries, "target")(
        vectors.entries, ["feature"]
    )
    candidate_pairs = materialize(
        _candidate_neighbors(
            replace(vectors, entries=target_entries), long_queries, vote
        ).union(
            _candidate_neighbors(
                vectors.where(is_long), requests.where(f"NOT {is_long}"), vote
            )
        )
    )
    filter_to_pair_ids = build_key_filter(
        candidate_pairs.selectExpr("explode(array(id_1, id_2)) AS id"), "id"
    )
    overlaps = listed_overlaps(
        replace(vectors, entries=filter_to_pair_ids(vectors.entries)), candidate_pairs
    )
    return _join_weights(candidate_pairs, overlaps, measure)


def _neighbors_by_query_block(
    vectors: Vectors, requests: DataFrame, measure: SimilarityMeasure, vote: str
) -> DataFrame:
    """Compute neighbor weights in each query vector's block. Only hot requests shuffle pairs."""
    regular_requests, hot_requests = _split_hot_requests(requests)
    neighbors = _neighbors_in_blocks(vectors, regular_requests, measure, vote, "id")
    if hot_requests is None:
        return neighbors
    candidates = vectors.entries.selectExpr(
        "feature AS target", "id AS id_2", f"{vote} AS vote"
    )
    candidate_pairs = vectors.hot.join(
        build_key_filter(hot_requests, "target")(candidates),
        hot_requests.selectExpr("id AS id_1", "target"),
        "target",
    )
    overlaps = overlaps_for_entries(
        vectors, build_key_filter(hot_requests, "id")(vectors.entries)
    )
    weights = overlaps.selectExpr(
        *ID_PAIR_COLUMNS, "n_common", f"{measure.weight()} AS weight"
    )
    return neighbors.unionByName(candidate_pairs.join(weights, ID_PAIR_COLUMNS))


def _split_hot_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split requests into (regular, hot), where hot is None if there are no hot keys.

    An id or target is hot if its entry count plus request count exceeds the hot key threshold.
    """
    hot_key_counts = (
        requests.selectExpr("stack(2, id, size, target, target_size) AS (code, size)")
        .groupBy("code")
        .agg(F.expr("max(size) + count(*) AS n"))
        .where(f"n > {settings.hot_key_rows(requests.sparkSession)}")
    )
    hot_keys = [
        row.code
        for row in collect_top_rows(hot_key_counts, [F.desc("n"), "code"], MAX_HOT_KEYS)
    ]
    if not hot_keys:
        return requests, None
    is_hot = F.col("id").isin(hot_keys) | F.col("target").isin(hot_keys)
    return requests.where(~is_hot), requests.where(is_hot)


def _neighbors_in_blocks(
    vectors: Vectors,
    requests: DataFrame,
    measure: SimilarityMeasure,
    vote: str,
    partition_key: str,
) -> DataFrame:
    passthrough_columns = [
        name for name in ("size", "mean") if name in vote or name in measure.weight()
    ]
    return (
        overlaps_for_requests(vectors, requests, partition_key, passthrough_columns)
        .selectExpr(
            "*", *(f"{name}_2 AS {name}" for name in ("value", *passthrough_columns))
        )
        .selectExpr("*", f"{vote} AS vote", f"{measure.weight()} AS weight")
        .select(*_NEIGHBOR_COLUMNS)
    )


def _candidate_neighbors(vectors: Vectors, requests: DataFrame, vote: str) -> DataFrame:
    """Pair each query vector with the vectors that contain its target, smaller id first.

    ``in_order`` is true if the query vector is ``id_1``.
    """
    candidates = vectors.entries.selectExpr(
        "feature AS target", "id AS voter", "size AS voter_size", f"{vote} AS vote"
    )
    return vectors.hot.join(candidates, requests, "target").selectExpr(
        "target",
        "vote",
        "id <= voter AS in_order",
        "least(id, voter) AS id_1",
        "greatest(id, voter) AS id_2",
        "IF(id <= voter, size, voter_size) AS size_1",
        "IF(id <= voter, voter_size, size) AS size_2",
    )


def _join_weights(
    candidate_pairs: DataFrame, overlaps: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    weights = overlaps.selectExpr(
        *ID_PAIR_COLUMNS, "n_common", f"{measure.weight()} AS weight"
    )
    return candidate_pairs.join(weights, ID_PAIR_COLUMNS).selectExpr(
        "IF(in_order, id_1, id_2) AS id_1",
        "target",
        "IF(in_order, id_2, id_1) AS id_2",
        "vote",
        "n_common",
        "weight",
    )


def _short_vector_neighbors(
    vectors: Vectors,
    requests: DataFrame,
    measure: SimilarityMeasure,
    vote: str,
    n_targets: int,
    max_requests_per_target: int,
) -> DataFrame:
    packed_vectors = materialize(
        pack_vectors(vectors, settings.tile_rows(requests.sparkSession))
    )
    candidates = (
        packed_vectors.selectExpr(
            "*", "inline(arrays_zip(features, values)) AS (target, value)"
        )
        .where(f"NOT {vectors.is_hub('target')}")
        .selectExpr(*packed_vectors.columns, "target", f"{vote} AS vote")
    )
    # Each candidate row holds a whole vector, so filter out unrequested targets early.
    if n_targets <= settings.broadcast_rows(requests.sparkSession):
        candidates = candidates.join(
            F.broadcast(requests.select("target").distinct()), "target", "semi"
        )
    queries = vectors.hot.join(requests.select("id", "target"), packed_vectors, "id")
    # Unlike a broadcast join, a sort-merge join leaves the pairs partitioned for the aggregation.
    max_group_size = max(vectors.widest_tail, max_requests_per_target)
    candidate_pairs = tiled_join(
        queries.hint("merge"), candidates, ["target"], max_group_size
    )
    overlaps = aggregate_overlaps(
        intersect_packed_vectors(candidate_pairs),
        ["target", "tile", *ID_PAIR_COLUMNS],
        vote="max(vote_2)",
    )
    return overlaps.withColumn("weight", F.expr(measure.weight())).select(
        *_NEIGHBOR_COLUMNS
    )


def _neighbors_with_non_hub_overlap(
    vectors: Vectors,
    queries: DataFrame,
    candidates: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """For hub targets, return the neighbors that share a non-hub feature with the query vector."""
    tail = vectors.tail()
    entries = tail.entries.select("id", "feature", "feature_size", "value")
    has_hot_keys = max(tail.longest, tail.widest_tail) > settings.hot_key_rows(
        entries.sparkSession
    )
    if tail.crowded or has_hot_keys:
        left, right = (
            vectors.hot.join(entries, df, "id") for df in (queries, candidates)
        )
        cooccurrences = tiled_join(left, right, ["feature", "target"], tail.group_bound)
        overlaps = aggregate_overlaps_with_hubs(
            vectors, cooccurrences, ["target", *ID_PAIR_COLUMNS], vote="max(vote_2)"
        )
    else:
        overlaps = _aggregate_hub_overlaps_in_blocks(
            vectors, entries, queries, candidates
        )
    return overlaps.selectExpr(
        *REQUEST_KEYS,
        "id_2",
        "vote",
        "n_common",
        f"{measure.weight()} AS weight",
        f"IF(hub_n_common > 0, {measure.weight('hub_')}, NULL) AS hub_weight",
    )


def _aggregate_hub_overlaps_in_blocks(
    vectors: Vectors, entries: DataFrame, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Like ``aggregate_overlaps_with_hubs``, but aggregate per query block to avoid a pair shuffle.

    Each vector is replicated per hub and role (query or candidate), with both encoded in its id.
    Features also encode the hub, so a query vector only matches vectors for the same target.
    """
    n_hubs = len(vectors.hubs)
    hub_array = f"array({', '.join(f'{hub}L' for hub in vectors.hubs)})"
    hub_index = f"array_position({hub_array}, target) - 1"
    profile_columns = {
        f"cell{i}": f"coalesce(double(profile[{i}]), double('NaN'))"
        for i in range(n_hubs)
    }
    requested_candidates = candidates.join(
        F.broadcast(queries.select("target").distinct()), "target", "semi"
    )
    tagged_vectors = queries.selectExpr("*", "0D AS vote", "0 AS role").unionByName(
        requested_candidates.selectExpr("*", "1 AS role")
    )
    encoded_entries = vectors.hot.join(
        entries.where("value IS NOT NULL"), tagged_vectors, "id"
    ).selectExpr(
        f"(id * {n_hubs} + {hub_index}) * 2 + role AS id",
        f"feature * {n_hubs} + {hub_index} AS feature",
        "feature_size",
        "value",
        "size",
        "vote",
        *(f"{expr} AS {name}" for name, expr in profile_columns.items()),
    )
    overlaps = overlaps_in_blocks(
        materialize(encoded_entries, compression="zstd"),
        "id % 2 = 0",
        ["size", "vote", *profile_columns],
    ).where("id_2 % 2 = 1")
    profile_exprs = {
        f"profile_{suffix}": f"array({', '.join(f'nanvl({c}_{suffix}, NULL)' for c in profile_columns)})"
        for suffix in (1, 2)
    }
    hub_sums = hub_sum_exprs(vectors)
    return overlaps.select("*", *aliased_columns(profile_exprs)).selectExpr(
        f"{hub_array}[int(id_1 DIV 2 % {n_hubs})] AS target",
        *(f"{name} DIV {2 * n_hubs} AS {name}" for name in ID_PAIR_COLUMNS),
        "size_1",
        "size_2",
        "vote_2 AS vote",
        *(f"{name} + ({hub_sums[name]}) AS {name}" for name in MOMENTS),
        *(f"{hub_sums[name]} AS hub_{name}" for name in MOMENTS),
    )
