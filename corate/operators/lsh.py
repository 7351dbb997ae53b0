"""Find similar businesses with MinHash and locality-sensitive hashing.

``ratings`` is a table of distinct (user_id, business_id). Spark's ``MinHashLSH`` is unsuitable
here: it uses one hash per band, and it drops pairs that lie exactly on the threshold.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions import bundles
from corate.functions.measures import jaccard, jaccard_upper_bound
from corate.functions.minhash import MinHash, band_values
from corate.functions.scalars import aliased_columns
from corate.operators.listings import PAGE_SIZE, pages
from corate.operators.overlap import (
    ID_PAIR_COLUMNS,
    SIZED_PAIR_COLUMNS,
    join_shared_entries,
    aggregate_overlaps,
    join_on_both_ids,
)
from corate.operators.ratings import BUSINESS_PAIR_COLUMNS, HAS_IDS, RATING_KEYS
from corate.operators.similarity import validate_threshold, similar_pairs
from corate.plans import settings
from corate.plans.blocks import block_count, pack_by_block
from corate.plans.scratch import materialize, materialize_with_metrics
from corate.plans.skew import (
    HotKeys,
    side,
    apply_bloom_filter,
    repartition_for_fanout,
    tiled_self_join,
    with_group_totals,
)

_BAND_KEY_EXPR = f"array_join({band_values('signature')}, ',') AS band_key"
_BUCKET_COLUMNS = ["band_rows", "band", "band_key"]
_BUSINESS_ID_ALIASES = ("id_1 AS business_id_1", "id_2 AS business_id_2")


def minhash_signatures(
    df: DataFrame, family: MinHash = MinHash(), hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute (business_id, n_users, signature), ignoring duplicate rows and missing ids.

    Each signature is computed in the partition that holds its ratings, so it is not shuffled. Only
    businesses that are hot keys are partially aggregated across several tasks.
    """
    pairs = df.where(HAS_IDS).select(*RATING_KEYS)
    hot_keys = hot_keys or HotKeys.of(pairs, "business_id")
    aggregates = {"n_users": "count(*)", "signature": family.signature("user_hash")}

    def aggregate_signatures(partitioned: DataFrame) -> DataFrame:
        user_hash = f"{family.element_hash('user_id')} AS user_hash"
        hashed = partitioned.distinct().selectExpr("business_id", user_hash)
        return hashed.groupBy("business_id").agg(*aliased_columns(aggregates))

    is_hot = F.expr(hot_keys.contains("business_id"))
    signatures = aggregate_signatures(
        repartition_for_fanout(pairs.where(~is_hot), "business_id")
    )
    if not hot_keys.spreads:
        return signatures
    return signatures.union(
        aggregate_signatures(hot_keys.clustered(pairs.where(is_hot), "business_id"))
    )


def lsh_bands(signatures: DataFrame, family: MinHash = MinHash()) -> DataFrame:
    """Build the band index (business_id, band_rows, band, band_key), with comma-joined keys."""
    bands = signatures.selectExpr("*", family.bands())
    return bands.selectExpr("business_id", "band_rows", "band", _BAND_KEY_EXPR)


def band_postings(signatures: DataFrame, family: MinHash = MinHash()) -> DataFrame:
    """Build the compact band index: one row per band, with the ``bucket`` that it hashes to."""
    return _assign_buckets(signatures, family).drop("signature", "band")


def lsh_buckets(signatures: DataFrame, family: MinHash = MinHash()) -> DataFrame:
    """Return one row per band key shared by multiple businesses, with their sorted ids.

    This is for reporting only; the pair search never collects a bucket into one row. Use
    ``lsh_bucket_pages`` when a group of duplicates may be too large for one row.
    """
    aggregates = {
        "businesses": "sort_array(collect_list(business_id))",
        "n_businesses": "count(*)",
    }
    return (
        _bucket_members(signatures, family)
        .groupBy(*_BUCKET_COLUMNS)
        .agg(*aliased_columns(aggregates))
    )


def lsh_bucket_pages(
    signatures: DataFrame, family: MinHash = MinHash(), page_size: int = PAGE_SIZE
) -> DataFrame:
    """Like ``lsh_buckets``, but split each list into pages numbered by ``page_no``."""
    members = materialize(_bucket_members(signatures, family))
    return pages(
        members, _BUCKET_COLUMNS, "business_id", "businesses", page_size
    ).where("n_businesses > 1")


def lsh_candidates(signatures: DataFrame, family: MinHash = MinHash()) -> DataFrame:
    """Return (business_id_1, business_id_2, n_bands) for pairs that match on at least one band."""
    sets = _rename_to_set_columns(materialize(signatures))
    buckets = _Buckets.of(band_postings(sets, family), sets.count() * family.n_bands)
    pairs = (
        _candidates_with_signature_dedup(sets, family)
        if buckets.crowded
        else _count_collisions(buckets.pairs())
    )
    return pairs.selectExpr(*_BUSINESS_ID_ALIASES, "int(n_bands) AS n_bands")


def similar_businesses_lsh(
    ratings: DataFrame, threshold: float = 0.5, family: MinHash = MinHash()
) -> DataFrame:
    """Return (business_id_1, business_id_2, similarity) for candidates at or above ``threshold``.

    Similarities are exact. A similar pair is missed only if none of its bands match.
    """
    validate_threshold(threshold)
    ratings = materialize(ratings)
    signatures = materialize(minhash_signatures(ratings, family))
    return find_verified_pairs(ratings, signatures, threshold, family)


def find_verified_pairs(
    ratings: DataFrame,
    signatures: DataFrame,
    threshold: float,
    family: MinHash,
    required_pairs: DataFrame | None = None,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Like ``similar_businesses_lsh``, but use already materialized ratings and signatures.

    If the signatures have a ``fresh`` column, only pairs with a flagged business are returned. If
    ``required_pairs`` lists (id_1, id_2), smaller id first, other pairs may be omitted.
    ``postings`` optionally supplies precomputed ``band_postings`` covering the relevant buckets.

    A very active user, or many duplicates, can make some buckets generate far too many pairs. In
    that case the steps are reversed: the required pairs, or else the results of an exact
    similarity search, are filtered for a matching band. The result is the same.
    """
    sets = _rename_to_set_columns(signatures)
    fresh_signatures = (
        signatures.where("fresh") if "fresh" in signatures.columns else None
    )
    postings = _rename_to_set_columns(postings or band_postings(signatures, family))
    buckets = _Buckets.of(postings, signatures.count() * family.n_bands)
    if not buckets.crowded:
        candidates = _count_collisions(buckets.pairs())
    elif required_pairs is not None:
        candidates = _filter_by_shared_band(required_pairs, sets, family)
    else:
        exact_pairs = similar_pairs(
            ratings, "business", threshold, involving=fresh_signatures
        )
        candidates = _filter_by_shared_band(
            exact_pairs.select(*BUSINESS_PAIR_COLUMNS).toDF(*ID_PAIR_COLUMNS),
            sets,
            family,
        )

    size_filtered = candidates.where(F.expr(jaccard_upper_bound()) >= threshold)
    entries = ratings.selectExpr(
        "business_id AS id", "user_id AS feature", "1D AS value"
    )
    hot_keys = HotKeys.from_counts(signatures, "business_id", "n_users")
    return (
        aggregate_overlaps(join_shared_entries(entries, size_filtered, hot_keys))
        .selectExpr(*_BUSINESS_ID_ALIASES, f"{jaccard()} AS similarity")
        .where(F.col("similarity") >= threshold)
    )


def band_collisions(
    sets: DataFrame, family: MinHash, n_sets: int | None = None
) -> DataFrame:
    """Return one row per pair and matching band, for rows with an ``id`` and a ``signature``.

    If a bigint id is the only column besides the signature, postings are shuffled directly to
    their bucket's block. Given the approximate row count ``n_sets``, the signatures are then
    scanned once and need not be materialized.
    """
    postings = band_postings(sets, family)
    n_postings = (sets.count() if n_sets is None else n_sets) * family.n_bands
    if sets.drop("signature").dtypes != [("id", "bigint")]:
        return _Buckets.of(postings, n_postings).pairs()
    n_blocks = block_count(sets.sparkSession, n_postings)
    # Buckets in the same block share their leading bits, so those bits compress away.
    block_expr = f"shiftright(shiftrightunsigned(bucket, 32) * {n_blocks}, 32)"
    colliding_postings = (
        pack_by_block(postings.where("id IS NOT NULL"), block_expr)
        .repartitionById(n_blocks, "block")
        .mapInArrow(
            partial(bundles.repeated, "bucket"),
            "id bigint, band_rows int, bucket bigint, bucket_size bigint",
        )
    )
    members, metrics = materialize_with_metrics(
        colliding_postings, largest="coalesce(max(bucket_size), 0)"
    )
    return _self_join_buckets(members, metrics["largest"])


def _rename_to_set_columns(signatures: DataFrame) -> DataFrame:
    return signatures.withColumnsRenamed({"business_id": "id", "n_users": "size"})


def _assign_buckets(signatures: DataFrame, family: MinHash) -> DataFrame:
    bucket_expr = f"xxhash64(band_rows, band, {band_values('signature')}) AS bucket"
    return signatures.selectExpr("*", family.bands()).selectExpr("*", bucket_expr)


def _bucket_members(signatures: DataFrame, family: MinHash) -> DataFrame:
    signatures = materialize(signatures)
    postings = _assign_buckets(signatures, family).selectExpr(
        "bucket",
        "band_rows",
        "band",
        f"{band_values('signature')} AS minima",
        "business_id",
    )
    return _Buckets.of(
        postings, signatures.count() * family.n_bands
    ).members.selectExpr(
        "band_rows", "band", "array_join(minima, ',') AS band_key", "business_id"
    )


class _Buckets(NamedTuple):
    """Rows sharing a ``bucket``, the largest bucket size, and whether pairs exceed the budget."""

    members: DataFrame
    largest: int
    crowded: bool

    @classmethod
    def of(cls, postings: DataFrame, n_postings: int) -> "_Buckets":
        """Compute bucket sizes in a single pass, which is used to size all later joins."""
        spark = postings.sparkSession
        # Nearly all buckets have one row, so map-side aggregation would only cause spills.
        buckets = repartition_for_fanout(
            postings.select("bucket"), "bucket", n_rows=n_postings
        )
        sizes = buckets.groupBy("bucket").agg(F.expr("count(*) AS bucket_size"))
        sizes, metrics = materialize_with_metrics(
            sizes.where("bucket_size > 1"),
            n_buckets="count(*)",
            largest="coalesce(max(bucket_size), 0)",
            n_pairs="coalesce(sum(bucket_size / 2 * (bucket_size - 1)), 0)",
            n_members="coalesce(sum(bucket_size), 0)",
        )
        if metrics["n_buckets"] <= settings.broadcast_rows(spark):
            members = postings.join(F.broadcast(sizes), "bucket")
        else:
            hot_keys = HotKeys.from_counts(sizes, "bucket", "bucket_size")
            prefiltered = apply_bloom_filter(
                postings, sizes, "bucket", metrics["n_buckets"]
            )
            members = hot_keys.join(prefiltered, sizes, "bucket")
        exceeds_budget = (
            metrics["n_pairs"] > settings.pairs_per_row(spark) * metrics["n_members"]
        )
        return cls(members, metrics["largest"], exceeds_budget)

    def pairs(self) -> DataFrame:
        """Return one row for each pair of members within a bucket."""
        return _self_join_buckets(materialize(self.members), self.largest)


def _self_join_buckets(members: DataFrame, max_size: int) -> DataFrame:
    bound = (
        max_size
        if max_size <= settings.tile_rows(members.sparkSession)
        else "bucket_size"
    )
    return tiled_self_join(members, ["bucket", "band_rows"], bound)


def _count_collisions(collisions: DataFrame) -> DataFrame:
    return collisions.groupBy(*SIZED_PAIR_COLUMNS).agg(F.expr("count(*) AS n_bands"))


def _filter_by_shared_band(
    pairs: DataFrame, sets: DataFrame, family: MinHash
) -> DataFrame:
    signature_pairs = join_on_both_ids(materialize(pairs), sets)
    return signature_pairs.where(family.share_a_band("signature_1", "signature_2"))


def _candidates_with_signature_dedup(sets: DataFrame, family: MinHash) -> DataFrame:
    """Find candidate pairs by bucketing one representative per distinct signature.

    Identical signatures collide in every band, so a representative's matches apply to its group.
    """
    grouped = materialize(with_group_totals(sets, ["signature"], leader="min(id)"))
    members = grouped.select("leader", "id")
    hot_keys = HotKeys.of(members, "leader")

    cross_group_pairs = _count_collisions(
        band_collisions(grouped.where("id = leader"), family)
    ).selectExpr("id_1 AS leader_1", "id_2 AS leader_2", "n_bands")
    for suffix in (1, 2):
        cross_group_pairs = hot_keys.join(
            side(members, suffix), cross_group_pairs, f"leader_{suffix}"
        )
    within_group_pairs = tiled_self_join(members, ["leader"])
    return within_group_pairs.selectExpr(
        *ID_PAIR_COLUMNS, f"{family.n_bands}L AS n_bands"
    ).union(
        cross_group_pairs.selectExpr(
            "least(id_1, id_2)", "greatest(id_1, id_2)", "n_bands"
        )
    )
