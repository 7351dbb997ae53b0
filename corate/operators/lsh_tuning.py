"""Measure how the LSH band width affects candidate generation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.measures import jaccard
from corate.functions.minhash import MinHash
from corate.functions.scalars import aliased_columns
from corate.operators.copies import deduplicate_vectors
from corate.operators.lsh import band_collisions, minhash_signatures
from corate.operators.matrix import RatingMatrix, Ratings
from corate.operators.overlap import ID_PAIR_COLUMNS, all_overlaps
from corate.plans.scratch import materialize_with_metrics
from corate.plans.skew import side, apply_bloom_filter


def lsh_band_tuning(
    ratings: Ratings, family: MinHash = MinHash(band_rows=(2, 3, 4, 5, 6))
) -> DataFrame:
    """Count pairs and expected and actual candidates per band width and 0.1-wide Jaccard bin.

    Every overlapping pair is counted. Businesses with identical user sets are deduplicated to one
    representative, whose pairs are weighted by the size of its group.
    """
    matrix = RatingMatrix.of(ratings)
    distinct_vectors, duplicates = deduplicate_vectors(matrix.by("business").as_sets())
    representatives = duplicates.where("id = leader").select("id", "n_copies")
    signatures = (
        minhash_signatures(matrix.ratings, family, matrix.hot)
        .join(matrix.lookup("business"), "business_id")
        .selectExpr("business AS id", "signature")
        .join(duplicates.where("id != leader"), "id", "left_anti")
    )
    collisions = band_collisions(signatures, family, matrix.lookup("business").count())
    collision_flags = {
        f"by_{width}": f"bool_or(band_rows = {width})" for width in family.band_rows
    }
    candidates, metrics = materialize_with_metrics(
        collisions.groupBy(*ID_PAIR_COLUMNS).agg(*aliased_columns(collision_flags)),
        n="count(*)",
    )
    # Most pairs have no matching band; the Bloom filter lets them be counted without a shuffle.
    overlaps = all_overlaps(distinct_vectors)
    possible_matches, unmatched = (
        apply_bloom_filter(
            overlaps, candidates, ", ".join(ID_PAIR_COLUMNS), metrics["n"], how
        )
        for how in ("semi", "anti")
    )
    pairs = possible_matches.join(candidates, ID_PAIR_COLUMNS, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    for suffix in (1, 2):
        pairs = matrix.hot.join(
            pairs, side(representatives, suffix), f"id_{suffix}", "left"
        )
    cross_group_pairs = pairs.selectExpr(
        "int(10 * n_common DIV (size_1 + size_2 - n_common)) AS tenths",
        f"{jaccard()} AS similarity",
        "coalesce(n_copies_1, 1) * coalesce(n_copies_2, 1) AS n",
        *[f"by_{width}" for width in family.band_rows],
    )
    within_group_pairs = representatives.selectExpr(
        "10", "1D", "n_copies * (n_copies - 1) DIV 2", *["true"] * len(family.band_rows)
    )
    width_aggregates = (f"""struct(
            {width} AS band_rows,
            sum(n * ({family.collision_chance("similarity", width)})) AS expected_candidates,
            sum(IF(by_{width}, n, 0)) AS n_candidates)""" for width in family.band_rows)
    return (
        cross_group_pairs.union(within_group_pairs)
        .groupBy(F.expr("least(tenths, 9) AS tenth"))
        .agg(
            *aliased_columns(
                {"n_pairs": "sum(n)", "widths": f"array({', '.join(width_aggregates)})"}
            )
        )
        .selectExpr("tenth", "n_pairs", "inline(widths)")
        .select("band_rows", "tenth", "n_pairs", "expected_candidates", "n_candidates")
    )
