"""Test that LSH band tuning compares band widths without materializing MinHash signatures."""

from collections import Counter

from corate.operators.lsh import minhash_signatures
from corate.operators.lsh_tuning import lsh_band_tuning
from tests.helpers import (
    users_by_business,
    make_df,
    jaccard_indices,
    random_ratings,
    to_tuples,
    new_session,
    written_columns,
)


def test_candidate_counts_match_band_collisions(spark):
    rows = random_ratings()
    settings = {"spark.corate.blockRatings": 2000, "spark.sql.shuffle.partitions": 2}
    raters = make_df(new_session(spark, settings), rows).drop("stars")
    with written_columns(spark) as written:
        report = lsh_band_tuning(raters).collect()
    assert not any("signature" in columns for columns in written)

    signatures = dict(to_tuples(minhash_signatures(raters).drop("n_users")))
    pair_counts = Counter()
    candidate_counts = Counter()
    for (a, b), similarity in jaccard_indices(
        users_by_business(row[:2] for row in rows)
    ).items():
        for width in range(2, 7):
            key = (width, min(9, int(10 * similarity + 1e-9)))
            bands = (slice(start, start + width) for start in range(0, 120, width))
            pair_counts[key] += 1
            candidate_counts[key] += any(
                signatures[a][band] == signatures[b][band] for band in bands
            )
    actual = {
        (row.band_rows, row.tenth): (row.n_pairs, row.n_candidates) for row in report
    }
    assert actual == {
        key: (pair_counts[key], candidate_counts[key]) for key in pair_counts
    }
