"""Check MinHash LSH results against exact Jaccard similarity."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from corate.functions.minhash import MinHash
from corate.plans.scratch import materialize
from corate.queries import files
from tests.helpers import (
    assert_same_rows,
    collect_concurrently,
    to_tuples,
    run_sql,
)


def split_into_bands(signatures, widths=(3, 4)):
    return [
        (
            item_id,
            width,
            band,
            ",".join(map(str, signature[band * width : (band + 1) * width])),
        )
        for item_id, signature in signatures.items()
        for width in widths
        for band in range(120 // width)
    ]


def build_buckets(signatures, widths=(3, 4)):
    buckets = defaultdict(list)
    for item_id, *key in sorted(split_into_bands(signatures, widths)):
        buckets[tuple(key)].append(item_id)
    return buckets


def count_collisions(signatures, widths=(3, 4)):
    buckets = build_buckets(signatures, widths).values()
    return Counter(pair for item_ids in buckets for pair in combinations(item_ids, 2))


def test_file_job_has_high_recall_and_no_false_positives(spark, medium_tables):
    ground_truth = set(
        to_tuples(run_sql(medium_tables, files.SIMILAR_PAIRS_IN_FILES_SQL))
    )
    actual, report = collect_concurrently(
        spark,
        medium_tables,
        files.find_similar_businesses,
        files.check_pairs_against_exact,
    ).values()
    assert (
        {row for row in ground_truth if row[2] == 1}
        <= set(to_tuples(actual))
        <= ground_truth
    )
    assert len(actual) >= 0.99 * len(ground_truth)
    assert_same_rows(
        report,
        [
            (
                len(ground_truth),
                len(actual),
                len(actual),
                1.0,
                len(actual) / len(ground_truth),
            )
        ],
    )


def test_band_widths_must_divide_signature_length():
    with pytest.raises(ValueError, match="divide"):
        MinHash(band_rows=(7,))
