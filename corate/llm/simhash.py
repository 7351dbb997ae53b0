"""Near-duplicate detection with SimHash, using an inverted index on fingerprint bytes.

Two fingerprints within Hamming distance ``d`` have equal bytes in at least ``8 - d`` positions. The
index maps each (position, byte) to a posting list of fingerprints. Matching bytes are counted for
each pair in a list, and only pairs that reach that minimum have their Hamming distance computed.

A byte has only 256 values, so posting lists grow with the corpus. They are therefore intersected:
the index uses composite keys of as many (position, byte) entries as needed to keep lists short,
over all combinations of positions in which a qualifying pair can have its first matching bytes.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corate.functions.scalars import aliased_columns
from corate.llm.batches import (
    Columns,
    map_batches,
    offsets,
    concat_ranges,
    to_utf8_bytes,
)
from corate.llm.columns import unpack_row, pack_row
from corate.llm.linking import (
    LINKS_SCHEMA,
    SpanningForest,
    find_duplicate_clusters,
    find_verified_links,
)
from corate.plans.scratch import materialize, materialize_with_metrics, scratch_scope
from corate.plans.skew import broadcast_if_small, size_aware_join

N_BYTES = 8
HASH_SEED = 42
# Posting lists are intersected until they hold at most this many fingerprints on average.
MEAN_LIST_LENGTH = 32
PAIRS_PER_BATCH = 1 << 20


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of (doc_id, text).

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the minimum ``doc_id`` in the connected component.

    Null or blank texts have fingerprint 0, which is linked like any other. Texts are never
    truncated. Every row gets a result, so duplicate rows are preserved. A row with a null id is
    linked but never supplies a cluster id. Other columns are ignored. Empty input returns no rows.
    """
    return _compute_clusters(docs, shingle_words, max_distance).drop("digest", "root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest id in each ``cluster_by_simhash`` cluster, with all its columns.

    If several rows tie on that id, including exact duplicates, only one is kept.
    """
    key = F.struct("doc_id", "digest").alias("key")
    clusters = _compute_clusters(docs, shingle_words, max_distance).select(key, "root")
    key_counts = clusters.groupBy("root", "key").agg(F.count("*").alias("n_rows"))
    first_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("first")
    duplicate_clusters = (
        clusters.groupBy("root")
        .agg(first_key, F.count("*").alias("size"))
        .where("size > 1")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        size_aware_join(
            key_counts.select("*", "key.*"),
            duplicate_clusters,
            "root",
            frequency="size",
        )
        .where("key != first OR n_rows > 1")
        .selectExpr("key", "key = first AS stays_once"),
        n_rows="count(*)",
        n_repeated="count_if(stays_once)",
    )
    duplicate_keys = broadcast_if_small(duplicate_keys, metrics["n_rows"])

    rows = docs.select(pack_row(), "doc_id", F.xxhash64("text").alias("digest")).select(
        "row", key
    )
    deduplicated = rows.join(duplicate_keys, "key", "left_anti")
    if metrics["n_repeated"]:
        tied_rows = rows.join(duplicate_keys.where("stays_once"), "key", "left_semi")
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(["key"]))
    return unpack_row(deduplicated)


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams, lowercased (ASCII only) and joined by spaces. Every occurrence
    counts. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_fingerprint_links(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return links that connect all ``member`` values within Hamming distance ``max_distance``.

    ``fingerprints`` must be materialized and have distinct ``member`` values.
    """
    if not 0 <= max_distance < N_BYTES:
        raise ValueError(
            f"a shared byte is only certain up to 7 differing bits: {max_distance}"
        )
    key_bytes = 1
    while (
        key_bytes < N_BYTES - max_distance
        and n_fingerprints > MEAN_LIST_LENGTH * 256**key_bytes
    ):
        key_bytes += 1
    keys = [
        F.xxhash64(
            F.lit(i), *[F.expr(f"shiftright(member, {8 * p}) & 255") for p in positions]
        )
        for i, positions in enumerate(
            combinations(range(max_distance + key_bytes), key_bytes)
        )
    ]
    index = fingerprints.select(
        "member", F.array(*keys).alias("keys"), F.lit(1).alias("weight")
    )
    kernel = partial(_verify_candidates, max_distance)
    return find_verified_links(
        index, lambda tiles: map_batches(tiles, kernel, LINKS_SCHEMA)
    )


def _compute_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word: {shingle_words}")
    with scratch_scope(docs.sparkSession) as keep:
        rows = materialize(
            map_batches(
                docs.selectExpr(
                    "bigint(doc_id) AS doc_id", "xxhash64(text) AS digest", "text"
                ),
                partial(_fingerprint_batch, shingle_words),
                "doc_id bigint, digest bigint, member bigint",
            )
        )
        fingerprints, metrics = materialize_with_metrics(
            rows.groupBy("member").agg(
                *aliased_columns({"first_id": "min(doc_id)", "n_rows": "count(*)"})
            ),
            n_prints="count(*)",
        )
        clusters = find_duplicate_clusters(
            fingerprints,
            find_fingerprint_links(fingerprints, metrics["n_prints"], max_distance),
        )
        return keep(
            size_aware_join(
                rows, clusters, "member", "left", frequency="n_rows"
            ).selectExpr(
                "doc_id",
                "member AS fingerprint",
                "coalesce(component_id, doc_id) AS component_id",
                "digest",
                "coalesce(root, member) AS root",
            )
        )


def _fingerprint_batch(shingle_words: int, docs: pa.RecordBatch) -> Columns:
    fingerprints = [
        compute_fingerprint(text, shingle_words) for text in to_utf8_bytes(docs["text"])
    ]
    return {"doc_id": docs["doc_id"], "digest": docs["digest"], "member": fingerprints}


def _verify_candidates(max_distance: int, tiles: pa.RecordBatch) -> Columns:
    """Filter each tile's pairs by matching bytes, then by Hamming distance, in bounded batches."""
    fingerprints = tiles["members"].flatten().to_numpy()
    lengths = tiles["members"].value_lengths().to_numpy()
    positions = np.arange(len(fingerprints))
    n_pairs = np.repeat(offsets(lengths)[1:], lengths) - positions - 1
    batch_ids = np.cumsum(n_pairs) // PAIRS_PER_BATCH
    forest = SpanningForest()
    for batch in np.split(positions, np.flatnonzero(np.diff(batch_ids)) + 1):
        left = np.repeat(fingerprints[batch], n_pairs[batch])
        right = fingerprints[concat_ranges(batch + 1, n_pairs[batch])]
        equal_bytes = left.view(np.uint8) == right.view(np.uint8)
        is_candidate = (
            np.bitwise_count(equal_bytes.view(np.uint64)) >= N_BYTES - max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        forest.add(left[is_match], right[is_match])
    return forest.columns()
