"""Find paragraphs that are near-duplicates of one in an earlier document, using MinHash LSH.

A paragraph is a line with at least one word. Its shingles are word n-grams after ASCII lowercasing;
a paragraph shorter than one shingle only matches exact duplicates. Candidates that collide in a
band are verified by exact Jaccard similarity, and matches are grouped into connected components.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from corate.functions.scalars import aliased_columns
from corate.llm.batches import (
    Columns,
    map_batches,
    offsets,
    concat_ranges,
    to_utf8_bytes,
)
from corate.llm.columns import let
from corate.llm.linking import (
    LINKS_SCHEMA,
    SpanningForest,
    find_duplicate_clusters,
    find_verified_links,
)
from corate.llm.spans import DOCUMENT_KEY, text_version, hash_windows, hash_words
from corate.plans.scratch import materialize
from corate.plans.skew import size_aware_join

# When sizing tiles, a paragraph counts as one extra row per this many words.
WORDS_PER_WEIGHT = 250
SHINGLES_PER_BATCH = 2048

_PARAGRAPHS_SCHEMA = (
    "doc_id bigint, edition int, doc_words int, line int, start int, stop int, member bigint, "
    "keys array<bigint>"
)


@dataclass(frozen=True)
class LshParams:
    """MinHash LSH parameters: the similarity criteria and the required recall at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                f"threshold and recall lie between 0 and 1, and words above 0: {self}"
            )
        self.shape()

    def shape(self) -> tuple[int, int]:
        """Return the (bands, rows) that meet ``recall`` within ``max_hashes``.

        Maximises the rows per band, since longer bands are more selective.
        """
        for rows in range(self.max_hashes, 0, -1):
            bands = math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.threshold**rows))
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(f"no bands reach the recall with so few hashes: {self}")


def find_duplicate_paragraphs(
    docs: DataFrame, banding: LshParams = LshParams()
) -> DataFrame:
    """Return the span of each paragraph whose cluster also occurs in a document with a lower ID.

    Each row also includes ``doc_words``, the word count of the whole document.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", text_version(), "text")
    paragraphs = materialize(
        map_batches(texts, partial(_index_paragraphs, banding), _PARAGRAPHS_SCHEMA)
    )
    index = paragraphs.selectExpr(
        "member", "keys", f"1 + (stop - start) div {WORDS_PER_WEIGHT} AS weight"
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        membership_cols = [
            F.xxhash64("members").alias("tile"),
            F.explode("members").alias("member"),
        ]
        tiles = materialize(tiles.distinct().select(*membership_cols))
        tiles_with_text = (
            tiles.join(
                _fetch_paragraph_texts(
                    tiles.select("member").distinct(), paragraphs, texts
                ),
                "member",
            )
            .groupBy("tile")
            .agg(F.expr("collect_list(struct(member, binary(text))) AS paragraphs"))
        )
        return map_batches(
            tiles_with_text, partial(_verify_candidates, banding), LINKS_SCHEMA
        )

    links = find_verified_links(index, verify_tiles)
    members = paragraphs.groupBy("member").agg(
        *aliased_columns({"first_id": "min(doc_id)", "n_rows": "count(*)"})
    )
    span_cols = [*DOCUMENT_KEY, "start", "stop", "doc_words"]
    spans = paragraphs.select(*span_cols, "member")
    clustered_spans = size_aware_join(
        spans, find_duplicate_clusters(members, links), "member", frequency="n_rows"
    )
    return clustered_spans.where("doc_id > component_id").select(*span_cols)


def compute_band_keys(
    shingles: np.ndarray, starts: np.ndarray, banding: LshParams
) -> np.ndarray:
    """Compute one LSH key per band for each segment of shingle hashes beginning at ``starts``."""
    bands, rows = banding.shape()
    # An odd multiplier permutes the 32-bit hashes, which are already uniformly distributed.
    multipliers = (
        np.random.default_rng(0).integers(0, 1 << 32, (bands, rows), np.uint32) | 1
    )
    hashes = shingles.astype(np.uint32)
    permuted = np.empty_like(hashes)
    keys = np.empty((len(starts), bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, a, permuted), starts)
            for a in band_multipliers
        ]
        keys[:, band] = hash_windows(np.array(minhashes, np.uint64), rows)[
            0
        ] + np.uint64(band)
    return keys.view(np.int64)


def _index_paragraphs(banding: LshParams, docs: pa.RecordBatch) -> Columns:
    """Emit one row per paragraph. Only its first occurrence in the batch gets band keys."""
    positions = []
    digests = []
    word_hashes = [np.empty(0, np.uint64)]
    for row, text in enumerate(to_utf8_bytes(docs["text"])):
        doc_words = []
        for line_number, line in enumerate(text.lower().split(b"\n")):
            if words := line.split():
                positions.append(
                    (row, line_number, len(doc_words), len(doc_words) + len(words))
                )
                digests.append(xxh3_64_intdigest(b" ".join(words)))
                doc_words += words
        word_hashes.append(hash_words(doc_words))
    doc_indices, line_numbers, starts, stops = (
        np.array(positions, np.int32).reshape(-1, 4).T
    )
    digests = np.array(digests, np.uint64).view(np.int64)

    n_shingles = stops - starts - (banding.shingle_words - 1)
    needs_keys = np.zeros(len(digests), bool)
    needs_keys[np.unique(digests, return_index=True)[1]] = True
    needs_keys &= n_shingles > 0
    shingle_indices = concat_ranges(
        offsets(stops - starts)[:-1][needs_keys], n_shingles[needs_keys]
    )
    shingles = hash_windows(np.concatenate(word_hashes), banding.shingle_words)[
        shingle_indices
    ]
    keys = compute_band_keys(shingles, offsets(n_shingles[needs_keys])[:-1], banding)
    return {name: docs[name].take(doc_indices) for name in DOCUMENT_KEY} | {
        "doc_words": np.array(list(map(len, word_hashes[1:])), np.int32)[doc_indices],
        "line": line_numbers,
        "start": starts,
        "stop": stops,
        "member": digests,
        "keys": pa.ListArray.from_arrays(
            offsets(needs_keys * keys.shape[1]), keys.ravel()
        ),
    }


def _fetch_paragraph_texts(
    members: DataFrame, paragraphs: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return (member, text) for candidate paragraphs only, reading one occurrence of each."""
    lines_by_doc = (
        size_aware_join(paragraphs, members, "member", "left_semi")
        .groupBy("member")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "line")).alias("place"))
        .select("member", "place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("member", "line")).alias("wanted"))
    )
    paragraph_texts = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "wanted", lambda entry: entry.withField("text", F.get(lines, entry["line"]))
        ),
    )
    return (
        size_aware_join(texts, lines_by_doc, DOCUMENT_KEY, width="size(wanted)")
        .select(F.inline(paragraph_texts))
        .select("member", "text")
        .dropDuplicates(["member"])
    )


def _verify_candidates(banding: LshParams, tiles: pa.RecordBatch) -> Columns:
    forest = SpanningForest()
    for tile in tiles["paragraphs"]:
        members, texts = tile.values.flatten()
        members = members.to_numpy()
        similarities = _pairwise_jaccard(texts.to_pylist(), banding)
        src, dst = np.nonzero(similarities >= banding.threshold)
        forest.add(members[src[src < dst]], members[dst[src < dst]])
    return forest.columns()


def _pairwise_jaccard(texts: list[bytes], banding: LshParams) -> np.ndarray:
    """Compute pairwise Jaccard similarities. Only off-diagonal entries are meaningful.

    Intersection sizes come from multiplying the shared-shingle incidence matrix by its transpose.
    """
    postings = defaultdict(list)
    sizes = np.zeros(len(texts))
    for row, text in enumerate(texts):
        words = text.lower().split()
        shingles = set(zip(*(words[i:] for i in range(banding.shingle_words))))
        sizes[row] = len(shingles)
        for shingle in shingles:
            postings[shingle].append(row)
    intersections = np.zeros((len(texts), len(texts)))
    for batch in batched(
        (rows for rows in postings.values() if len(rows) > 1), SHINGLES_PER_BATCH
    ):
        incidence = np.zeros((len(batch), len(texts)), np.float32)
        incidence[
            np.repeat(range(len(batch)), list(map(len, batch))), list(chain(*batch))
        ] = 1
        intersections += incidence.T @ incidence
    return intersections / (sizes[:, None] + sizes - intersections)
