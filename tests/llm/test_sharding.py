"""Test jump consistent hashing against the published algorithm, and check sharding invariants."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corate.llm import queries
from corate.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    shard_for_key,
    write_shards,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import TEXTS_SCHEMA, edge_case_texts, read_columns, make_texts_df


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_slots_ordered_by_id(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append((row.doc_id is not None, row.doc_id or 0))
    assert all(ids == sorted(ids) for ids in shards.values())


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 8, 9, 1000, 2**31 - 1]
    keys = [0, 1, -1, 2**32 - 1, 2**63 - 1, -(2**63)]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(500)]
    shard_cols = [jump_hash(F.col("key"), n).alias(f"of_{n}") for n in shard_counts]
    actual = make_df(spark, zip(keys), "key bigint").select("key", *shard_cols)
    assert_same_rows(
        actual,
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys],
    )


def test_shards_are_balanced_and_adding_one_minimizes_reassignment(spark):
    docs = spark.range(18_000).toDF("doc_id")
    sizes = Counter(
        shard for (shard,) in docs.select(shard_for_key("doc_id", 8)).collect()
    )
    assert list(sizes.values()) == pytest.approx([2250] * 8, rel=0.1)
    reassigned_counts = Counter(
        row.shard for row in find_reassigned_rows(docs, 8, 9).collect()
    )
    assert reassigned_counts == {8: pytest.approx(2000, rel=0.1)}


def test_edge_case_slots_are_contiguous_and_independent_of_input_order(strained):
    rows = edge_case_texts() + [(n % 300, str(n)) for n in range(900)]
    first, second = (
        assign_shards(make_texts_df(strained, r), 3).collect()
        for r in (rows, rows[::-1])
    )
    assert_same_rows(first, second)
    assert_same_rows([row[:4] for row in first], [(*row, "row", "key") for row in rows])
    assert_slots_ordered_by_id(first)
    assert assign_shards(make_texts_df(strained, []), 3).count() == 0


def test_rows_are_written_to_their_assigned_shards(spark, tmp_path):
    docs = make_df(spark, edge_case_texts(), TEXTS_SCHEMA)
    write_shards(docs, str(tmp_path / "out"), 4)
    expected = docs.withColumn("shard", shard_for_key("doc_id", 4))
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_shard_index_returns_metadata_for_each_document(spark, small_tables):
    rows = queries.shard_index(spark, small_tables).collect()
    documents = read_columns(small_tables, "documents", "doc_id", "text")
    contents = [(n, text.encode()) for n, text in documents]
    expected = [
        (n, len(content) + 1, zlib.crc32(content), "key") for n, content in contents
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_slots_ordered_by_id(rows)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
