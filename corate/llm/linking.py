"""Shared near-duplicate detection steps: blocking, candidate verification and clustering.

A *member* is the 64-bit ID of a distinct paragraph, fingerprint or vector. Exact duplicates share
one member ID, so they need no comparisons regardless of how many there are.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.scalars import aliased_columns
from corate.operators.graph import connected_components
from corate.plans import settings
from corate.plans.scratch import materialize, materialize_with_metrics
from corate.plans.skew import explode_range, size_aware_join, repartition_for_fanout

LINKS_SCHEMA = "id_1 bigint, id_2 bigint"
# Approximate number of samples per full block when estimating posting list sizes.
SAMPLES_PER_BLOCK = 64
# Up to this many blocks per posting list, a cross join is cheaper than a second pass.
MAX_CROSS_JOIN_BLOCKS = 8


def find_verified_links(
    index: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return links that connect every pair of members that share a key and pass ``verify``.

    ``index`` is a materialized table of (member, keys, weight); a member of weight 3 counts as
    three rows towards the block size. ``verify`` receives *tiles*, sorted ``members`` arrays of
    bounded size, and links the matches within each. A short posting list is a single tile. A
    longer one is hash-partitioned into blocks, and each pair of blocks forms a tile, so no task
    holds a long list in full.

    Pairing all blocks would be quadratic for hot keys. Their posting lists mostly consist of one
    near-duplicate cluster, which comparing adjacent blocks already connects. A second pass then
    compares only the members outside the list's largest component against all the others.
    """
    blocks, metrics = materialize_with_metrics(
        _build_posting_blocks(index), most="coalesce(max(n_blocks), 1)"
    )
    is_hot_key = f"n_blocks > {MAX_CROSS_JOIN_BLOCKS}"
    start_expr = f"IF({is_hot_key}, block - 1, 0)"
    count_expr = f"IF({is_hot_key}, 3, n_blocks)"
    links = verify(
        _build_tiles(blocks, blocks.where("n_blocks > 1"), start_expr, count_expr)
    )
    if metrics["most"] <= MAX_CROSS_JOIN_BLOCKS:
        return links
    links = materialize(links)
    blocks = materialize(_split_by_largest_component(blocks.where(is_hot_key), links))
    count_expr = "IF(block < n_outer, n_outer + n_blocks, n_outer)"
    return links.union(
        verify(_build_tiles(blocks.where("block < n_outer"), blocks, "0", count_expr))
    )


def spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce (src, dst) edges to a forest that links each node to its component's smallest node.

    Tasks emit these instead of all verified pairs, so output stays linear for dense clusters.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_child = nodes != nodes[root]
    return nodes[is_child], nodes[root[is_child]]


class SpanningForest:
    """Accumulates the links found by a kernel, reducing each batch with ``spanning_links``."""

    def __init__(self) -> None:
        self._links = [(np.empty(0, np.int64), np.empty(0, np.int64))]

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Add a link between each ``src[i]`` and ``dst[i]``."""
        self._links.append(spanning_links(src, dst) if len(src) > 1 else (src, dst))

    def columns(self) -> dict[str, np.ndarray]:
        """Return the accumulated links as columns matching ``LINKS_SCHEMA``."""
        src, dst = spanning_links(*map(np.concatenate, zip(*self._links)))
        return {"id_1": src, "id_2": dst}


def find_duplicate_clusters(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return (member, n_rows, root, component_id) for linked or duplicated members.

    ``members`` has columns (member, first_id, n_rows). Within each connected component, ``root``
    is the smallest member and ``component_id`` is the smallest ``first_id``.
    """
    roots = connected_components(links).toDF("member", "root")
    duplicates = materialize(
        size_aware_join(members, roots, "member", "left")
        .where("n_rows > 1 OR root IS NOT NULL")
        .selectExpr("member", "first_id", "n_rows", "coalesce(root, member) AS root")
    )
    clusters = (
        duplicates.groupBy("root")
        .agg(*aliased_columns({"least_id": "min(first_id)", "n_members": "count(*)"}))
        .where("n_members > 1")
    )
    return size_aware_join(
        duplicates, clusters, "root", "left", frequency="n_members"
    ).selectExpr(
        "member", "n_rows", "root", "coalesce(least_id, first_id) AS component_id"
    )


def _build_posting_blocks(index: DataFrame) -> DataFrame:
    """Return (key, n_blocks, block, members) for keys with multiple members.

    ``n_blocks`` and ``block`` are null for posting lists that fit in one block. List sizes are
    estimated from a weighted sample, which only affects how the lists are split.
    """
    block_rows = settings.tile_rows(index.sparkSession)
    stride = max(1, block_rows // SAMPLES_PER_BLOCK)
    multi_block_keys = (
        index.where(f"pmod(xxhash64(member), {stride}) < weight")
        .select(F.explode("keys").alias("key"), "weight")
        .groupBy("key")
        .agg(
            F.expr(
                f"int(ceil(sum(greatest(weight, {stride})) / {block_rows})) AS n_blocks"
            )
        )
        .where("n_blocks > 1")
    )
    postings = index.select(F.explode("keys").alias("key"), "member")
    block_window = Window.partitionBy("key", "n_blocks", "block")
    return (
        size_aware_join(
            postings,
            multi_block_keys,
            "key",
            "left",
            frequency=f"n_blocks * {block_rows}L",
        )
        .withColumn("block", F.expr("pmod(hash(member), n_blocks)"))
        .withColumn(
            "collides",
            F.min("member").over(block_window) < F.max("member").over(block_window),
        )
        .where("collides OR n_blocks > 1")
        .groupBy("key", "n_blocks", "block")
        .agg(F.sort_array(F.collect_set("member")).alias("members"))
    )


def _build_tiles(
    single_blocks: DataFrame,
    blocks_to_pair: DataFrame,
    start_expr: str,
    count_expr: str,
) -> DataFrame:
    """Build a tile per block in ``single_blocks`` and per block pair in ``blocks_to_pair``.

    Each block is paired with ``count_expr`` blocks of the same key, starting at ``start_expr``.
    """
    pair_exprs = [
        f"{func}(block, {start_expr} + turn) AS {func}"
        for func in ("least", "greatest")
    ]
    replicated_blocks = explode_range(blocks_to_pair, count_expr, "turn").selectExpr(
        "key", "members", *pair_exprs
    )
    pair_tiles = (
        repartition_for_fanout(
            replicated_blocks.where("least < greatest"), "key", "least", "greatest"
        )
        .groupBy("key", "least", "greatest")
        .agg(F.collect_list("members").alias("halves"))
        .where("size(halves) = 2")
        .selectExpr("sort_array(flatten(halves))")
    )
    return single_blocks.where("size(members) > 1").select("members").union(pair_tiles)


def _split_by_largest_component(blocks: DataFrame, links: DataFrame) -> DataFrame:
    """Move members outside each key's largest component into ``n_outer`` new leading blocks."""
    roots = connected_components(links).toDF("member", "root")
    members = blocks.selectExpr(
        "key", "n_blocks", "block", "explode(members) AS member"
    )
    members = materialize(size_aware_join(members, roots, "member", "left"))
    agg_exprs = {
        "n_members": "sum(count)",
        "main": "max(struct(nvl2(root, count, 0) AS n, root))",
    }
    key_stats = (
        members.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(*aliased_columns(agg_exprs))
    )
    block_expr = "IF(root = main.root, n_outer + block, pmod(xxhash64(member), n_outer)) AS block"
    return (
        size_aware_join(members, key_stats, "key", frequency="n_members")
        .withColumn("n_outer", F.expr("ceil(n_blocks * (1 - main.n / n_members))"))
        .where("n_outer > 0")
        .groupBy("key", "n_blocks", "n_outer", F.expr(block_expr))
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
    )
