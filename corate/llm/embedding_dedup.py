"""Deduplicate embeddings by cosine similarity, using tiled comparisons along the principal axes.

After the first k axes, the rest of a dot product is at most the product of the two residual norms.
Principal axes shrink those norms as fast as possible, so most pairs are pruned after only some of
their coordinates. Each tile holds vectors that are close on the leading axes, and tiles whose
bounding boxes are too far apart are never joined. Pruning is conservative, so no match is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.scalars import is_finite, aliased_columns
from corate.llm.batches import Columns, split_batches, map_batches, map_partitions
from corate.llm.linking import SpanningForest
from corate.operators.graph import connected_components
from corate.plans.ordering import with_row_index
from corate.plans.scratch import materialize, materialize_with_metrics, scratch_scope
from corate.plans.skew import size_aware_join, repartition_for_fanout, tiled_self_join

# Limited because the second-moment matrix is collected to the driver and every task gets the axes.
MAX_DIMENSIONS = 4096
# Maximum number of values in a tile, regardless of vector dimension.
MAX_TILE_ELEMENTS = 1 << 21
# Within a task, tiles are compared in square blocks of this size, which fit in the CPU cache.
SUBTILE_ROWS = 256
BOUNDING_BOX_AXES = 8
# Bounds are computed in single precision, so they are relaxed by more than their rounding error.
BOUND_TOLERANCE = 1e-3


class PrincipalAxes(NamedTuple):
    """Principal axes as columns, by descending eigenvalue, and the axis counts to prune at."""

    rotation: np.ndarray
    stops: list[int]


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, tile_rows: int = 8192
) -> DataFrame:
    """Cluster (vec_id, embedding) rows and return (vec_id, n_links, component_id, kept).

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that vector is marked
    ``kept``. Identical vectors are compared once, and their links are counted but not enumerated.

    A vector that is null, empty or zero, or has a null or non-finite component, has no links.
    Vectors of different dimensions are never linked. Rows are deduplicated by id, keeping the
    maximum vector, and rows with a null id are dropped. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be a positive cosine: {threshold}")
    is_valid = (
        f"forall(embedding, x -> {is_finite('x')}) AND exists(embedding, x -> x != 0)"
    )
    with scratch_scope(embeddings.sparkSession) as persist_result:
        vectors_df = materialize(
            embeddings.where("vec_id IS NOT NULL")
            .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
            .agg(F.expr(f"max(IF({is_valid}, embedding, NULL)) AS vector"))
        )
        distinct_df, metrics = materialize_with_metrics(
            vectors_df.where("vector IS NOT NULL")
            .groupBy("vector")
            .agg(*aliased_columns({"member": "min(vec_id)", "n_rows": "count(*)"})),
            width="coalesce(max(size(vector)), 1)",
        )
        matches_df = materialize(
            _compare_all(distinct_df, metrics["width"], threshold, tile_rows)
        )
        link_counts_df = (
            matches_df.where("id_2 IS NULL").groupBy("id_1").agg(F.sum("n_links"))
        )
        components_df = connected_components(matches_df.where("id_2 IS NOT NULL"))

        duplicates_df = distinct_df.where("n_rows > 1")
        vectors_df = size_aware_join(
            vectors_df, duplicates_df, "vector", "left", "size(vector)", "n_rows"
        ).selectExpr(
            "vec_id",
            "coalesce(member, vec_id) AS member",
            "coalesce(n_rows, 1) - 1 AS n_copies",
        )
        linked_df = (
            link_counts_df.toDF("member", "n_near")
            .join(components_df.toDF("member", "root"), "member")
            .join(distinct_df.drop("vector"), "member")
        )
        clusters_df = size_aware_join(
            vectors_df, linked_df, "member", "left", frequency="n_rows"
        ).selectExpr(
            "vec_id",
            "n_copies + coalesce(n_near, 0) AS n_links",
            "coalesce(root, member) AS component_id",
        )
        return persist_result(
            clusters_df.withColumn("kept", F.expr("vec_id = component_id"))
        )


def compute_principal_axes(
    vectors_df: DataFrame, width: int, threshold: float
) -> PrincipalAxes:
    """Compute principal axes from the unit vectors' second moments, uncentred to keep angles."""
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors have {width} components, over the limit of {MAX_DIMENSIONS}"
        )
    sums = (
        map_partitions(
            vectors_df,
            partial(_compute_second_moments, width),
            "i int, j int, value double",
        )
        .groupBy("i", "j")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    moments = np.zeros((width, width))
    moments[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["value"].to_numpy()
    eigenvalues, axes = np.linalg.eigh(moments)
    # Unrelated vectors are pruned once the cumulative energy ratio is a few times 1 - threshold.
    cum_energy = np.cumsum(eigenvalues[::-1])
    stops = (
        np.searchsorted(
            cum_energy, cum_energy[-1] * (1 - threshold) * np.array([4, 6, 8])
        )
        + 1
    )
    return PrincipalAxes(
        axes[:, ::-1], sorted({*stops.clip(max=width).tolist(), width})
    )


def _compare_all(
    vectors_df: DataFrame, width: int, threshold: float, tile_rows: int
) -> DataFrame:
    """Return spanning forest edges (id_1, id_2), plus link counts for id_1 with a null ``id_2``."""
    axes = compute_principal_axes(vectors_df, width, threshold)
    schema = f"{vectors_df.schema.toDDL()}, corner array<double>, cell bigint"
    z_order_df = materialize(
        map_batches(vectors_df, partial(_add_z_order, axes), schema)
    )
    tile_id = F.expr(f"place div {max(1, min(tile_rows, MAX_TILE_ELEMENTS // width))}")
    tiled_df = with_row_index(z_order_df, [], ["cell", "member"], "place").withColumn(
        "tile", tile_id
    )

    tile_pairs_df = _find_candidate_tile_pairs(
        tiled_df, min(BOUNDING_BOX_AXES, width), threshold
    ).selectExpr("*", "explode(array_distinct(array(tile_1, tile_2))) AS tile")
    pair_vectors_df = size_aware_join(
        tiled_df.select("tile", *vectors_df.columns), tile_pairs_df, "tile"
    )
    return (
        repartition_for_fanout(pair_vectors_df, "tile_1", "tile_2")
        .groupBy("tile_1", "tile_2")
        .applyInArrow(
            lambda table: _compare_tiles(table, axes, threshold),
            "id_1 bigint, id_2 bigint, n_links bigint",
        )
    )


def _find_candidate_tile_pairs(
    tiled_df: DataFrame, n_axes: int, threshold: float
) -> DataFrame:
    """Return (tile_1, tile_2), pairing each tile with itself and later tiles that could match."""
    max_distance = math.sqrt(2 - 2 * threshold) + BOUND_TOLERANCE
    extents = {
        f"{agg}{i}": f"{agg}(corner[{i}])"
        for agg in ("min", "max")
        for i in range(n_axes)
    }
    bounding_boxes_df, metrics = materialize_with_metrics(
        tiled_df.groupBy(F.col("tile").alias("id")).agg(*aliased_columns(extents)),
        n_tiles="count(*)",
    )
    bucket_expr = f"explode(sequence(floor(min0 / {max_distance}), floor(max0 / {max_distance}) + 1)) AS slab"
    squared_gaps = [
        f"pow(greatest(0, min{i}_1 - max{i}_2, min{i}_2 - max{i}_1), 2)"
        for i in range(n_axes)
    ]
    return (
        tiled_self_join(
            bounding_boxes_df.selectExpr("*", bucket_expr), ["slab"], metrics["n_tiles"]
        )
        .where(f"{' + '.join(squared_gaps)} <= {max_distance**2}")
        .selectExpr("id_1 AS tile_1", "id_2 AS tile_2")
        .distinct()
        .union(bounding_boxes_df.select("id", "id"))
    )


class _Tile(NamedTuple):
    """A tile's vectors, their unit projections on the axes, and residual norms at each stop."""

    members: np.ndarray
    n_rows: np.ndarray
    lengths: np.ndarray
    vectors: np.ndarray
    rotated: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, axes: PrincipalAxes) -> "_Tile":
        """Build a tile from an Arrow table of its rows."""
        list_array = table["vector"].combine_chunks()
        vectors = _to_scaled_matrix(list_array, len(axes.rotation))
        rotated = (_l2_normalize(vectors) @ axes.rotation).astype(np.float32)
        residual_norms = np.stack(
            [np.linalg.norm(rotated[:, stop:], axis=1) for stop in axes.stops], 1
        )
        columns = (table["member"], table["n_rows"], list_array.value_lengths())
        return cls(
            *(column.to_numpy() for column in columns), vectors, rotated, residual_norms
        )

    def part(self, indices: slice | np.ndarray) -> "_Tile":
        """Return a tile containing only the selected rows."""
        return _Tile(*(values[indices] for values in self))


def _compare_tiles(table: pa.Table, axes: PrincipalAxes, threshold: float) -> pa.Table:
    is_left = table["tile"].to_numpy() == table["tile_1"].to_numpy()
    left = _Tile.of(table.filter(is_left), axes)
    right = left if is_left.all() else _Tile.of(table.filter(~is_left), axes)
    member_ids = np.sort(table["member"].to_numpy())
    forest = SpanningForest()
    n_links = np.zeros(len(member_ids), np.int64)
    for i, j in product(
        *(range(0, len(tile.members), SUBTILE_ROWS) for tile in (left, right))
    ):
        if right is left and j < i:
            continue
        a = left.part(slice(i, i + SUBTILE_ROWS))
        b = right.part(slice(j, j + SUBTILE_ROWS))
        a, b = _prune_by_bound(a, b, axes, threshold)
        if not len(a.members):
            continue
        norms = np.outer(
            np.linalg.norm(a.vectors, axis=1), np.linalg.norm(b.vectors, axis=1)
        )
        is_linked = (a.vectors @ b.vectors.T / norms >= threshold) & (
            a.lengths[:, None] == b.lengths
        )
        if right is left and j == i:
            is_linked &= a.members[:, None] < b.members
        n_links[np.searchsorted(member_ids, a.members)] += is_linked @ b.n_rows
        n_links[np.searchsorted(member_ids, b.members)] += a.n_rows @ is_linked
        a_idx, b_idx = np.nonzero(is_linked)
        forest.add(a.members[a_idx], b.members[b_idx])
    link_counts = pa.table(
        {"id_1": member_ids[n_links > 0], "n_links": n_links[n_links > 0]}
    )
    return pa.concat_tables(
        [pa.table(forest.columns()), link_counts], promote_options="default"
    )


def _prune_by_bound(
    a: _Tile, b: _Tile, axes: PrincipalAxes, threshold: float
) -> tuple[_Tile, _Tile]:
    """Accumulate dot products a few axes at a time, pruning vectors that can no longer match."""
    partial_dots = np.float32(0)
    for stage, (start, stop) in enumerate(pairwise([0, *axes.stops])):
        partial_dots = (
            partial_dots + a.rotated[:, start:stop] @ b.rotated[:, start:stop].T
        )
        can_match = (
            partial_dots + np.outer(a.tails[:, stage], b.tails[:, stage])
            >= threshold - BOUND_TOLERANCE
        )
        a_idx = np.flatnonzero(can_match.any(axis=1))
        b_idx = np.flatnonzero(can_match.any(axis=0))
        a = a.part(a_idx)
        b = b.part(b_idx)
        partial_dots = partial_dots[np.ix_(a_idx, b_idx)]
        if not len(a_idx):
            break
    return a, b


def _compute_second_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    moments = np.zeros((width, width))
    for batch in split_batches(batches):
        unit_vectors = _l2_normalize(_to_scaled_matrix(batch["vector"], width))
        moments += unit_vectors.T @ unit_vectors
    i, j = np.nonzero(np.tril(moments))
    yield {"i": i, "j": j, "value": moments[i, j]}


def _add_z_order(axes: PrincipalAxes, batch: pa.RecordBatch) -> Columns:
    """Add the leading principal coordinates and their locality-preserving Z-order value."""
    coords = (
        _l2_normalize(_to_scaled_matrix(batch["vector"], len(axes.rotation)))
        @ axes.rotation[:, :BOUNDING_BOX_AXES]
    )
    n_bits = 63 // BOUNDING_BOX_AXES
    quantized = ((coords + 1) / 2 * 2**n_bits).astype(np.int64).clip(0, 2**n_bits - 1)
    z_values = np.zeros(len(coords), np.int64)
    for bit, axis_values in product(reversed(range(n_bits)), quantized.T):
        z_values = z_values << 1 | axis_values >> bit & 1
    return dict(
        zip(batch.schema.names, batch.columns), corner=list(coords), cell=z_values
    )


def _to_scaled_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Return the vectors as zero-padded matrix rows, scaled by powers of two to avoid overflow."""
    matrix = np.zeros((len(list_array), width))
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
