"""Partition numeric rows into blocks that each fit in one task."""

import heapq
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from corate.functions import bundles
from corate.plans import settings

# A block smaller than this fraction of the target size is not worth the overhead of a task.
MIN_BLOCK_FRACTION = 1 / 16


def block_count(spark: SparkSession, n_rows: float) -> int:
    """Return a block count that bounds block size and, given enough rows, keeps the cluster busy."""
    n_full_blocks = n_rows / settings.block_ratings(spark)
    parallelism = min(
        int(n_full_blocks / MIN_BLOCK_FRACTION) + 1, settings.shuffle_partitions(spark)
    )
    return max(math.ceil(n_full_blocks), parallelism)


def colocate_linked_labels(
    links: Iterable[Row], max_group_size: float, n_blocks: int
) -> dict[int, int]:
    """Merge linked labels into groups of up to ``max_group_size`` and map merged labels to blocks.

    ``links`` have label_1, label_2, size_1 and size_2, and earlier links take precedence. Groups
    are assigned, largest first, to the least-loaded block.
    """
    roots, members, sizes = {}, {}, {}
    for link in links:
        for label, size in ((link.label_1, link.size_1), (link.label_2, link.size_2)):
            if label not in roots:
                roots[label], members[label], sizes[label] = label, [label], size
        small_root, large_root = sorted(
            (roots[link.label_1], roots[link.label_2]), key=sizes.get
        )
        if (
            small_root != large_root
            and sizes[small_root] + sizes[large_root] <= max_group_size
        ):
            roots.update(dict.fromkeys(members[small_root], large_root))
            members[large_root] += members.pop(small_root)
            sizes[large_root] += sizes.pop(small_root)

    block_by_label = {}
    loads = [(0.0, block) for block in range(n_blocks)]
    for root in sorted(members, key=sizes.get, reverse=True):
        if len(members[root]) > 1:
            load, block = loads[0]
            heapq.heapreplace(loads, (load + sizes[root], block))
            block_by_label.update(dict.fromkeys(members[root], block))
    return block_by_label


def pack_by_block(df: DataFrame, block_expr: str) -> DataFrame:
    """Pack non-null numeric rows into bundles by the SQL ``block_expr``, ready for a shuffle."""
    with_block = df.selectExpr(f"int({block_expr}) AS block", "*")
    return with_block.mapInArrow(bundles.deal, bundles.bundle_schema(df.columns))
