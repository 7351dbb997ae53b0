"""Ordered aggregates over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from corate.plans.scratch import materialize


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Mapping[str, str] | None = None,
    minima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over the rows preceding each row in its group.

    ``sums`` and ``minima`` map new column names to SQL expressions; over no rows they are 0 and
    null respectively. ``keys`` must be non-null, and may be empty to order the whole table.

    A plain window would sort a whole group in one task. Instead, the table is range-partitioned by
    (keys, order_by), a window runs within each partition, and a group that spans partitions is
    offset by its aggregates from earlier ones. Only a partition's first group can have started
    earlier, so the broadcast offsets table has fewer rows than there are partitions.
    """
    sums, minima = sums or {}, minima or {}
    aggregates = {name: F.expr(f"sum({expr})") for name, expr in sums.items()}
    aggregates |= {name: F.expr(f"min({expr})") for name, expr in minima.items()}
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]

    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select(
            *partition_keys,
            F.count("_range").over(preceding_partitions).alias("_earlier"),
            *[
                F.sum(name).over(preceding_partitions).alias(f"_{name}")
                for name in sums
            ],
            *[
                F.min(name).over(preceding_partitions).alias(f"_{name}")
                for name in minima
            ],
        )
        .where("_earlier > 0")
    )

    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.withColumns(
            {
                name: aggregate.over(preceding_rows)
                for name, aggregate in aggregates.items()
            }
        )
        .join(F.broadcast(offsets), partition_keys, "left")
        .selectExpr(
            *df.columns,
            *[f"coalesce({name}, 0) + coalesce(_{name}, 0) AS {name}" for name in sums],
            *[f"least({name}, _{name}) AS {name}" for name in minima],
        )
    )


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    index_column: str,
) -> DataFrame:
    """Add a zero-based row index per group, without having to sort a whole group in one task."""
    return with_preceding_aggregates(df, keys, order_by, sums={index_column: "1"})


def top_k(df: DataFrame, keys: Sequence[str], order_by: str, k: int) -> DataFrame:
    """Keep the first ``k`` rows of each group by the SQL ``order_by``, with a 1-based ``rank_no``.

    Spark applies a rank limit of up to 1,000 on the map side too, so a large group sends at most
    ``k`` rows per task to the shuffle.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank_expr} AS rank_no").where(f"rank_no <= {k}")


def collect_top_rows(
    df: DataFrame, order_by: Sequence[str | Column], n: int
) -> list[Row]:
    """Collect only the first ``n`` rows by ``order_by`` to the driver.

    ``take`` would fetch ``n`` rows from every partition. Here a single task merges them instead.
    """
    return df.orderBy(*order_by).limit(n).coalesce(1).collect()
