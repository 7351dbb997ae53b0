"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampType

from corate.functions.scalars import aliased_columns
from corate.plans import settings
from corate.plans.ordering import collect_top_rows
from corate.plans.scratch import materialize_with_metrics

# Any key beyond this limit accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Caps the broadcast table of tiled groups. Any group beyond it has a negligible share of the work.
MAX_TILED_GROUPS = 50_000
# 64-bit words and expected keys per block (one row of the ``apply_bloom_filter`` bitmap).
BLOOM_BLOCK_WORDS = 8
BLOOM_KEYS_PER_BLOCK = 32
# Approximate number of narrow rows a task can sort or aggregate without spilling.
ROWS_PER_TASK = 1_500_000

Transform = Callable[[DataFrame], DataFrame]

_loop_counter = itertools.count()


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a join key, as a mapping from key hash to number of salts."""

    spreads: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> "HotKeys":
        """Detect hot keys by counting values across ``columns``."""
        hashes = ", ".join(f"xxhash64({column})" for column in columns)
        counts_df = (
            df.selectExpr(f"explode(array({hashes})) AS hash").groupBy("hash").count()
        )
        return cls._heaviest(counts_df)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, key: str, count_col: str) -> "HotKeys":
        """Detect hot keys from precomputed row counts per ``key``."""
        return cls._heaviest(
            counts_df.selectExpr(f"xxhash64({key}) AS hash", f"{count_col} AS count")
        )

    @classmethod
    def from_hashes(
        cls, spark: SparkSession, counts: Iterable[tuple[int, int]]
    ) -> "HotKeys":
        """Build from (``xxhash64`` of the key, row count) pairs."""
        threshold = settings.hot_key_rows(spark)
        n_partitions = settings.shuffle_partitions(spark)
        hot_counts = sorted(
            ((n, key) for key, n in counts if n > threshold), reverse=True
        )
        return cls(
            {
                key: min(math.ceil(n / threshold), 4 * n_partitions)
                for n, key in hot_counts
            }
        )

    @classmethod
    def _heaviest(cls, counts_df: DataFrame) -> "HotKeys":
        spark = counts_df.sparkSession
        hot_df = counts_df.where(f"count > {settings.hot_key_rows(spark)}")
        return cls.from_hashes(
            spark, collect_top_rows(hot_df, [F.desc("count")], MAX_HOT_KEYS)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted equi-join where ``df`` may be skewed on the first column of ``on``.

        Hot-key rows are salted by a content hash, so salts are deterministic across task retries.
        Matching rows of ``lookup_df`` are replicated for every salt. ``how`` must be ``inner`` or
        one of the left join types.
        """
        keys = [on] if isinstance(on, str) else list(on)
        if not self.spreads:
            return df.join(lookup_df, keys, how)
        salted_df = self._salted(df, keys[0])
        replicated_df = self._repeated(lookup_df, keys[0])
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")

    @contextmanager
    def repeated_join(
        self,
        df: DataFrame,
        key: str,
        n_keys: int,
        repartition_fn: Transform = lambda df: df,
    ) -> Iterator[Transform]:
        """Yield a reusable function that joins ``df`` to a narrow table with one row per key.

        Intended for iterative algorithms: ``df`` is partitioned once and cached until the context
        exits, so each join only transfers the lookup table. That table is broadcast if ``n_keys``
        is small enough; otherwise ``df`` is salted, partitioned and sorted by the key.
        ``repartition_fn`` repartitions the result by columns of ``df``. With a broadcast join, it
        is applied only once, before caching.
        """
        can_broadcast = n_keys <= settings.broadcast_rows(df.sparkSession)
        keys = [key, "_salt"]
        if can_broadcast:
            partitioned_df = repartition_fn(df)
        else:
            partitioned_df = repartition_for_fanout(
                self._salted(df, key), *keys
            ).sortWithinPartitions(*keys)
        # Identical plans share a cache. A unique ID stops one loop from unpersisting another's.
        cached_df = partitioned_df.withColumn(
            "_loop", F.lit(next(_loop_counter))
        ).persist()

        def join_lookup(lookup_df: DataFrame) -> DataFrame:
            if can_broadcast:
                return cached_df.join(F.broadcast(lookup_df), key).drop("_loop")
            joined_df = cached_df.hint("merge").join(
                self._repeated(lookup_df, key), keys
            )
            return repartition_fn(joined_df.drop("_loop", "_salt"))

        try:
            yield join_lookup
        finally:
            cached_df.unpersist()

    def clustered(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by key and salt, spreading each hot key over several partitions.

        Use before an aggregation whose buffer is much larger than a row. Otherwise, map-side
        aggregation would shuffle one buffer for nearly every row. Duplicate rows get the same
        ``_salt`` value, so deduplication needs no further shuffle.
        """
        return repartition_for_fanout(self._salted(df, key), key, "_salt")

    def contains(self, key: str) -> str:
        """Return a SQL predicate that checks whether the value of ``key`` is a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.spreads)
        return f"xxhash64({key}) IN ({hashes})" if hashes else "false"

    def _salted(self, df: DataFrame, key: str) -> DataFrame:
        salt = f"int(pmod({_content_hash(df)}, {self._n_salts(key)}))"
        return df.selectExpr("*", f"{salt} AS _salt")

    def _repeated(self, df: DataFrame, key: str) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(sequence(0, {self._n_salts(key)} - 1)) AS _salt"
        )

    def _n_salts(self, key: str) -> str:
        if not self.spreads:
            return "1"
        entries = ", ".join(
            f"{key_hash}L, {n_salts}" for key_hash, n_salts in self.spreads.items()
        )
        return f"IF({self.contains(key)}, map({entries})[xxhash64({key})], 1)"


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add named per-group SQL aggregates to each row without moving a whole group to one task."""
    totals_df = df.groupBy(*keys).agg(*aliased_columns(aggregates))
    return HotKeys.of(df, keys[0]).join(df, totals_df, keys)


def size_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    width: str = "1",
    frequency: str | None = None,
) -> DataFrame:
    """Materialize and measure ``lookup_df``, then join it to ``df``, broadcasting it if small.

    ``width`` is a SQL expression for the size of a lookup row, in narrow-row equivalents.
    ``frequency`` names the lookup column holding each key's row count in ``df``. If it is given,
    a shuffle join salts the hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_df, metrics = materialize_with_metrics(
        lookup_df, size=f"coalesce(sum({width}), 0)"
    )
    if metrics["size"] <= settings.broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(lookup_df), keys, how)
    hot_keys = (
        HotKeys.from_counts(lookup_df, keys[0], frequency) if frequency else HotKeys()
    )
    return hot_keys.join(df, lookup_df, keys, how)


def build_key_filter(keys_df: DataFrame, *keys: str) -> Callable[..., DataFrame]:
    """Return a function that semi-joins or anti-joins a DataFrame to the ``keys`` in ``keys_df``.

    The distinct keys are materialized and counted once. A small key set is broadcast to filter
    during the scan. A large one uses a salted join, preceded by a Bloom filter where possible.
    The returned function's ``on`` argument names the key columns of the DataFrame being filtered.
    """
    distinct_df, metrics = materialize_with_metrics(
        keys_df.select(*keys).distinct(), n_keys="count(*)"
    )

    def filter_by_keys(
        df: DataFrame, on: Sequence[str] = keys, how: str = "semi"
    ) -> DataFrame:
        lookup_df = distinct_df.toDF(*on)
        if metrics["n_keys"] <= settings.broadcast_rows(df.sparkSession):
            return df.join(F.broadcast(lookup_df), list(on), how).select(*df.columns)
        # Equal values of different types have different hashes.
        if how == "semi" and df.select(*on).dtypes == lookup_df.dtypes:
            df = apply_bloom_filter(df, lookup_df, ", ".join(on), metrics["n_keys"])
        return HotKeys.of(df, on[0]).join(df, lookup_df, on, how).select(*df.columns)

    return filter_by_keys


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Bloom-filter ``df`` by ``keys_df``, which is counted first and should be cheap to read."""
    # Equal values of different types have different hashes.
    if df.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        return df
    return apply_bloom_filter(df, keys_df, ", ".join(keys), keys_df.count())


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int, how: str = "semi"
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``df``.

    Use before a join whose key set is too large to broadcast. A bitmap of the key hashes, sized
    for ``n_keys``, is broadcast instead. Its size is capped, so the false positive rate grows with
    the number of keys. With ``how="anti"``, return the rejected rows, whose keys are definitely
    absent from ``keys_df``. ``key`` may be a comma-separated list of columns.
    """
    n_blocks = max(
        1, min(n_keys // BLOOM_KEYS_PER_BLOCK, settings.broadcast_rows(df.sparkSession))
    )
    position = f"pmod(xxhash64({key}), {n_blocks * BLOOM_BLOCK_WORDS * 64})"

    def locate_bit(index: str) -> tuple[str, str, str]:
        word = f"int({index} DIV 64 % {BLOOM_BLOCK_WORDS})"
        return (
            f"{index} DIV {BLOOM_BLOCK_WORDS * 64}",
            word,
            f"shiftleft(1L, int({index} % 64))",
        )

    block, word, mask = locate_bit("_place")
    words = ", ".join(
        f"bit_or(IF({word} = {n}, {mask}, 0))" for n in range(BLOOM_BLOCK_WORDS)
    )
    # Shuffle the bit positions first; otherwise each task would emit its own nearly empty bitmap.
    positions_df = keys_df.selectExpr(f"{position} AS _place").repartition(
        F.expr(block)
    )
    bitmap_df = positions_df.groupBy(F.expr(f"{block} AS _slot")).agg(
        F.expr(f"array({words}) AS _words")
    )
    block, word, mask = locate_bit(position)
    is_set = F.expr(f"{block} = _slot AND (_words[{word}] & {mask}) != 0")
    return df.join(F.broadcast(bitmap_df), is_set, how)


def side(df: DataFrame, suffix: int, shared_cols: Sequence[str] = ()) -> DataFrame:
    """Suffix all columns except ``shared_cols`` to mark ``df`` as one side of a pairwise join."""
    return df.toDF(
        *[name if name in shared_cols else f"{name}_{suffix}" for name in df.columns]
    )


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_rows: int,
    size_bound: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` column to both sides so each matching row pair falls in exactly one tile.

    Each side of a large group is split into blocks of about ``tile_rows`` rows, and each row is
    replicated for every block of the other side. Both results are partitioned by key and tile.
    ``size_bound`` names a column with an upper bound on the row's group size, which avoids
    counting small groups.
    """

    def select_candidates(df: DataFrame, n_left: int, n_right: int) -> DataFrame:
        candidates_df = df.where(f"{size_bound} > {tile_rows}") if size_bound else df
        return candidates_df.selectExpr(
            *on, f"{n_left} AS _height", f"{n_right} AS _width"
        )

    grid_sizes_df = F.broadcast(
        select_candidates(left, 1, 0)
        .unionByName(select_candidates(right, 0, 1))
        .groupBy(*on)
        .agg(
            *aliased_columns(
                {
                    dim: f"greatest(1, ceil(sum({dim}) / {tile_rows}))"
                    for dim in ("_height", "_width")
                }
            )
        )
        .where("_height * _width > 1")
        .orderBy(F.expr("-_height * _width"), *on)
        .limit(MAX_TILED_GROUPS)
    )

    def replicate_to_tiles(
        df: DataFrame, n_blocks_col: str, tile_ids_template: str
    ) -> DataFrame:
        block = f"pmod({_content_hash(df)}, {n_blocks_col})"
        tile = f"explode(coalesce({tile_ids_template.format(block=block)}, array(0L))) AS tile"
        replicated_df = df.join(grid_sizes_df, list(on), "left").selectExpr(
            *df.columns, tile
        )
        return repartition_for_fanout(replicated_df, *on, "tile")

    return (
        replicate_to_tiles(
            left, "_height", "sequence({block} * _width, ({block} + 1) * _width - 1)"
        ),
        replicate_to_tiles(
            right, "_width", "sequence({block}, _height * _width - 1, _width)"
        ),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    size_bound: str | int | None = None,
) -> DataFrame:
    """Run a many-to-many join on ``on`` and ``tile``, suffixing other columns ``_1`` or ``_2``.

    ``size_bound`` is an upper bound on group size, given as a column name or a constant. Tiling
    is skipped if a constant bound fits in one tile.
    """
    tile_rows = settings.tile_rows(left.sparkSession)
    keys = [*on, "tile"]
    if isinstance(size_bound, int) and size_bound <= tile_rows:
        left, right = (
            repartition_for_fanout(df, *on).selectExpr("*", "0L AS tile")
            for df in (left, right)
        )
    else:
        left, right = assign_tiles(
            left,
            right,
            on,
            tile_rows,
            size_bound if isinstance(size_bound, str) else None,
        )
    return side(left, 1, keys).join(side(right, 2, keys), keys)


def tiled_self_join(
    df: DataFrame, on: Sequence[str], size_bound: str | int | None = None
) -> DataFrame:
    """Self-join on ``on``, returning each pair of rows once, with ``id_1 < id_2``.

    If there is a ``fresh`` column, only generate pairs where it is true for at least one row.
    """
    if "fresh" not in df.columns:
        return tiled_join(df, df, on, size_bound).where("id_1 < id_2")
    pairs_df = tiled_join(df.where("fresh"), df, on, size_bound)
    return pairs_df.where("id_1 < id_2 OR NOT fresh_2").selectExpr(
        *on,
        *[
            f"IF(id_1 < id_2, {name}_{suffix}, {name}_{other_suffix}) AS {name}_{suffix}"
            for name in df.columns
            if name not in on
            for suffix, other_suffix in ((1, 2), (2, 1))
        ],
    )


def repartition_for_fanout(
    df: DataFrame, *columns: str | Column, n_rows: float = 0
) -> DataFrame:
    """Repartition to full shuffle parallelism before a fan-out, regardless of the input size.

    ``n_rows`` is an estimated count of narrow rows, used to add partitions to avoid spilling.
    """
    n_partitions = max(
        settings.shuffle_partitions(df.sparkSession), int(n_rows // ROWS_PER_TASK)
    )
    return df.repartition(n_partitions, *columns)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``n_rows`` is within the broadcast threshold."""
    return F.broadcast(df) if n_rows <= settings.broadcast_rows(df.sparkSession) else df


def explode_range(df: DataFrame, stop: str, index_col: str) -> DataFrame:
    """Repeat each row for ``index_col`` in ``[0, stop)``, splitting long ranges across tasks."""
    chunk_size = settings.hot_key_rows(df.sparkSession)
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(0L, {stop} - 1, {chunk_size})) AS _start"
    )
    indices = f"sequence(_start, least(_start + {chunk_size}, {stop}) - 1)"
    chunks_df = repartition_for_fanout(chunks_df, F.expr(_content_hash(chunks_df)))
    return chunks_df.selectExpr("*", f"explode({indices}) AS {index_col}").drop(
        "_start"
    )


def _content_hash(df: DataFrame) -> str:
    """Return a retry-stable SQL row hash. Floats are excluded as their sums are order-dependent."""
    exact_types = (StringType, IntegralType, TimestampType)
    return f"xxhash64({', '.join(f.name for f in df.schema if isinstance(f.dataType, exact_types))})"
