"""Sharding by jump consistent hash (Lamping and Veach, 2014), using only built-in expressions.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Adding shard ``n`` moves 1 / (n + 1) of the keys, all of them into the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm.columns import unpack_row, pack_row
from corate.plans.ordering import with_row_index

# Multiplier of the 64-bit linear congruential generator specified by the algorithm.
LCG_MULTIPLIER = 2862933555777941757
# A key averages about ln(shards) jumps, under 22. The chance of reaching this cap is below 1e-50.
MAX_JUMPS = 128

_LOW_32_MASK = 0xFFFFFFFF


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit key."""
    if not 1 <= n_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer: {n_shards}"
        )

    def make_state(seed: Column, shard: Column, next_shard: Column) -> Column:
        return F.struct(
            seed.alias("seed"), shard.alias("shard"), next_shard.alias("ahead")
        )

    def jump(state: Column, _: Column) -> Column:
        seed = _next_seed(state["seed"])
        next_shard = F.floor(
            (state["ahead"] + 1) * (2.0**31 / (F.shiftrightunsigned(seed, 33) + 1))
        )
        return F.when(
            state["ahead"] < n_shards, make_state(seed, state["ahead"], next_shard)
        ).otherwise(state)

    zero = F.lit(0).cast("bigint")
    iterations = F.sequence(F.lit(1), F.lit(min(n_shards, MAX_JUMPS)))
    return F.aggregate(iterations, make_state(key.cast("bigint"), zero, zero), jump)[
        "shard"
    ].cast("int")


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a stable key of any type, including null."""
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index per shard in key order.

    Slots are computed over key ranges, so no task sorts a whole shard. Null keys share a shard and
    sort first. Rows with equal keys get consecutive slots, with ties broken by a hash of their
    content. Other columns are used only for that hash and pass through, unless they share a name
    with an output column. Empty input returns no rows.
    """
    shard = shard_for_key(key, n_shards).alias("shard")
    keyed = df.select(pack_row(), F.col(key).alias("key"), shard)
    tie_break = F.xxhash64(F.col("row").cast("string"))
    return unpack_row(
        with_row_index(keyed, ["shard"], ["key", tie_break], "slot"), "shard", "slot"
    )


def find_reassigned_rows(
    df: DataFrame, n_before: int, n_after: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``old_shard`` and ``shard``."""
    shards = [
        shard_for_key(key, n_before).alias("old_shard"),
        shard_for_key(key, n_after).alias("shard"),
    ]
    reassigned = df.select(pack_row(), *shards).where("old_shard != shard")
    return unpack_row(reassigned, "old_shard", "shard")


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write Parquet files partitioned by ``shard`` and sorted by key. ``path`` must not exist."""
    sharded = df.withColumn("shard", shard_for_key(key, n_shards))
    ordered = sharded.repartitionByRange("shard", key).sortWithinPartitions(
        "shard", key
    )
    ordered.write.partitionBy("shard").parquet(path)


def _next_seed(seed: Column) -> Column:
    """Compute ``seed * LCG_MULTIPLIER + 1`` mod 2 ** 64 in 32-bit halves to avoid ANSI overflow."""
    high_factor = (LCG_MULTIPLIER + 2**31) >> 32
    low_factor = LCG_MULTIPLIER - (high_factor << 32)
    high = F.shiftright(seed, 32)
    low = seed.bitwiseAND(_LOW_32_MASK)
    product = low * low_factor + 1
    carry = F.shiftright(product, 32)
    upper = (high * low_factor).bitwiseAND(_LOW_32_MASK) + low * high_factor + carry
    return F.shiftleft(upper, 32).bitwiseOR(product.bitwiseAND(_LOW_32_MASK))
