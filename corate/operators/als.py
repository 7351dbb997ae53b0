"""Matrix factorisation by alternating least squares: fitting, saving and scoring."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions import factor_blocks as kernels
from corate.functions.ridge import ridge_solution
from corate.functions.scalars import dot, double
from corate.operators.matrix import FALLBACK_BASIS, RatingMatrix, Ratings
from corate.operators.ratings import AXES, RATING_KEYS, distinct_pairs, other_axis
from corate.plans import settings
from corate.plans.blocks import pack_by_block, colocate_linked_labels
from corate.plans.concurrency import parallel_map
from corate.plans.ordering import collect_top_rows
from corate.plans.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from corate.plans.skew import HotKeys, apply_bloom_filter

FACTORS_SCHEMA = (
    "axis string, id string, n_ratings bigint, mean_stars double, factors array<double>"
)
HAS_FACTORS = "user_factors IS NOT NULL AND business_factors IS NOT NULL"

# More blocks increase parallelism but also vector replication. Use up to this many, depending on
# the number of ratings, and exceed it only to bound the block size.
DEFAULT_BLOCKS = 6
TARGET_RATINGS_PER_BLOCK = 100_000
# Each write truncates the lineage and frees the shuffle files of earlier iterations.
ITERATIONS_PER_WRITE = 3
# Number of community detection passes, and of pieces a block-sized community is split into.
LABEL_PROPAGATION_PASSES = 4
PIECES_PER_BLOCK = 16
# Only this many of the strongest inter-community links are used for block assignment.
MAX_LINKS = 200_000


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. ``reg_param`` is the L2 penalty on a vector, applied per rating."""

    rank: int = 4
    iterations: int = 15
    reg_param: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.reg_param <= 0:
            raise ValueError(f"rank, iterations and reg_param must be positive: {self}")


@dataclass(frozen=True)
class FactorModel:
    """Fitted factors keyed by the original ids, with mean ratings for cold-start fallback."""

    factors: DataFrame
    params: AlsParams
    global_mean: float | None

    @classmethod
    def of(cls, factors: DataFrame, params: AlsParams) -> "FactorModel":
        """Build a model from a factors table, deriving the global mean from the per-id means."""
        weighted_mean = "try_divide(sum(mean_stars * n_ratings), sum(n_ratings))"
        return cls(factors, params, factors.selectExpr(weighted_mean).first()[0])

    @cached_property
    def hot(self) -> HotKeys:
        """Hot join keys: the ids with the most ratings, which are also the most requested."""
        return HotKeys.from_counts(self.factors, "id", "n_ratings")

    @property
    def product(self) -> str:
        """SQL expression for the prediction: the dot product of the user and business factors."""
        return dot("user_factors", "business_factors", self.params.rank)

    def save(self, path: str) -> None:
        """Save the model to a new directory. Parameters are written last as a completion marker."""
        self.factors.write.parquet(f"{path}/factors", compression="zstd")
        param_columns = [
            F.lit(value).alias(name) for name, value in asdict(self.params).items()
        ]
        mean = F.expr(f"{double(self.global_mean)} AS global_mean")
        self.factors.sparkSession.range(0, 1, 1, 1).select(
            *param_columns, mean
        ).write.parquet(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by ``save``."""
        values = spark.read.parquet(f"{path}/params").first().asDict()
        global_mean = values.pop("global_mean")
        factors = spark.read.schema(FACTORS_SCHEMA).parquet(f"{path}/factors")
        return cls(factors, AlsParams(**values), global_mean)

    def lookup(self, axis: str) -> DataFrame:
        """Return one axis as a lookup table, e.g. (user_id, user_size, user_mean, user_factors)."""
        return self.factors.where(f"axis = '{axis}'").selectExpr(
            f"id AS {axis}_id",
            f"n_ratings AS {axis}_size",
            f"mean_stars AS {axis}_mean",
            f"factors AS {axis}_factors",
        )

    def narrowed_to(self, df: DataFrame) -> "FactorModel":
        """Bloom-filter the model by the ids in ``df``, giving the same scores with less shuffle."""
        # Equal values of different types have different hashes.
        if {dtype for _, dtype in df.select(*RATING_KEYS).dtypes} != {
            dict(self.factors.dtypes)["id"]
        }:
            return self
        hashes = df.selectExpr(
            "explode(array(xxhash64(user_id), xxhash64(business_id))) AS hash"
        )
        keys, metrics = materialize_with_metrics(hashes.distinct(), n="count(*)")
        hashed = self.factors.withColumn("hash", F.xxhash64("id"))
        return replace(
            self,
            factors=apply_bloom_filter(hashed, keys, "hash", metrics["n"]).drop("hash"),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add basis, prediction and both vectors; use the cold-start fallback if one is missing."""
        joined = df
        for axis in AXES:
            joined = self.hot.join(joined, self.lookup(axis), f"{axis}_id", "left")
        fallbacks = f"user_mean, business_mean, {double(self.global_mean)}"
        return joined.selectExpr(
            *df.columns,
            f"IF({HAS_FACTORS}, 'model', {FALLBACK_BASIS}) AS basis",
            f"coalesce({self.product}, {fallbacks}) AS prediction",
            "user_factors",
            "business_factors",
        )

    def fold_in_users(self, ratings: DataFrame) -> DataFrame:
        """Compute factors for new users from their ratings of businesses already in the model.

        Returns those ratings with ``user_factors`` and ``business_factors``.
        """
        new_ratings = self.hot.join(
            ratings.select(*RATING_KEYS, "stars"),
            self.lookup("user"),
            "user_id",
            "anti",
        )
        business_factors = self.lookup("business").select(
            "business_id", "business_factors"
        )
        examples = materialize(
            self.hot.join(new_ratings, business_factors, "business_id")
        )
        user_factors = solve_factors(examples, "user", self.params, key="user_id")
        return (
            HotKeys.of(examples, "user_id")
            .join(examples, user_factors, "user_id")
            .select(*RATING_KEYS, "stars", "user_factors", "business_factors")
        )


def fit_als(ratings: Ratings, params: AlsParams = AlsParams()) -> FactorModel:
    """Fit user and business factors whose dot products approximate the ratings."""
    return fit_models(ratings, [params])[0]


def fit_models(ratings: Ratings, choices: Sequence[AlsParams]) -> list[FactorModel]:
    """Fit one model for each parameter set, preparing the ratings once."""
    matrix = RatingMatrix.of(ratings)

    def fit(params: AlsParams) -> FactorModel:
        with scratch_scope(matrix.ratings.sparkSession) as materialize_result:
            (checkpoint,) = _run_iterations(layout, params)
            factors = matrix.ids.join(
                layout.vectors(checkpoint, params.rank), "code"
            ).selectExpr(
                "axis", "id", "size AS n_ratings", "mean AS mean_stars", "factors"
            )
            return FactorModel(
                materialize_result(factors, compression="zstd"), params, matrix.mean
            )

    with _managed_layout(matrix) as layout:
        return parallel_map(fit, choices)


def predict_als(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Return (user_id, business_id, prediction) for distinct requests with both ids known."""
    return (
        model.score(distinct_pairs(requests))
        .where(HAS_FACTORS)
        .select(*RATING_KEYS, "prediction")
    )


def solve_factors(
    examples: DataFrame, axis: str, params: AlsParams, key: str = ""
) -> DataFrame:
    """Solve the ``axis`` factors per ``key`` (default: its code), holding the other axis fixed."""
    solution = ridge_solution(
        f"{other_axis(axis)}_factors", "stars", params.rank, params.reg_param
    )
    return examples.groupBy(key or axis).agg(solution.alias(f"{axis}_factors"))


def iterate_als(matrix: RatingMatrix, params: AlsParams) -> Iterator[DataFrame]:
    """Yield the (code, factors) of both axes after each iteration.

    Business factors are initialised to small positive values that depend only on the id and seed.
    The result is therefore independent of data and cluster size, and disconnected ratings do not
    affect other vectors. Spark's own ``ALS`` has neither property, and holds all ratings of an id
    in one task.

    Ratings are shuffled into blocks up front. After that only vectors are shuffled, each once to
    every other block that needs it. The ratings of a hot id are partitioned by the opposite id,
    and those blocks send partial sums to the hot id's block. When the ratings exceed one block,
    users are co-located with the businesses they rate where possible to reduce shuffle volume.

    Each yielded DataFrame is valid until the next is requested, because only the last two
    checkpoints are retained.
    """
    with _managed_layout(matrix) as layout:
        for checkpoint in _run_iterations(layout, params, yields_all=True):
            yield layout.vectors(checkpoint, params.rank)


def compute_iteration_errors(
    matrix: RatingMatrix, held_out: DataFrame, params: AlsParams
) -> DataFrame:
    """Return (round_no, held_out, n, squares, lengths) per block for each iteration of one fit.

    ``held_out`` has (user, business, stars), encoded with known codes. ``squares`` sums the squared
    errors of ``n`` ratings, and ``lengths`` the squared norms of each rating's two vectors. Both
    are derived from the sums used to solve the business factors, so no extra vectors are shuffled.
    """
    with _managed_layout(matrix, held_out) as layout:
        (checkpoint,) = _run_iterations(layout, params, measures=True)
    errors = checkpoint.where("kind = 'errors'").mapInArrow(
        kernels.unpack_errors, kernels.ERRORS_SCHEMA
    )
    return errors.selectExpr(
        "round_no", "split > 0 AS held_out", "n", "squares", "lengths"
    )


@dataclass(frozen=True)
class _Blocks:
    """The rating blocks of one axis. ``held`` is ``layout`` as an RDD with one block per partition.

    Each step is a pair RDD of messages keyed by the block that holds them. Unlike DataFrames, RDDs
    preserve partitioning through Python code, so block-local messages need no shuffle.
    """

    side: kernels.Side
    layout: DataFrame
    held: RDD

    @classmethod
    def of(cls, ratings: DataFrame, side: kernels.Side) -> "_Blocks":
        """Shuffle packed ratings into the blocks of ``side``."""
        # A hot id's block must exist even if it contains no ratings.
        hot_block_ids = F.lit((side.hot % side.n_blocks).tolist()).cast("array<int>")
        placeholders = ratings.sparkSession.range(0, 1, 1, 1).select(
            F.explode(hot_block_ids).alias("block")
        )
        layout = (
            ratings.unionByName(placeholders, allowMissingColumns=True)
            .repartitionById(side.n_blocks, "block")
            .groupBy("block")
            .applyInArrow(
                lambda key, table: kernels.build_block_layout(
                    side, key[0].as_py(), table
                ),
                kernels.MESSAGES_SCHEMA,
            )
        )
        messages = _delivered(layout.rdd, side.n_blocks)
        blocks_rdd = messages.mapPartitionsWithIndex(
            kernels.hold, preservesPartitioning=True
        )
        return cls(side, layout, blocks_rdd)

    def receive(self, parcels: RDD, kernel: Callable, *args, **kwargs) -> RDD:
        """Apply ``kernel`` to each block and its incoming messages in ``parcels``."""
        process_block = partial(
            kernels.in_block, partial(kernel, self.side, *args, **kwargs)
        )
        return self.held.union(parcels).mapPartitionsWithIndex(
            process_block, preservesPartitioning=True
        )


def _delivered(parcels: RDD, n_blocks: int) -> RDD:
    return parcels.map(lambda message: (message[0], tuple(message))).partitionBy(
        n_blocks
    )


def _shuffle_messages(messages: RDD, cleanup: ExitStack) -> RDD:
    """Shuffle messages addressed to other blocks. Block-local messages are read from the cache."""
    cleanup.callback(messages.cache().unpersist)
    outgoing = messages.filter(lambda pair: pair[0] != pair[1][0]).values()
    incoming = _delivered(outgoing, messages.getNumPartitions())
    cleanup.callback(incoming.cleanShuffleDependencies)
    return messages.union(incoming)


@dataclass(frozen=True)
class _Layout:
    """The blocks of both axes. ``business_ids`` maps each id to its ``business`` code in them.

    Each code in the blocks is the matrix code times ``stride``, plus a remainder.
    """

    users: _Blocks
    businesses: _Blocks
    business_ids: DataFrame
    stride: int

    def vectors(self, kept: DataFrame, rank: int) -> DataFrame:
        """Extract (code, factors) from the ``kept`` messages, converting back to matrix codes."""
        return _unpack_factors(kept, rank).selectExpr(
            f"code DIV {self.stride} AS code", "factors"
        )


def _unpack_factors(
    kept: DataFrame, rank: int, kinds: Sequence[str] = AXES
) -> DataFrame:
    vectors = kept.where(F.col("kind").isin(*kinds))
    return vectors.mapInArrow(
        partial(kernels.unpack, rank), "code bigint, factors array<double>"
    )


@contextmanager
def _managed_layout(matrix: RatingMatrix, *held_out: DataFrame) -> Iterator[_Layout]:
    n_rows = matrix.n_ratings + sum(df.count() for df in held_out)
    min_blocks = math.ceil(n_rows / settings.block_ratings(matrix.ratings.sparkSession))
    n_blocks = max(
        min(n_rows // TARGET_RATINGS_PER_BLOCK + 1, DEFAULT_BLOCKS), min_blocks
    )
    splits = [
        df.selectExpr(*AXES, "double(stars) AS stars", f"{split_index} AS split")
        for split_index, df in enumerate([matrix.entries, *held_out])
    ]
    ratings = reduce(DataFrame.union, splits)
    hot_codes = {axis: np.array(matrix.hot_codes(axis), np.int64) for axis in AXES}
    sides = [
        kernels.Side(a, n_blocks, hot_codes[a], hot_codes[other_axis(a)], len(splits))
        for a in AXES
    ]
    with ExitStack() as cleanup:
        blocks = _cache_blocks(
            [(_partition_ratings(ratings, side), side) for side in sides], cleanup
        )
        layout = _Layout(*blocks, matrix.lookup("business"), 1)
        if min_blocks > 1:
            with cleanup.pop_all():
                layout = _repartition_by_community(layout, n_rows, cleanup)
        yield layout
    drop_materialized(layout.business_ids)


def _partition_ratings(ratings: DataFrame, side: kernels.Side) -> DataFrame:
    """Select the (user, business, stars, split) rows stored on ``side`` and pack them by block."""
    entries = ratings.selectExpr(
        f"{side.axis} AS own", f"{other_axis(side.axis)} AS other", "stars", "split"
    ).where("own IS NOT NULL AND other IS NOT NULL AND stars IS NOT NULL")
    belongs_to_side = ~F.col("own").isin(side.hot.tolist()) | F.col("other").isin(
        side.other_hot.tolist()
    )
    return pack_by_block(entries.where(belongs_to_side), f"own % {side.n_blocks}")


def _cache_blocks(
    inputs: Sequence[tuple[DataFrame, kernels.Side]], cleanup: ExitStack
) -> list[_Blocks]:
    def build_and_cache(pair: tuple[DataFrame, kernels.Side]) -> _Blocks:
        blocks = _Blocks.of(*pair)
        cleanup.callback(blocks.held.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
        blocks.held.count()
        return blocks

    return parallel_map(build_and_cache, inputs)


def _repartition_by_community(
    layout: _Layout, n_rows: int, cleanup: ExitStack
) -> _Layout:
    """Reassign codes to co-locate each community in one block, or in several if it is large."""
    users = layout.users
    businesses = layout.businesses
    spark = layout.business_ids.sparkSession
    n_blocks = users.side.n_blocks
    with scratch_scope(spark) as materialize_result, ExitStack() as step_cleanup:
        messages = _detect_communities(layout, step_cleanup)
        labels = spark.createDataFrame(messages.values(), kernels.MESSAGES_SCHEMA)
        plan = _build_partition_plan(labels, n_rows, n_blocks)

        def reassign_ratings(
            own: _Blocks, other: _Blocks
        ) -> tuple[DataFrame, kernels.Side]:
            new_codes = _shuffle_messages(
                other.receive(messages, kernels.announce, plan), step_cleanup
            )
            ratings = own.receive(new_codes, kernels.move, plan).values()
            return (
                spark.createDataFrame(ratings, kernels.RATINGS_SCHEMA),
                own.side.recoded(),
            )

        @F.arrow_udf("bigint")
        def reassign_code(code: pa.Array, label: pa.Array) -> pa.Array:
            return pa.array(
                kernels.reassign_codes(
                    n_blocks, plan, code.to_numpy(), label.to_numpy()
                )
            )

        code_mapping = _unpack_factors(labels.where("kind = 'business'"), 2).select(
            "code", reassign_code("code", F.expr("factors[0]")).alias("business")
        )
        ids = layout.business_ids.selectExpr("business AS code", "business_id")
        blocks = _cache_blocks(
            [reassign_ratings(users, businesses), reassign_ratings(businesses, users)],
            cleanup,
        )
        return _Layout(
            *blocks,
            materialize_result(ids.join(code_mapping, "code").drop("code")),
            n_blocks,
        )


def _detect_communities(layout: _Layout, cleanup: ExitStack) -> RDD:
    """Return community labels shared by densely connected ids, such as those in the same town.

    Uses label propagation (Raghavan, Albert and Kumara, 2007). Hot ids are excluded because they
    would connect all communities.
    """
    users = layout.users
    businesses = layout.businesses
    empty_rdd = _delivered(users.held.context.emptyRDD(), users.side.n_blocks)
    messages = businesses.receive(empty_rdd, kernels.first_labels)
    for is_last in [False] * (LABEL_PROPAGATION_PASSES - 1) + [True]:
        messages = users.receive(
            _shuffle_messages(messages, cleanup), kernels.vote, send=True, keep=is_last
        )
        messages = businesses.receive(
            _shuffle_messages(messages, cleanup),
            kernels.vote,
            send=not is_last,
            keep=is_last,
        )
    cleanup.callback(messages.cache().unpersist)
    return messages


def _build_partition_plan(
    labels: DataFrame, n_rows: int, n_blocks: int
) -> kernels.PartitionPlan:
    """Split communities larger than one piece of a block; co-locate linked ones that fit in one."""
    n_pieces = PIECES_PER_BLOCK * n_blocks
    members = _unpack_factors(labels, 2).selectExpr(
        "int(factors[0]) AS label", "factors[1] AS n"
    )
    sizes = members.groupBy("label").agg(F.expr("sum(n) / 2 AS size"))
    piece_counts = sizes.selectExpr(
        "label", f"ceil(size * {n_pieces} / {n_rows}) AS shares"
    )
    oversized = collect_top_rows(
        piece_counts.where("shares > 1"), [F.desc("shares"), "label"], n_pieces
    )

    links = (
        _unpack_factors(labels, 2, ["links"])
        .groupBy(F.expr("int(code) AS label_1"), F.expr("int(factors[0]) AS label_2"))
        .agg(F.expr("sum(factors[1]) AS n"))
        .where("n > 1")
        .join(sizes.toDF("label_1", "size_1"), "label_1")
        .join(sizes.toDF("label_2", "size_2"), "label_2")
    )
    top_links = collect_top_rows(links, [F.desc("n"), "label_1", "label_2"], MAX_LINKS)
    return kernels.PartitionPlan(
        dict(oversized), colocate_linked_labels(top_links, n_rows / n_pieces, n_blocks)
    )


def _run_iterations(
    layout: _Layout, params: AlsParams, yields_all: bool = False, measures: bool = False
) -> Iterator[DataFrame]:
    users = layout.users
    businesses = layout.businesses
    init_exprs = (
        f"0.5 + xxhash64(business_id, {params.seed}, {i}) / 2e19"
        for i in range(params.rank)
    )
    initial = layout.business_ids.selectExpr(
        "business AS code", f"array({', '.join(init_exprs)}) AS factors"
    ).mapInArrow(
        partial(kernels.start, businesses.side, params.rank), kernels.MESSAGES_SCHEMA
    )
    solve_args = (kernels.solve, params.rank, params.reg_param)
    previous = initial
    checkpoint = initial
    messages = None
    with ExitStack() as cleanup:
        for iteration in range(1, params.iterations + 1):
            should_yield = yields_all or iteration == params.iterations
            should_write = should_yield or iteration % ITERATIONS_PER_WRITE == 0
            round_no = iteration if measures else None
            if messages is None:
                restored = _delivered(
                    checkpoint.where("kind != 'user'").rdd, businesses.side.n_blocks
                )
                cleanup.callback(restored.cleanShuffleDependencies)
                messages = businesses.receive(restored, kernels.resume, params.rank)
            messages = users.receive(
                _shuffle_messages(messages, cleanup),
                *solve_args,
                send=True,
                keep=should_yield,
            )
            messages = businesses.receive(
                _shuffle_messages(messages, cleanup),
                *solve_args,
                send=not should_write,
                keep=should_write,
                measure_as=round_no,
            )
            if not should_write:
                continue
            drop_materialized(previous)
            messages_df = initial.sparkSession.createDataFrame(
                messages.values(), kernels.MESSAGES_SCHEMA
            )
            previous, checkpoint, messages = checkpoint, materialize(messages_df), None
            cleanup.close()
            if should_yield:
                yield checkpoint
