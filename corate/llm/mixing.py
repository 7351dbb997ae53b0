"""Resample document groups to target mixture weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each group's target word count, those closest to 1 in relative
entropy are ``exp(sum of the multipliers of the document's groups)``. The multipliers minimise a
convex dual. At each Newton step, Spark aggregates its value, gradient and Hessian over *cells*, the
observed combinations of groups. Groups may come from several columns, such as source and language.

Rates are then rounded to integer copy counts. All row-level work uses built-in expressions, and
document text is never shuffled.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.scalars import aliased_columns
from corate.llm.columns import unpack_row, text_or_empty, pack_row, words
from corate.plans.ordering import with_preceding_aggregates
from corate.plans.scratch import materialize, materialize_with_metrics, scratch_scope

# A mapping from column value to weight, or a function that takes the column's sorted values
# (nulls last) and returns their weights.
Weights = Mapping[Any, float] | Callable[[Sequence], Sequence[float]]

# Cells are broadcast and the Newton system's aggregates are collected to the driver, so exceeding
# this limit raises an error.
MAX_CELLS = 500_000
MAX_NEWTON_STEPS = 60
# Convergence tolerance on the relative error of each group's word count.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Mix:
    """A fitted data mix that determines how many times each document is sampled.

    ``cells`` has one row per cell with its sampling ``rate``, the ``group_sizes`` and ``targets``
    of its groups, and its rounding rule. ``documents`` has those columns plus
    (doc_id, cell, size, copies) for every row the mix was fitted on.
    """

    by: tuple[str, ...]
    seed: int
    cells: DataFrame
    documents: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample the rows the mix was fitted on by their copy counts, keeping all columns."""
        keyed_docs = docs.select(
            pack_row(), _cell_key(self.by), _sampling_hash(self.seed)
        )
        docs_with_copies = _with_copies(keyed_docs, self.cells)
        return unpack_row(
            docs_with_copies.select(
                "row", F.explode(F.array_repeat(F.lit(0), "copies"))
            )
        )


def fit_mix(
    docs: DataFrame,
    weights: Mapping[str, Weights],
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> Mix:
    """Fit a mix of ``budget`` times the total word count, allocated by each column's ``weights``.

    Each group's target is capped at ``max_copies`` times its word count, and each document at
    ``max_copies`` copies. Every document in a cell gets the integer part of the rate. Documents
    then get one extra copy in hash order while they fit the cell's quota, as does the document
    that best fills the remaining gap. Each cell is therefore within half a document of its quota,
    and the result is deterministic.

    Null is treated as a regular group, and missing weights default to 0. Null or empty text counts
    as zero words, and cells with no words are not sampled. Duplicate rows are counted separately
    and get the same number of copies. IDs may be null or duplicated. Other columns are ignored,
    and empty input yields an empty mix. Raises ``ValueError`` if the targets of multiple columns
    are jointly infeasible.
    """
    group_cols = tuple(weights)
    word_count = F.size(words(text_or_empty())).cast("bigint").alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", _cell_key(group_cols), word_count, _sampling_hash(seed))
    )
    with scratch_scope(docs.sparkSession) as materialize_result:
        cells, metrics = materialize_with_metrics(
            doc_sizes.groupBy("cell").agg(F.sum("size").alias("cell_size")),
            n_cells="count(*)",
        )
        if metrics["n_cells"] > MAX_CELLS:
            raise ValueError(
                f"{group_cols} make {metrics['n_cells']} cells; coarsen them to {MAX_CELLS}"
            )
        cells, sizes, targets = _build_constraints(cells, weights, budget, max_copies)
        has_positive_targets = F.array_min(_lookup_group_values(targets)) > 0
        multipliers = fit_multipliers(
            cells.where(has_positive_targets), targets, max_copies
        )
        rate = F.least(F.exp(_sum_multipliers(multipliers)), F.lit(float(max_copies)))
        cell_rates = cells.select(
            "cell",
            "cell_size",
            _lookup_group_values(sizes).alias("group_sizes"),
            _lookup_group_values(targets).alias("targets"),
            F.when(has_positive_targets, rate).otherwise(0.0).alias("rate"),
        )
        rules = materialize_result(_add_rounding_rules(cell_rates, doc_sizes))
    return Mix(group_cols, seed, rules, _with_copies(doc_sizes, rules))


def capped_targets(
    limits: Sequence[int], weights: Sequence[float], total: float
) -> list[float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a limit."""
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    shares = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    targets = [0.0] * len(limits)
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for i in sorted(shares, key=lambda i: limits[i] / shares[i]):
        target = min(limits[i], remaining * shares[i] / remaining_weight)
        targets[i], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - shares[i],
        )
    return targets


class _Dual(NamedTuple):
    """The dual objective at one point. The Hessian is in COO format: (rows, columns, values)."""

    value: float
    gradient: np.ndarray
    hessian: tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_multipliers(
    cells: DataFrame, targets: np.ndarray, max_rate: float
) -> np.ndarray:
    """Fit Lagrange multipliers so that ``cells`` (groups, cell_size) meet each group's target.

    The dual has zero curvature where a rate is clipped to ``max_rate``, which slows Newton's
    method. The smooth, uncapped problem is therefore solved first and used as a warm start.
    """
    multipliers = np.zeros(len(targets))
    for rate_cap in (math.inf, max_rate):
        dual = _evaluate_dual(cells, multipliers, targets, rate_cap)
        for _ in range(MAX_NEWTON_STEPS):
            if np.all(np.abs(dual.gradient) <= TOLERANCE * targets):
                break
            # Relative entropy is bounded above, so the dual of a feasible problem is bounded below.
            if dual.value < -targets.sum() * math.log(max_rate):
                raise ValueError(
                    "no rates within the limit meet the targets of all columns"
                )
            step = _newton_step(dual, targets)
            trial = _evaluate_dual(cells, multipliers + step, targets, rate_cap)
            while trial.value > dual.value + 1e-12 * targets.sum():
                step /= 2
                trial = _evaluate_dual(cells, multipliers + step, targets, rate_cap)
            multipliers, dual = multipliers + step, trial
        else:
            raise ValueError(
                "the rates did not converge; the columns' targets may conflict"
            )
    return multipliers


def _evaluate_dual(
    cells: DataFrame, multipliers: np.ndarray, targets: np.ndarray, rate_cap: float
) -> _Dual:
    group_pairs = (
        cells.withColumn("tilt", _sum_multipliers(multipliers))
        .withColumn("held", F.least("tilt", F.lit(math.log(rate_cap))))
        .selectExpr("*", "cell_size * exp(held) AS taken", "explode(groups) AS i")
        .selectExpr("*", "explode(groups) AS j")
    )
    agg_exprs = {
        "value": "sum(IF(i = j, taken * (1 + tilt - held) / size(groups), 0))",
        "slope": "sum(IF(i = j, taken, 0))",
        "curvature": "sum(IF(tilt = held, taken, 0))",
    }
    entries = sorted(
        group_pairs.groupBy("i", "j").agg(*aliased_columns(agg_exprs)).collect()
    )
    i, j, value, slope, curvature = np.array(entries, float).reshape(-1, 5).T
    i, j = i.astype(int), j.astype(int)
    gradient = np.bincount(i, slope, len(targets)) - targets
    return _Dual(value.sum() - multipliers @ targets, gradient, (i, j, curvature))


def _newton_step(dual: _Dual, targets: np.ndarray) -> np.ndarray:
    """Solve the Newton system by preconditioned conjugate gradients, damping large steps.

    Each column's groups sum to the same word count, so the system is singular without the ridge.
    """
    i, j, curvature = dual.hessian
    ridge = 1e-10 * np.maximum(targets, 1)
    diagonal = np.bincount(i, curvature * (i == j), len(targets)) + ridge
    step = np.zeros(len(targets))
    residual = -dual.gradient
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(2 * len(targets)):
        hessian_product = (
            np.bincount(i, curvature * direction[j], len(targets)) + ridge * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        if error <= 1e-10 * initial_error:
            break
        direction = residual / diagonal + error / previous_error * direction
    return step / max(1, np.abs(step).max())


def _build_constraints(
    cells: DataFrame, weights: Mapping[str, Weights], budget: float, max_copies: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Index the groups of all columns and return (cells with ``groups``, group sizes, targets)."""
    group_ids, sizes, targets = [], [], []
    for col_name, weight_spec in weights.items():
        group_col = F.col("cell")[col_name]
        groups = (
            cells.groupBy(group_col.alias("value")).agg(F.sum("cell_size")).collect()
        )
        groups.sort(key=lambda group: (group.value is None, group.value))
        values, word_counts = [group[0] for group in groups], [
            group[1] for group in groups
        ]
        group_weights = (
            weight_spec(values)
            if callable(weight_spec)
            else [weight_spec.get(value, 0) for value in values]
        )
        group_ids.append(
            F.dense_rank().over(Window.orderBy(group_col.asc_nulls_last()))
            + len(sizes)
            - 1
        )
        targets += capped_targets(
            [max_copies * size for size in word_counts],
            group_weights,
            budget * sum(word_counts),
        )
        sizes += word_counts
    cells = materialize(cells.withColumn("groups", F.array(*group_ids)))
    return cells, np.array(sizes, np.int64), np.array(targets, float)


def _add_rounding_rules(cells: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add the columns that round each cell's rate to integer copy counts.

    Documents get ``base`` copies, plus one if their hash is <= ``cutoff`` or equals ``closer``.
    """
    quota = "bigint(rint(rate * cell_size))"
    cells = cells.selectExpr(
        "*",
        f"int({quota} div greatest(cell_size, 1)) AS base",
        f"{quota} % greatest(cell_size, 1) AS extra",
    )
    sizes_by_hash = doc_sizes.groupBy("cell", "ticket").agg(F.sum("size").alias("size"))
    running_totals = with_preceding_aggregates(
        sizes_by_hash, ["cell"], ["ticket"], sums={"ahead": "size"}
    )
    cutoffs = (
        running_totals.join(F.broadcast(cells), "cell")
        .where("ahead < extra AND ahead + size <= extra")
        .groupBy("cell")
        .agg(*aliased_columns({"cutoff": "max(ticket)", "filled": "sum(size)"}))
    )
    cells = materialize(
        cells.join(F.broadcast(cutoffs), "cell", "left").withColumn(
            "gap", F.expr("extra - coalesce(filled, 0)")
        )
    )
    best_fits = (
        running_totals.join(F.broadcast(cells), "cell")
        .where("ahead + size > extra AND size BETWEEN 1 AND 2 * gap - 1")
        .groupBy("cell")
        .agg(F.expr("min(struct(abs(size - gap), ticket)).ticket AS closer"))
    )
    return cells.join(F.broadcast(best_fits), "cell", "left").drop(
        "extra", "filled", "gap"
    )


def _with_copies(df: DataFrame, rules: DataFrame) -> DataFrame:
    copies = F.expr("base + IF(ticket <= cutoff OR ticket = closer, 1, 0)")
    return df.join(F.broadcast(rules), "cell").withColumn("copies", copies)


def _cell_key(group_cols: Sequence[str]) -> Column:
    # Wrapping the columns in a struct makes the join key null-safe.
    return F.struct(*group_cols).alias("cell")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket")


def _sum_multipliers(multipliers: np.ndarray) -> Column:
    return F.aggregate(
        _lookup_group_values(multipliers), F.lit(0.0), lambda acc, x: acc + x
    )


def _lookup_group_values(values: np.ndarray) -> Column:
    """Look up ``values`` for a cell's groups. JSON encodes an array of any size as one literal."""
    element_type = "double" if values.dtype == float else "bigint"
    lookup = F.from_json(F.lit(json.dumps(values.tolist())), f"array<{element_type}>")
    return F.transform("groups", lambda group_id: lookup[group_id])
