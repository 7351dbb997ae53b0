"""Similarity measures, computed from sums over the entries that two vectors share.

The sums are commutative and associative, so each pair supports map-side aggregation, merging of
partial results and incremental updates. They are exact for whole-star and half-star ratings.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from corate.functions.scalars import round_to_billionths

# Variances and weights below this tolerance are treated as floating-point error.
EPSILON = 1e-12


def moment_terms(left: str, right: str) -> dict[str, str]:
    """Return SQL for one shared entry's contribution to each of a pair's moment sums."""
    return {
        "n_common": "1L",
        "sum_1": left,
        "sum_2": right,
        "sum_11": f"{left} * {left}",
        "sum_22": f"{right} * {right}",
        "sum_12": f"{left} * {right}",
    }


def optional_moment_terms(left: str, right: str) -> dict[str, str]:
    """Like ``moment_terms``, but every term is zero if either value is null."""
    return {
        name: f"IF({left} IS NULL OR {right} IS NULL, 0, {term})"
        for name, term in moment_terms(left, right).items()
    }


MOMENTS = tuple(moment_terms("value_1", "value_2"))


def jaccard(prefix: str = "") -> str:
    """Return SQL for the Jaccard index (intersection over union), null if both sets are empty."""
    return f"try_divide({prefix}n_common, size_1 + size_2 - {prefix}n_common)"


def jaccard_upper_bound() -> str:
    """Return SQL for the highest possible Jaccard index given the two set sizes."""
    return "least(size_1, size_2) / greatest(size_1, size_2)"


def pearson_weight(prefix: str = "") -> str:
    """Return SQL for one plus the Pearson correlation over the shared entries, from 0 to 2.

    The weight is 1 if either side has zero variance, as in every pair with one shared entry.
    Spark's built-in ``corr`` fails on those pairs in ANSI mode.
    """
    n, sum_1, sum_2, sum_11, sum_22, sum_12 = (prefix + name for name in MOMENTS)
    covariance = f"({n} * {sum_12} - {sum_1} * {sum_2})"
    variance_1 = f"({n} * {sum_11} - {sum_1} * {sum_1})"
    variance_2 = f"({n} * {sum_22} - {sum_2} * {sum_2})"
    weight = f"1 + {covariance} / sqrt({variance_1} * {variance_2})"
    return f"""CASE
        WHEN {n} < 2
          OR {variance_1} <= {EPSILON} * {n} * (1 + {sum_11})
          OR {variance_2} <= {EPSILON} * {n} * (1 + {sum_22}) THEN 1D
        WHEN {n} = 2 THEN 1 + signum({covariance})
        WHEN {weight} < {EPSILON} THEN 0D
        ELSE least({weight}, 2D) END"""


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity weight for vector pairs, with the sort keys used to rank neighbours."""

    weight: Callable[..., str]
    uses_sizes: bool
    merit: tuple[str, ...]

    @property
    def best_first(self) -> str:
        """SQL sort order for neighbours: the ``merit`` terms descending, then id."""
        return ", ".join([*(f"{term} DESC" for term in self.merit), "id_2"])


JACCARD = SimilarityMeasure(jaccard, uses_sizes=True, merit=("weight",))
PEARSON = SimilarityMeasure(
    pearson_weight, uses_sizes=False, merit=(round_to_billionths("weight"), "n_common")
)


def combine_measures(measures: Sequence[SimilarityMeasure]) -> SimilarityMeasure:
    """Combine measures into one whose weight is an array of their weights, with no sort keys."""

    def combined_weight(prefix: str = "") -> str:
        return f"array({', '.join(measure.weight(prefix) for measure in measures)})"

    return SimilarityMeasure(
        combined_weight, any(measure.uses_sizes for measure in measures), merit=()
    )
