"""Neighborhood-based rating prediction, with mean fallbacks for requests without neighbors.

Every predictor returns one row per distinct (user_id, business_id) request. All neighbors
contribute, and predictions are not clipped to the rating scale. A request that already has a
rating counts as its own neighbor. ``basis`` identifies the source of each prediction:

- ``neighbors``: the method's formula
- ``no_neighbors``, ``zero_weight``, ``cold_item``: the user's mean
- ``cold_user``: the business's mean
- ``cold_both``: the global mean
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from corate.functions.measures import (
    JACCARD,
    PEARSON,
    SimilarityMeasure,
    combine_measures,
)
from corate.functions.scalars import double, aliased_columns
from corate.operators.matrix import FALLBACK_BASIS, IS_WARM, RatingMatrix, Ratings
from corate.operators.neighborhoods import REQUEST_KEYS, Neighborhoods
from corate.operators.ratings import AXES, RATING_KEYS, other_axis
from corate.plans.concurrency import run_both_in_parallel, parallel_map
from corate.plans.scratch import materialize

_BASIS_EXPR = """CASE
    WHEN user IS NULL AND business IS NULL THEN 'cold_both'
    WHEN user IS NULL THEN 'cold_user'
    WHEN business IS NULL THEN 'cold_item'
    WHEN n_neighbors IS NULL THEN 'no_neighbors'
    WHEN n_weighted = 0 THEN 'zero_weight'
    ELSE 'neighbors' END"""
_WEIGHTED_MEAN_EXPR = "vote_sum / weight_sum"


@dataclass(frozen=True)
class PredictionMethod:
    """The axis to compare, similarity measure and minimum neighbor weight for a predictor.

    If ``centered``, neighbors contribute mean-centered ratings instead of raw stars.
    """

    axis: str
    measure: SimilarityMeasure
    centered: bool = False
    threshold: float = 0.0


USER_CF = PredictionMethod("user", PEARSON, centered=True)
ITEM_CF = PredictionMethod("business", PEARSON)
ITEM_JACCARD = PredictionMethod("business", JACCARD, threshold=0.6)
METHODS = {"user_cf": USER_CF, "item_cf": ITEM_CF, "item_jaccard": ITEM_JACCARD}


class PredictionRequests:
    """Deduplicated requests, looked up in a rating matrix once and reused across methods.

    If ``anonymous``, all rows and their other columns are kept, but the id columns are dropped.
    The ids account for most of the row size and are not needed by callers that only aggregate.
    """

    def __init__(
        self, ratings: Ratings, requests: DataFrame, anonymous: bool = False
    ) -> None:
        self.matrix = RatingMatrix.of(ratings)
        if anonymous:
            located = self.matrix.locate(requests).drop(*RATING_KEYS)
        else:
            located = self.matrix.located_pairs(requests)
        self.located, _ = run_both_in_parallel(
            lambda: materialize(located), lambda: self.matrix.entries
        )
        warm_requests = self.located.where(IS_WARM).select(
            *AXES, "user_size", "business_size"
        )
        self._warm = (
            materialize(warm_requests.distinct()) if anonymous else warm_requests
        )

    def neighborhoods(self, method: PredictionMethod) -> Neighborhoods:
        """Build neighborhoods for the requests whose user and business both have ratings."""
        vector_axis = method.axis
        feature_axis = other_axis(method.axis)
        warm_requests = self._warm.selectExpr(
            f"{vector_axis} AS id",
            f"{vector_axis}_size AS size",
            f"{feature_axis} AS target",
            f"{feature_axis}_size AS target_size",
        )
        vote_expr = "value - mean" if method.centered else "value"
        return Neighborhoods.of(
            self.matrix.by(vector_axis), warm_requests, method.measure, vote_expr
        )

    def attach(self, results: DataFrame, method: PredictionMethod) -> DataFrame:
        """Left-join per-neighborhood results to the requests. Cold-start requests skip the join."""
        return self._joined(_rename_to_axis_columns(results, method))

    def predict(self, method: PredictionMethod) -> DataFrame:
        """Return the ``located`` requests with ``prediction`` and ``basis`` columns."""
        return self.attach(self._tally(method), method).selectExpr(
            *self.located.columns,
            f"{self._prediction(method, 'n_weighted > 0', _WEIGHTED_MEAN_EXPR)} AS prediction",
            f"{_BASIS_EXPR} AS basis",
        )

    def predict_each(self, methods: Mapping[str, PredictionMethod]) -> DataFrame:
        """Return the ``located`` requests with one prediction column per named method."""

        def compute_weighted_means(name: str) -> DataFrame:
            totals = _rename_to_axis_columns(
                self._tally(methods[name]), methods[name]
            ).where("n_weighted > 0")
            return totals.selectExpr(*AXES, f"{_WEIGHTED_MEAN_EXPR} AS {name}")

        prediction_exprs = {
            name: self._prediction(method, f"{name} IS NOT NULL", name)
            for name, method in methods.items()
        }
        joined = self._joined(*parallel_map(compute_weighted_means, methods))
        return joined.select(*self.located.columns, *aliased_columns(prediction_exprs))

    def _tally(self, method: PredictionMethod) -> DataFrame:
        return self.neighborhoods(method).tally(f"weight >= {double(method.threshold)}")

    def _prediction(
        self, method: PredictionMethod, has_votes: str, weighted_mean: str
    ) -> str:
        neighbor_prediction = (
            f"{'user_mean + ' if method.centered else ''}{weighted_mean}"
        )
        return f"IF({has_votes}, {neighbor_prediction}, {self.matrix.fallback})"

    def _joined(self, *results: DataFrame) -> DataFrame:
        warm_requests = self.located.where(IS_WARM)
        for result in results:
            warm_requests = warm_requests.join(result, [*AXES], "left")
        return warm_requests.unionByName(
            self.located.where(f"NOT ({IS_WARM})"), allowMissingColumns=True
        )


class MultiMethodRequests(PredictionRequests):
    """Requests that share one neighbor search among ``methods`` differing only in weighting.

    Methods on vectors with hubs are searched separately, since the grouping of hub profiles
    depends on the measure.
    """

    def __init__(
        self, ratings: Ratings, requests: DataFrame, methods: Iterable[PredictionMethod]
    ) -> None:
        super().__init__(ratings, requests)
        self._shared: dict[PredictionMethod, DataFrame] = {}
        method_groups = defaultdict(list)
        for method in dict.fromkeys(methods):
            method_groups[method.axis, method.centered].append(method)
        for (axis, centered), group in method_groups.items():
            if len(group) > 1 and not self.matrix.by(axis).hubs:
                combined_method = PredictionMethod(
                    axis,
                    combine_measures([method.measure for method in group]),
                    centered,
                )
                thresholds = [method.threshold for method in group]
                totals = materialize(
                    self.neighborhoods(combined_method).tally_each(thresholds)
                )
                for level, method in enumerate(group):
                    self._shared[method] = totals.where(f"level = {level}")

    def _tally(self, method: PredictionMethod) -> DataFrame:
        return (
            self._shared[method] if method in self._shared else super()._tally(method)
        )


def _rename_to_axis_columns(results: DataFrame, method: PredictionMethod) -> DataFrame:
    return results.withColumnsRenamed(
        {"id_1": method.axis, "target": other_axis(method.axis)}
    )


def predict(
    ratings: Ratings, requests: DataFrame, method: PredictionMethod
) -> DataFrame:
    """Return (user_id, business_id, prediction, basis) using the given neighborhood method."""
    return (
        PredictionRequests(ratings, requests)
        .predict(method)
        .select(*RATING_KEYS, "prediction", "basis")
    )


def predict_user_cf(ratings: Ratings, requests: DataFrame) -> DataFrame:
    """Predict the user's mean plus a Pearson-weighted average of the business's ratings.

    Each rating is centered on its rater's mean.
    """
    return predict(ratings, requests, USER_CF)


def predict_item_cf(ratings: Ratings, requests: DataFrame) -> DataFrame:
    """Average the user's ratings, weighted by each business's correlation with the requested one."""
    return predict(ratings, requests, ITEM_CF)


def predict_item_jaccard(
    ratings: Ratings, requests: DataFrame, threshold: float = ITEM_JACCARD.threshold
) -> DataFrame:
    """Average the user's ratings of businesses with similar rater sets, weighted by Jaccard index."""
    return predict(ratings, requests, replace(ITEM_JACCARD, threshold=threshold))


def predict_fallback(ratings: Ratings, requests: DataFrame) -> DataFrame:
    """Apply only the cold-start fallback; ``basis`` is user_mean, business_mean or global_mean."""
    matrix = RatingMatrix.of(ratings)
    return matrix.located_pairs(requests).selectExpr(
        *RATING_KEYS, f"{matrix.fallback} AS prediction", f"{FALLBACK_BASIS} AS basis"
    )


def predict_user_cf_top_k(
    ratings: Ratings, requests: DataFrame, k: int = 20
) -> DataFrame:
    """Predict from the ``k`` most similar other users; ``n_neighbors`` is the number used."""
    prediction_requests = PredictionRequests(ratings, requests)
    aggregates = {"n": "count(*)", "deviation": "sum(weight * vote) / sum(weight)"}
    top_neighbors = prediction_requests.neighborhoods(USER_CF).best(k, "id_1 != id_2")
    return prediction_requests.attach(
        top_neighbors.groupBy(*REQUEST_KEYS).agg(*aliased_columns(aggregates)), USER_CF
    ).selectExpr(
        *RATING_KEYS,
        f"coalesce(user_mean + deviation, {prediction_requests.matrix.fallback}) AS prediction",
        "int(coalesce(n, 0)) AS n_neighbors",
    )


def explain_item_predictions(
    ratings: Ratings, requests: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` ratings by weight per item-based prediction, with their weight share."""
    prediction_requests = PredictionRequests(ratings, requests)
    neighborhoods = prediction_requests.neighborhoods(ITEM_CF).materialized()
    totals = prediction_requests.attach(neighborhoods.tally(), ITEM_CF).selectExpr(
        *RATING_KEYS, "business AS id_1", "user AS target", "weight_sum"
    )
    top_neighbors = neighborhoods.best(k).join(totals, REQUEST_KEYS)
    return prediction_requests.matrix.decode(
        top_neighbors, "business", id_2="neighbor_id"
    ).selectExpr(
        *RATING_KEYS,
        "rank_no",
        "neighbor_id",
        "vote AS stars",
        "n_common",
        "weight",
        "weight / weight_sum AS weight_share",
    )
