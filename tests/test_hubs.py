"""Test that hub handling preserves results and scales linearly.

The test data uses a small K and few distinct star values, so that many ids share a profile and
most of each candidate queue is never read.
"""

import math
import random
from collections import defaultdict
from statistics import StatisticsError, correlation, mean

import pytest

from corate.functions.measures import JACCARD, PEARSON
from corate.operators.copies import find_duplicate_groups
from corate.operators.matrix import RatingMatrix
from corate.operators.nearest import find_nearest_neighbors
from corate.operators.predict import USER_CF, PredictionRequests, predict_user_cf_top_k
from corate.operators.recommend import recommend_by_user_neighbors
from corate.operators.repeated import couple_matches, prepare_entries, walk_matches
from tests.helpers import assert_same_rows, users_by_business, make_df, run_concurrently

K = 2


def make_skewed_ratings() -> dict[str, dict[str, float]]:
    rng = random.Random(11)
    businesses = [f"b{n}" for n in range(120)]
    stars = {}
    for user in range(150):
        rated = [hub for hub in ("h0", "h1", "h2") if rng.random() < 0.7]
        rated += rng.sample(businesses, 80 if user < 3 else rng.choice([0, 1, 2, 3]))
        if rated:
            stars[f"u{user}"] = {business: rng.choice([1.0, 5.0]) for business in rated}
    return stars


STARS = make_skewed_ratings()
MEANS = {user: mean(rated.values()) for user, rated in STARS.items()}
RATERS = users_by_business(
    (user, business) for user in STARS for business in STARS[user]
)
REQUESTS = [(user, business) for user in STARS for business in ("h0", "h2", "b1")]


def rank_user_neighbors(user):
    """Return (neighbor, co-rated business count, weight) tuples by descending weight."""
    neighbors = []
    for other in STARS.keys() - {user}:
        if co_rated := sorted(STARS[user].keys() & STARS[other].keys()):
            try:
                weight = 1 + correlation(
                    *([STARS[u][b] for b in co_rated] for u in (user, other))
                )
            except StatisticsError:
                weight = 1.0
            neighbors.append((other, len(co_rated), round(weight, 12)))
    return sorted(neighbors, key=lambda row: (-round(row[2], 9), -row[1], row[0]))


@pytest.fixture(scope="module")
def matrix(strained):
    return RatingMatrix(
        make_df(strained, [(u, *item) for u in STARS for item in STARS[u].items()])
    )


@pytest.fixture(scope="module")
def results(strained, matrix):
    def find_decoded_neighbors(axis, vectors, measure):
        neighbors = find_nearest_neighbors(vectors, measure, K)
        return matrix.decode_pairs(neighbors, axis, "n_common", "weight", "rank_no")

    queries = {
        "users": lambda: find_decoded_neighbors("user", matrix.by("user"), PEARSON),
        "businesses": lambda: find_decoded_neighbors(
            "business", matrix.by("business").as_sets(), JACCARD
        ),
        "predictions": lambda: predict_user_cf_top_k(
            matrix, make_df(strained, REQUESTS), K
        ),
        "lists": lambda: recommend_by_user_neighbors(matrix, K, n_neighbors=3),
    }
    return run_concurrently(
        {name: lambda q=query: q().collect() for name, query in queries.items()}
    )


def test_nearest_users_by_correlation(results):
    expected = [
        (user, *row, rank)
        for user in STARS
        for rank, row in enumerate(rank_user_neighbors(user)[:K], 1)
    ]
    assert_same_rows(results["users"].result(), expected)


def test_nearest_businesses_by_jaccard_similarity(results):
    expected = []
    for business, users in RATERS.items():
        overlaps = [
            (b, len(users & other_users), len(users | other_users))
            for b, other_users in RATERS.items()
        ]
        scored = [(b, n, n / union) for b, n, union in overlaps if n and b != business]
        top_neighbors = sorted(scored, key=lambda row: (-row[2], row[0]))[:K]
        expected += [
            (business, *row, rank) for rank, row in enumerate(top_neighbors, 1)
        ]
    assert_same_rows(results["businesses"].result(), expected)


def test_hub_predictions_use_top_k_neighbors(results):
    expected = []
    for user, business in REQUESTS:
        top_neighbors = [
            (v, w)
            for v, _, w in rank_user_neighbors(user)
            if w > 0 and business in STARS[v]
        ][:K]
        weighted_sum = sum(
            w * (STARS[v][business] - MEANS[v]) for v, w in top_neighbors
        )
        prediction = MEANS[user] + weighted_sum / (
            sum(w for _, w in top_neighbors) or 1
        )
        expected.append((user, business, prediction, len(top_neighbors)))
    assert_same_rows(results["predictions"].result(), expected)


def test_recommendations_from_very_active_neighbors(results):
    expected = []
    for user in STARS:
        candidates = defaultdict(list)
        for neighbor, _, weight in rank_user_neighbors(user)[:3]:
            for business in (
                STARS[neighbor].keys() - STARS[user].keys() if weight > 1 else ()
            ):
                candidates[business].append(
                    (weight, STARS[neighbor][business] - MEANS[neighbor])
                )
        scored = [
            (
                b,
                MEANS[user] + sum(w * x for w, x in terms) / sum(w for w, _ in terms),
                len(terms),
            )
            for b, terms in candidates.items()
        ]
        top_candidates = sorted(scored, key=lambda row: (-round(row[1], 9), row[0]))[:K]
        expected += [(user, rank, *row) for rank, row in enumerate(top_candidates, 1)]
    assert_same_rows(results["lists"].result(), expected)


def test_duplicate_groups_are_exact_despite_fingerprint_collisions(spark):
    user_sets = {"a": "xy", "b": "xy", "c": "xz", "d": "xz", "e": "yz", "f": "x"}
    matrix = RatingMatrix(
        make_df(spark, [(u, b, 1.0) for b, users in user_sets.items() for u in users])
    )
    groups = find_duplicate_groups(matrix.by("business"), fingerprint_bits=1)
    decoded = matrix.decode(groups, "business", id="name", leader="first").select(
        "name", "first"
    )
    assert_same_rows(decoded, ["aa", "ba", "cc", "dc"])


def test_hub_rated_and_requested_by_all_users_lists_no_hub_only_pairs(spark):
    n_users = 20_000
    users = spark.range(n_users).selectExpr("id", "string(id) AS user_id")
    stack_expr = "stack(2, 'hub', double(1 + id % 5), string(id DIV 2), 3D) AS (business_id, stars)"
    ratings = users.selectExpr("user_id", stack_expr)
    neighborhoods = PredictionRequests(
        ratings, ratings.where("business_id = 'hub'")
    ).neighborhoods(USER_CF)
    assert neighborhoods.listed.count() == 2 * n_users
    assert_same_rows(
        neighborhoods.tally().groupBy("n_neighbors").count(), [(n_users, n_users)]
    )


@pytest.mark.parametrize("n_users", [2_000, 8_000])
def test_users_with_one_co_rated_business_are_not_paired(spark, n_users):
    """Arrange users in a grid where each row and each column is a medium-sized business."""
    grid_size = math.isqrt(n_users)
    users = spark.range(n_users).selectExpr(
        "id", "string(id) AS user_id", "3D AS stars"
    )
    stack_expr = f"stack(2, 'row ' || (id DIV {grid_size}), 'column ' || (id % {grid_size})) AS business_id"
    vectors = RatingMatrix(users.selectExpr("user_id", stack_expr, "stars")).by("user")
    entries = prepare_entries(vectors)
    assert vectors.n_meetings > 20 * n_users and not vectors.hubs
    assert all(
        find_matches(vectors, entries, True).isEmpty()
        for find_matches in (couple_matches, walk_matches)
    )
