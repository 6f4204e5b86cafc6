"""Check the error bounds of the approximate jobs against brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from pairwell.operators.itemsets import approximate
from pairwell.operators.recommender import cosines, sketches
from pairwell.operators.recommender.cooccurrence import co_rating_terms
from pairwell.plans import estimating
from pairwell.scale.limits import BROADCAST_BYTES
from tests import brute_force, made_up
from tests.comparing import assert_rows, collect_sorted
from tests.sessions import pinned_rows, settings


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_itemset_support_is_within_one_percentage_point(spark, tables):
    transactions = brute_force.read_transactions(tables)
    n = len(transactions)
    allowed = brute_force.count_frequent_itemsets(transactions, 0.84 * n)
    actual = collect_sorted(estimating.approx_frequent_itemsets(spark, tables))
    required = {itemset for itemset, freq in allowed.items() if freq >= 0.86 * n}
    assert required and required <= {tuple(itemset) for itemset, _, _ in actual}
    for itemset, k, estimate in actual:
        assert k == len(itemset)
        assert estimate == pytest.approx(allowed[tuple(itemset)] / n, abs=0.01)


def test_heavy_hitter_pair_counts_are_within_error_bound(spark, tables):
    baskets = brute_force.read_baskets(tables)
    n = len(baskets)
    counts = brute_force.count_pairs(baskets)
    actual = {
        (a, b): freq
        for a, b, freq in collect_sorted(estimating.approx_heavy_pairs(spark, tables))
    }
    assert actual and {
        pair for pair, freq in counts.items() if freq >= 0.005 * n
    } <= set(actual)
    for pair, estimate in actual.items():
        assert counts[pair] >= 0.004 * n
        assert abs(estimate - counts[pair]) <= 0.001 * n


def test_estimates_count_every_basket_of_large_sorted_input(spark):
    n = 300_000
    items = when(col("id") <= 0.6 * n, lit(["a", "b"])).otherwise(lit(["a", "c"]))
    baskets = spark.range(n).select(items.alias("items"))
    b_count = 180_001
    expected = [(["a", "b"], 2, b_count / n), (["a"], 1, 1.0), (["b"], 1, b_count / n)]
    assert_rows(approximate.preview_itemsets(baskets, 0.5), expected)
    assert_rows(approximate.heavy_hitter_pairs(baskets, 0.5), [("a", "b", b_count)])


def assert_exact_cosines(estimates, tables):
    prefs = brute_force.prefs(tables)
    squared_norms, dot_products = Counter(), Counter()
    for user, items in brute_force.grouped(prefs).items():
        squared_norms.update({item: prefs[user, item] ** 2 for item in items})
        for a, b in combinations(sorted(items), 2):
            dot_products[a, b] += prefs[user, a] * prefs[user, b]
    expected = {
        (a, b): dot_product / math.sqrt(squared_norms[a] * squared_norms[b])
        for (a, b), dot_product in dot_products.items()
        if dot_product
    }
    assert_rows(
        estimates,
        [(*pair, expected[pair]) for pair in expected if expected[pair] > 0.3 - 1e-9],
    )


def test_item_cosines_match_brute_force(spark, tables):
    assert_exact_cosines(estimating.approx_item_cosine(spark, tables), tables)


def test_item_cosine_prunes_most_pairs_of_an_active_user(
    spark, tmp_path, monkeypatch, any_limits
):
    popular_ratings = [
        (user, user % 20 * 2 + i, 1.0 + user % 7 * i)
        for user in range(800)
        for i in (0, 1)
    ]
    rare_ratings = [(1000, 50, 5.0), (1000, 51, 1.0)]
    rows = [*popular_ratings, *((1000, item, 1.0) for item in range(40)), *rare_ratings]
    tables = made_up.write_tables(tmp_path, ratings=rows)
    pair_counts = []

    def spy_co_rating_terms(ratings, value):
        pair_counts.append(co_rating_terms(ratings, value).count())
        return co_rating_terms(ratings, value)

    monkeypatch.setattr(cosines, "co_rating_terms", spy_co_rating_terms)
    assert_exact_cosines(estimating.approx_item_cosine(spark, tables), tables)
    # Only one of the active user's 861 pairs is generated: the two items that nobody else rated.
    assert pair_counts == [800 + 1]


def test_item_reach_is_within_error_bound(spark, tables):
    raters = brute_force.grouped(
        ((row["item_id"], row["rated_at"].date().replace(day=1)), row["user_id"])
        for row in brute_force.read_valid_ratings(tables)
        if row["rated_at"]
    )
    estimates = sorted(collect_sorted(estimating.approx_item_reach(spark, tables)))
    assert [(item, month) for item, month, _, _ in estimates] == sorted(raters)
    cumulative_raters = {}
    for item, month, monthly_reach, cumulative_reach in estimates:
        cumulative_raters.setdefault(item, set()).update(raters[item, month])
        for estimate, users in (
            (monthly_reach, raters[item, month]),
            (cumulative_reach, cumulative_raters[item]),
        ):
            assert abs(estimate - len(users)) <= 0.05 * len(users) + 1


def test_reach_can_be_recomputed_from_saved_sketches(spark, odd_tables, tmp_path):
    expected = estimating.approx_item_reach(
        spark, odd_tables, str(tmp_path / "sketches")
    )
    saved_sketches = spark.read.parquet(str(tmp_path / "sketches"))
    assert_rows(sketches.estimate_reach(saved_sketches), collect_sorted(expected))


def assert_similar_user_bounds(spark, tables):
    user_items = brute_force.grouped(brute_force.prefs(tables))
    active_users = sorted(
        user for user, items in user_items.items() if len(items) >= 20
    )
    expected = set()
    for a, b in combinations(active_users, 2):
        intersection_size = len(user_items[a] & user_items[b])
        union_size = len(user_items[a]) + len(user_items[b]) - intersection_size
        if 5 * intersection_size >= 4 * union_size:
            expected.add((a, b, intersection_size, intersection_size / union_size))
    actual = collect_sorted(estimating.approx_similar_users(spark, tables))
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_similar_users(spark, medium_tables):
    assert_similar_user_bounds(spark, medium_tables)


def test_similar_users_with_many_duplicate_profiles(spark, tmp_path, any_limits):
    rng = random.Random(3)
    originals = [rng.sample(range(60), 25) for _ in range(6)]
    near_duplicates = [items[:size] for items in originals for size in (24, 20, 19)]
    profiles = [*originals, *[originals[0]] * 12, *near_duplicates]
    rows = [(user, item, 3.0) for user, items in enumerate(profiles) for item in items]
    edge_case_rows = [(0, None, 1.0), (None, 1, 1.0), (1, 99, math.nan), *rows[:40]]
    assert_similar_user_bounds(
        spark, made_up.write_tables(tmp_path, ratings=rows + edge_case_rows)
    )


def test_similar_users_does_not_materialize_a_row_per_pair_and_item(spark, tmp_path):
    rows = [
        (user, item, 3.0) for user in range(30) for item in range(40) if item != user
    ]
    with settings(spark, {BROADCAST_BYTES.key: "5000"}), pinned_rows(
        spark
    ) as row_counts:
        assert_similar_user_bounds(spark, made_up.write_tables(tmp_path, ratings=rows))
    assert max(row_counts) == len(rows)
