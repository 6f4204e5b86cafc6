"""Check that trained models score every request and beat simple baselines on held-out ratings."""

import math
from collections import Counter
from itertools import islice
from statistics import fmean
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pairwell.operators.learning.embeddings import embed_items
from pairwell.operators.learning.least_squares import ridge_fit
from pairwell.plans import learning
from pairwell.scale.limits import BROADCAST_BYTES
from tests import brute_force, made_up
from tests.brute_force import rmse
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted
from tests.sessions import settings


def get_validated_factor_predictions(spark, tables):
    """Validate predictions; return those for unrated, non-cold-start pairs and the global mean."""
    prefs = brute_force.prefs(tables)
    users, items = map(set, zip(*prefs))
    mean = fmean(prefs.values())
    rows = collect_sorted(learning.factor_predictions(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(brute_force.read_requests(tables))
    for user, item, is_cold_start, prediction in rows:
        assert is_cold_start == (user not in users or item not in items)
        assert (
            math.isclose(prediction, mean)
            if is_cold_start
            else math.isfinite(prediction)
        )
    return {
        row[:2]: row[3] for row in rows if not row[2] and row[:2] not in prefs
    }, mean


def factor_error_ratio(spark, tables):
    predictions, mean = get_validated_factor_predictions(spark, tables)
    test_prefs = brute_force.prefs(tables, "test_ratings")
    cases = predictions.keys() & test_prefs.keys()
    return rmse(predictions[c] - test_prefs[c] for c in cases) / rmse(
        mean - test_prefs[c] for c in cases
    )


def test_factor_model_beats_global_mean_baseline(spark, medium_tables):
    assert factor_error_ratio(spark, medium_tables) <= 0.85


def test_factor_model_handles_edge_case_requests(spark, odd_tables):
    get_validated_factor_predictions(spark, odd_tables)


def get_validated_blend(spark, tables):
    prefs = brute_force.prefs(tables)
    user_items = brute_force.grouped(prefs)
    counts = brute_force.count_pairs(user_items.values())
    means = {}
    for user, item in brute_force.read_requests(tables) - prefs.keys():
        weights = {
            source: counts[min(source, item), max(source, item)]
            for source in user_items.get(user, ())
        }
        if any(weights.values()):
            means[user, item] = fmean(
                [prefs[user, source] for source in weights], weights.values()
            )
    rows = collect_sorted(learning.blended_predictions(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(means)
    for user, item, base_mean, prediction in rows:
        assert math.isclose(base_mean, means[user, item], abs_tol=1e-12)
        assert math.isfinite(prediction)
    return rows


def blend_error_ratio(spark, tables):
    test_prefs = brute_force.prefs(tables, "test_ratings")
    cases = [
        (*row[2:], test_prefs[row[:2]])
        for row in get_validated_blend(spark, tables)
        if row[:2] in test_prefs
    ]
    return rmse(blended - pref for _, blended, pref in cases) / rmse(
        base - pref for base, _, pref in cases
    )


def test_blend_beats_weighted_mean_baseline(spark, medium_tables):
    assert blend_error_ratio(spark, medium_tables) <= 0.9


def test_blend_has_no_leakage_from_test_ratings(spark, odd_tables, tmp_path):
    rows = made_up.generate_edge_case_rows()
    rows["test_ratings"] = [
        (user, item, 1.0, rated_at) for user, item, _, rated_at in rows["test_ratings"]
    ]
    actual = learning.blended_predictions(spark, made_up.write_tables(tmp_path, **rows))
    assert_rows(actual, get_validated_blend(spark, odd_tables))


def get_validated_implicit_lists(spark, tables):
    user_items = brute_force.grouped(brute_force.prefs(tables))
    catalogue = set().union(*user_items.values())
    returning_users = (
        user_items.keys()
        & brute_force.grouped(brute_force.prefs(tables, "test_ratings")).keys()
    )
    rows = collect_sorted(learning.implicit_top_recommendations(spark, tables))
    recommendations = brute_force.grouped((row[0], row[1:]) for row in rows)
    assert recommendations.keys() == {
        user for user in returning_users if user_items[user] != catalogue
    }
    for user, entries in recommendations.items():
        ranks, items, affinities = zip(*sorted(entries))
        assert ranks == tuple(
            range(1, min(10, len(catalogue) - len(user_items[user])) + 1)
        )
        assert len(catalogue.intersection(items) - user_items[user]) == len(items)
        assert all(map(math.isfinite, affinities))
        assert sorted(affinities, reverse=True) == list(affinities)
    return {(user, item) for user, _, item, _ in rows}


def implicit_hit_ratio(spark, tables):
    recommended = get_validated_implicit_lists(spark, tables)
    train_prefs = brute_force.prefs(tables)
    test_prefs = brute_force.prefs(tables, "test_ratings")
    rater_counts = Counter(item for _, item in train_prefs)
    items_by_popularity = sorted(
        rater_counts, key=lambda item: (-rater_counts[item], item)
    )
    baseline = set()
    for user in {user for user, _ in recommended}:
        baseline.update(
            islice(
                (
                    (user, item)
                    for item in items_by_popularity
                    if (user, item) not in train_prefs
                ),
                10,
            )
        )
    return len(recommended & test_prefs.keys()) / len(baseline & test_prefs.keys())


def test_implicit_recommendations_beat_popularity_baseline(spark, medium_tables):
    assert implicit_hit_ratio(spark, medium_tables) >= 1.05


def test_implicit_recommendations_are_complete_for_edge_case_users(spark, odd_tables):
    get_validated_implicit_lists(spark, odd_tables)


def squared_distances(user_items, assignments):
    sizes = Counter(assignments.values())
    centroids = Counter()
    squared_norms = Counter()
    for user, segment in assignments.items():
        contribution = 1 / math.sqrt(len(user_items[user])) / sizes[segment]
        centroids.update({(segment, item): contribution for item in user_items[user]})
    for (segment, _), value in centroids.items():
        squared_norms[segment] += value**2
    distances = {}
    for user, segment in assignments.items():
        dot_product = sum(
            centroids[segment, item] for item in user_items[user]
        ) / math.sqrt(len(user_items[user]))
        distances[user] = 1 + squared_norms[segment] - 2 * dot_product
    return distances


def segment_distance_ratio(spark, tables):
    user_items = brute_force.grouped(brute_force.prefs(tables))
    rows = collect_sorted(learning.user_segments(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(
        (user, len(user_items[user])) for user in user_items
    )
    assignments = {user: segment for user, _, segment, _ in rows}
    assert set(assignments.values()) <= set(range(8))
    segments_by_profile = brute_force.grouped(
        (frozenset(user_items[user]), assignments[user]) for user in user_items
    )
    assert all(len(segments) == 1 for segments in segments_by_profile.values())
    distances = squared_distances(user_items, assignments)
    assert max(abs(distance - distances[user]) for user, _, _, distance in rows) < 1e-6
    return sum(distances.values()) / sum(
        squared_distances(user_items, dict.fromkeys(user_items, 0)).values()
    )


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_user_segments_beat_single_cluster_baseline(spark, request, tables):
    assert segment_distance_ratio(spark, request.getfixturevalue(tables)) <= 0.93


def get_validated_embeddings(spark, tables):
    """Validate embeddings and return the item codes and their vectors, most frequent first."""
    counts = Counter(
        item for basket in brute_force.read_baskets(tables) for item in basket
    )
    rows = sorted(
        collect_sorted(learning.item_embeddings(spark, tables)),
        key=lambda r: (-r[1], r[0]),
    )
    assert sorted(row[:2] for row in rows) == sorted(
        c for c in counts.items() if c[1] >= 5
    )
    vectors = np.array([embedding for _, _, embedding in rows])
    assert vectors.shape == (len(rows), 16)
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    return [code for code, _, _ in rows], vectors


def high_lift_neighbour_fraction(spark, tables):
    codes, vectors = (
        values[:200] for values in get_validated_embeddings(spark, tables)
    )
    baskets = brute_force.read_baskets(tables)
    basket_ids = brute_force.grouped(
        (item, n) for n, basket in enumerate(baskets) for item in basket
    )
    nearest = (vectors @ vectors.T - 3 * np.eye(len(codes))).argmax(axis=1)
    pairs = [
        (basket_ids[code], basket_ids[codes[idx]]) for code, idx in zip(codes, nearest)
    ]
    return fmean(len(baskets) * len(a & b) >= 2 * len(a) * len(b) for a, b in pairs)


def test_nearest_embedding_neighbours_have_high_lift(spark, medium_tables):
    assert high_lift_neighbour_fraction(spark, medium_tables) >= 0.6


def test_embeddings_learn_from_single_cooccurrences(spark):
    def embed_rare_item(context_items):
        item_lists = [["rare", item] for item in context_items] + [
            list("abcde"),
            list("vwxyz"),
        ] * 9
        vectors = embed_items(
            spark.createDataFrame(zip(item_lists), "items array<string>"), 5, 16
        )
        return np.array(vectors.where("item_code = 'rare'").first().embedding)

    assert embed_rare_item("abcde") @ embed_rare_item("vwxyz") < 0.99


def test_embeddings_handle_edge_case_item_codes(spark, odd_tables):
    get_validated_embeddings(spark, odd_tables)


def test_ridge_fit_matches_closed_form_per_group(spark):
    points = np.random.default_rng(5).normal(size=(40, 3))
    rows = [(idx % 2, *point) for idx, point in enumerate(points.tolist())]
    ridge_agg = ridge_fit([col("a"), col("b")], col("y"), lit(0.5))
    df = spark.createDataFrame(rows, "half int, a double, b double, y double")
    for group, weights in collect_sorted(df.groupBy("half").agg(ridge_agg)):
        x, y = points[group::2, :2], points[group::2, 2]
        assert weights == pytest.approx(
            np.linalg.solve(x.T @ x + 0.5 * np.eye(2), x.T @ y)
        )


def test_user_biases_within_broadcast_limit_are_not_broadcast_every_iteration(
    spark, tmp_path
):
    rows = [
        (user, (user + n) % 5, 1.0 + user * n % 4)
        for user in range(200)
        for n in range(3)
    ]
    tables = made_up.write_tables(tmp_path, ratings=rows)
    with (
        settings(spark, {BROADCAST_BYTES.key: "10000"}),
        patch.object(F, "broadcast", wraps=F.broadcast) as broadcast,
    ):
        biases = learning.rating_biases(spark, tables)
    assert_matches_sql(biases, learning.RATING_BIASES_SQL, tables)
    assert {call.args[0].columns[0] for call in broadcast.call_args_list} == {"item_id"}
