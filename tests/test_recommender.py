"""Tests for the recommender against a hand-computed example, and for its components."""

import math
import random
import statistics
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from pairwell import recommend
from pairwell.functions.ratings import round_to_half_star, format_recommendation_line
from pairwell.operators.recommender.cooccurrence import cooccurrence
from pairwell.operators.recommender.ratings import (
    from_vectors,
    kept_ratings,
    summarize_items,
    to_vectors,
)
from pairwell.operators.recommender.similarity import compute_pref_correlations
from pairwell.plans import rating_views, recommending
from pairwell.plans.registry import JOBS
from pairwell.scale.limits import BROADCAST_BYTES
from pairwell.scale.pinning import pin
from tests.comparing import assert_rows, collect_sorted
from tests.made_up import write_tables
from tests.sessions import pinned_rows, settings

SCHEMA = "user_id bigint, item_id bigint, pref double"
PROFILES = {
    1: {10: 5.0, 20: 3.0},
    2: {10: 4.0, 20: 2.0, 30: 5.0},
    3: {20: 4.0, 30: 3.5, 40: 1.0},
    4: {10: 2.0, 40: 5.0},
}
RATINGS = [
    (user, item, pref)
    for user, prefs in PROFILES.items()
    for item, pref in prefs.items()
]
MATRIX = {10: [3, 2, 1, 1], 20: [2, 3, 2, 1], 30: [1, 2, 2, 1], 40: [1, 1, 1, 2]}
SCORES = [
    (1, 30, 11.0, 3, 4.0),
    (1, 40, 8.0, 2, 4.0),
    (2, 40, 11.0, 3, 4.0),
    (3, 10, 12.5, 4, 3.5),
    (4, 20, 9.0, 3, 3.0),
    (4, 30, 7.0, 2, 3.5),
]


@pytest.fixture
def log(spark):
    noise = [
        (1, 10, 1.0),
        (None, 10, 5.0),
        (1, None, 5.0),
        (1, 30, math.nan),
        (1, 40, math.inf),
    ]
    return spark.createDataFrame(RATINGS + noise, SCHEMA)


def test_computes_cooccurrence_matrix(log):
    expected = [
        (item, other, n)
        for item, row in MATRIX.items()
        for other, n in zip(MATRIX, row)
    ]
    assert_rows(cooccurrence(pin(kept_ratings(log))), expected)


def test_computes_recommendation_scores(log, any_limits):
    assert_rows(recommend(log), SCORES)


def test_narrow_numeric_types_produce_same_scores(spark):
    ratings_df = spark.createDataFrame(
        RATINGS, "user_id int, item_id smallint, pref float"
    )
    assert_rows(recommend(ratings_df), SCORES)


def test_count_repeats_includes_duplicate_ratings_in_matrix(log):
    scores_df = recommend(log, count_repeats=True).where("user_id = 4 AND item_id = 20")
    assert_rows(scores_df, [(4, 20, 3 * 2.0 + 5.0, 4, 3.0)])


def test_ratings_round_trip_through_vectors(log):
    exploded_df = from_vectors(to_vectors(kept_ratings(log)))
    assert_rows(exploded_df, [(item, user, pref) for user, item, pref in RATINGS])


def test_medians_are_exact_for_continuous_prefs(spark, any_limits):
    rng = random.Random(6)
    samples = [[rng.random() for _ in range(size)] for size in (700, 31, 2, 1)] + [
        [1.0, 2.0] * 3
    ]
    rows = [
        (u, item, pref)
        for item, prefs in enumerate(samples)
        for u, pref in enumerate(prefs)
    ]
    summary_df = summarize_items(pin(spark.createDataFrame(rows, SCHEMA)))
    medians = list(enumerate(map(statistics.median, samples)))
    assert_rows(summary_df.select("item_id", "median_pref"), medians)


@pytest.mark.parametrize("step", [1e-4, 1e-7])
def test_correlation_is_numerically_stable_for_low_variance_prefs(spark, step):
    paired = [
        (user, item, 5 + (-1) ** item * user * step)
        for user in range(6)
        for item in (1, 2)
    ]
    unpaired = [(user, 1 + user % 2, 1.0) for user in range(10, 50)]
    result_df = compute_pref_correlations(
        pin(spark.createDataFrame(paired + unpaired, SCHEMA)), min_raters=5
    )
    assert collect_sorted(result_df) == [(1, 2, 6, pytest.approx(-1, abs=1e-9))]


def test_item_prefs_from_saved_vectors_match_source_ratings(
    spark, odd_tables, tmp_path
):
    rating_views.user_vectors(spark, odd_tables).write.parquet(
        str(tmp_path / "vectors")
    )
    item_prefs_df = rating_views.item_prefs(
        spark, odd_tables, str(tmp_path / "vectors")
    )
    assert_rows(
        item_prefs_df, collect_sorted(rating_views.item_prefs(spark, odd_tables))
    )


@pytest.mark.parametrize(
    "name", ["leave_one_out_error", "quarterly_backtest", "blended_predictions"]
)
def test_per_user_item_pairs_are_not_materialized(spark, tmp_path, name):
    days = [datetime(2024, 1 + item, 1) for item in range(12)]
    rows = [
        (user, item, 3.0, day, day)
        for user in range(40)
        for item, day in enumerate(days)
    ]
    with settings(spark, {BROADCAST_BYTES.key: "2000"}), pinned_rows(
        spark
    ) as row_counts:
        JOBS[name](spark, write_tables(tmp_path, ratings=rows)).collect()
    assert max(row_counts) == len(rows)


def test_half_star_rounding_and_formatting(spark):
    cases = {
        3.0: "3.0",
        3.04: "3.0",
        3.05: "3.5",
        3.55: "4.0",
        0.01: "0.0",
        -0.3: "0.0",
    }
    cases |= {
        -0.45: "0.0",
        -0.46: "-0.5",
        -1.0: "-1.0",
        2e7: "20000000.0",
        1e20: f"{10**20}.0",
    }
    means_df = spark.createDataFrame(
        [(1, -2, m) for m in cases], "user_id int, item_id int, m double"
    )
    lines_df = means_df.withColumn("score", round_to_half_star(col("m"))).select(
        "m", format_recommendation_line()
    )
    assert dict(collect_sorted(lines_df)) == {
        mean: f"1:-2:{text}" for mean, text in cases.items()
    }


def test_saved_model_scores_new_profiles(spark, log, tmp_path):
    path = str(tmp_path / "model")
    profiles_df = spark.createDataFrame(
        [(8, 30, 2.0), (8, 999, 5.0), (9, 999, 1.0)], SCHEMA
    )
    with pytest.raises(FileNotFoundError):
        recommending.score_profiles(profiles_df, path)
    recommending.train_model(log, path)
    recommendations_df = recommending.score_profiles(profiles_df, path, size=2)
    assert_rows(recommendations_df, [(8, 1, 20, 2.0, 2), (8, 2, 10, 2.0, 1)])
    (tmp_path / "model" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        recommending.score_profiles(profiles_df, path)
