"""Tests for replication and shuffle costs when scoring with a model too large for one task."""

from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from pairwell.plans.registry import JOBS, get_job_sql
from pairwell.scale import limits
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted
from tests.made_up import write_tables
from tests.sessions import executed_plans, pinned_rows, settings

AUDIENCES, MEMBERS, FILMS = 40, 12, 8
# Audiences rate disjoint sets of films. User and film IDs are interleaved across audiences.
RATINGS = [
    (
        member * AUDIENCES + audience,
        film * AUDIENCES + audience,
        0.5 + (member * film) % 9 / 2,
    )
    for audience in range(AUDIENCES)
    for member in range(MEMBERS)
    for film in range(FILMS)
    if film < 2 or (member + film) % 3
]
CELLS = AUDIENCES * FILMS**2
LIMITS = {limits.TILE_CELLS.key: "2000", limits.ROWS_PER_TASK.key: "1000"}


@pytest.fixture
def tables(spark, tmp_path):
    changes = [(1, "upsert", 0, 0, 5.0, datetime(2025, 1, 1))]
    with settings(spark, LIMITS):
        yield write_tables(tmp_path, ratings=RATINGS, rating_changes=changes)


@contextmanager
def tile_cells():
    """Yield a list that records the per-tile cell counts of each tiled matrix multiplication."""
    cell_counts = []
    original_apply = GroupedData.applyInArrow

    def record_and_apply(tiles, *args):
        cell_counts.append(
            [row[-1] or 0 for row in tiles.agg(F.sum(size("targets"))).collect()]
        )
        return original_apply(tiles, *args)

    with patch.object(GroupedData, "applyInArrow", record_and_apply):
        yield cell_counts


def assert_bounded_model_replication(spark, name, tables):
    with tile_cells() as cell_counts:
        assert_matches_sql(JOBS[name](spark, tables), get_job_sql(name), tables)
    assert cell_counts
    assert all(len(counts) > 10 and sum(counts) < 2 * CELLS for counts in cell_counts)


def test_recommendation_refresh_has_bounded_model_replication(spark, tables):
    assert_bounded_model_replication(spark, "top_recommendations_refresh", tables)


def test_leave_one_out_has_bounded_model_replication(spark, tables):
    assert_bounded_model_replication(spark, "leave_one_out_error", tables)


def test_leave_one_out_handles_edge_cases_across_stripes(spark, odd_tables):
    name = "leave_one_out_error"
    with settings(spark, {limits.TILE_CELLS.key: "50"}):
        assert_matches_sql(JOBS[name](spark, odd_tables), get_job_sql(name), odd_tables)


def test_scoring_few_profiles_with_large_model_uses_small_tiles(spark, tmp_path):
    name = "recommend_from_saved_model"
    profiles = [(film, film, 4.0) for film in range(AUDIENCES * FILMS)]
    train_ratings = [(-1 - film % 8, film, 3.0) for film in range(AUDIENCES * FILMS)]
    tables = write_tables(tmp_path, ratings=train_ratings, test_ratings=profiles)
    with settings(
        spark, LIMITS | {limits.TILE_CELLS.key: "4000"}
    ), tile_cells() as cell_counts:
        assert_matches_sql(JOBS[name](spark, tables), get_job_sql(name), tables)
    assert max(cell_counts[0]) <= 1000


def test_blending_aggregates_training_examples_and_requests_within_tiles(
    spark, tmp_path
):
    requests = [
        (user, film * AUDIENCES + user % AUDIENCES)
        for user in range(490)
        for film in (3, 8)
    ]
    tables = write_tables(tmp_path, ratings=RATINGS, test_ratings=[*requests, (0, 1)])
    expected = collect_sorted(JOBS["blended_predictions"](spark, tables))
    with settings(
        spark, LIMITS | {limits.BROADCAST_BYTES.key: "60000"}
    ), tile_cells() as cell_counts:
        assert_rows(JOBS["blended_predictions"](spark, tables), expected)
    assert expected and [sum(counts) < 2 * CELLS for counts in cell_counts] == [
        True,
        True,
    ]


def test_recommendation_reasons_are_computed_within_tiles(spark, tables):
    name = "recommendation_reasons"
    with tile_cells() as cell_counts:
        assert_matches_sql(JOBS[name](spark, tables), get_job_sql(name), tables)
    assert [sum(counts) < 2 * CELLS for counts in cell_counts] == [True, True]


def test_recommendations_have_bounded_model_replication(spark, tables):
    assert_bounded_model_replication(spark, "recommendations", tables)


def test_score_sums_have_bounded_model_replication(spark, tables):
    assert_bounded_model_replication(spark, "score_sums", tables)


def test_packed_ratings_and_cells_are_tiled_in_one_shuffle(spark, tables):
    name = "recommendations"
    with settings(spark, {limits.BROADCAST_BYTES.key: "30000"}), executed_plans(
        spark
    ) as plans:
        assert_matches_sql(JOBS[name](spark, tables), get_job_sql(name), tables)
    (scoring_plan,) = (plan for plan in plans if "FlatMapGroupsInArrow" in plan)
    assert scoring_plan.count(" Exchange ") == 1


@pytest.mark.parametrize("name", ["recommendations", "recommendation_reasons"])
def test_scoring_handles_edge_cases_across_stripes_without_broadcast(
    spark, odd_tables, name
):
    with settings(
        spark, {limits.TILE_CELLS.key: "50", limits.BROADCAST_BYTES.key: "3000"}
    ):
        assert_matches_sql(JOBS[name](spark, odd_tables), get_job_sql(name), odd_tables)


def test_recommendations_use_zstd_compression(spark, tables):
    files = JOBS["recommendations"](spark, tables).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_tied_users_are_pruned_within_tiles(spark, tmp_path):
    name = "item_audiences"
    num_users = 3000
    num_films = 20
    ratings = [(user, 0, 4.0) for user in range(num_users)] + [
        (-1, film, 3.0) for film in range(num_films)
    ]
    tables = write_tables(tmp_path, ratings=ratings)
    with pinned_rows(spark) as row_counts:
        assert_matches_sql(JOBS[name](spark, tables), get_job_sql(name), tables)
    assert max(row_counts) <= len(ratings)
