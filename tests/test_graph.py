"""Test connected components, k-core, PageRank and community detection on graphs with known results."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from pairwell.operators.recommender import communities
from pairwell.plans import catalogue
from tests import brute_force, made_up
from tests.comparing import assert_rows, collect_sorted
from tests.sessions import pinned_rows


def write_profile_tables(output_dir, profiles):
    """Write one user per item list, plus invalid rows that would connect all items if not dropped."""
    rows = [(user, item, 3.0) for user, items in enumerate(profiles) for item in items]
    invalid_rows = [
        row for _, item, _ in rows for row in ((None, item, 1.0), (0, item, None))
    ]
    return made_up.write_tables(output_dir, ratings=rows + rows[:5] + invalid_rows)


def test_long_chain_in_random_order_is_one_component(spark, tmp_path):
    chain = random.Random(2).sample(range(1, 1000), 120)
    tables = write_profile_tables(
        tmp_path, [*pairwise(chain), [2000], [2000], [3000, -5]]
    )
    small_components = [(2000, 2000, 1, 2), (3000, -5, 2, 1), (-5, -5, 2, 1)]
    expected = [(item, min(chain), 120, 119) for item in chain] + small_components
    assert_rows(catalogue.item_components(spark, tables), expected)


def test_k_core_pruning_cascades_until_convergence(spark, tmp_path):
    cycle = [(1, 2), (2, 3), (3, 1)]
    tables = write_profile_tables(tmp_path, [*cycle, *pairwise(range(3, 9))])
    expected = [(user, item, 3.0) for user, items in enumerate(cycle) for item in items]
    assert_rows(catalogue.rating_core(spark, tables, min_ratings=2), expected)


def test_k_core_pruning_materializes_ratings_once(spark, tmp_path):
    tables = write_profile_tables(
        tmp_path, [*[range(10)] * 20, *pairwise(range(9, 14))]
    )
    with pinned_rows(spark) as row_counts:
        assert catalogue.rating_core(spark, tables, min_ratings=2).count() == 200
    assert len(row_counts) > 10 and [count for count in row_counts if count > 30] == [
        208
    ]


def test_pagerank_sums_to_one_and_ranks_hub_highest(spark, tmp_path):
    tables = write_profile_tables(
        tmp_path, [*([1, spoke] for spoke in range(2, 7)), [50], [60]]
    )
    ranks = dict(collect_sorted(catalogue.item_pagerank(spark, tables, iterations=6)))
    assert sum(ranks.values()) == pytest.approx(1)
    assert ranks[1] > ranks[2] > ranks[50] == ranks[60] > 0


def test_detects_planted_communities(spark, tmp_path, any_limits):
    rng = random.Random(4)
    genres = [range(first, first + 6) for first in (10, 20, 30)]
    profiles = [rng.sample(genre, 4) for genre in genres for _ in range(15)]
    tables = write_profile_tables(tmp_path, [*profiles, [10, 20], [21, 31], [99]])
    actual = catalogue.item_communities(spark, tables).drop("inside_share")
    assert_rows(
        actual,
        [(item, genre[0], 6) for genre in genres for item in genre] + [(99, 99, 1)],
    )


def test_community_detection_runs_until_modularity_stops_improving(
    spark, tmp_path, caplog
):
    rng = random.Random(5)
    profiles = [
        [start, *(start + rng.randrange(25) for _ in range(2))]
        for start in [*range(150)] * 4
    ]
    with caplog.at_level("INFO", communities.__name__):
        final_modularity = validate_and_compute_modularity(
            spark, write_profile_tables(tmp_path, profiles)
        )
    sweeps = [
        record.args for record in caplog.records if record.name == communities.__name__
    ]
    assert max(sweep for _, sweep, _ in sweeps) > 6 and final_modularity > 0.55
    assert final_modularity == pytest.approx(
        max(modularity for _, _, modularity in sweeps)
    )


def validate_and_compute_modularity(spark, tables):
    user_items = brute_force.grouped(brute_force.prefs(tables))
    rows = collect_sorted(catalogue.item_communities(spark, tables))
    assert sorted(row[0] for row in rows) == sorted(set().union(*user_items.values()))
    labels = {item: community for item, community, _, _ in rows}
    members = brute_force.grouped(
        (community, item) for item, community in labels.items()
    )
    degree, internal_degree = Counter(), Counter()
    for (a, b), n in brute_force.count_pairs(user_items.values()).items():
        for item in (a, b):
            degree[item] += n
            internal_degree[item] += n * (labels[a] == labels[b])
    for item, community, n_items, share in rows:
        assert (community, n_items) == (
            min(members[community]),
            len(members[community]),
        )
        assert (
            math.isclose(share, internal_degree[item] / degree[item])
            if degree[item]
            else share is None
        )
    volumes = [
        sum(degree[item] for item in items) / degree.total()
        for items in members.values()
    ]
    return internal_degree.total() / degree.total() - sum(
        volume**2 for volume in volumes
    )


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_community_modularity_exceeds_random_baseline(spark, request, tables):
    assert (
        validate_and_compute_modularity(spark, request.getfixturevalue(tables)) > 0.05
    )
