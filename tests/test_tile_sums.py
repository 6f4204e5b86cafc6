"""Tests for the NumPy tile kernels against pure-Python references, using generated tiles."""

import math
import tracemalloc
from collections import Counter, defaultdict
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from pairwell.functions.ratings import TIE_TOLERANCE
from pairwell.operators.recommender import tile_sums
from pairwell.operators.recommender.tile_sums import TopKSpec, answer_tile, sum_tile


def entries_strategy(*values):
    return st.dictionaries(st.integers(-5, 20), st.sampled_from(values), min_size=1)


# One row per rated item: (prefs by user, co-occurrence counts by target item).
ROWS = st.lists(
    st.tuples(
        entries_strategy(-1.0, 0.0, 0.5, 3.0, 5.0, 4096.0),
        entries_strategy(1.0, 2.0, 9.0, 2.0**35, -1e40),
    ),
    min_size=1,
    max_size=6,
)
# These overrides make small tiles exercise chunking and every multiplication strategy.
TUNINGS = st.fixed_dictionaries(
    {
        "_STEP_PRODUCTS": st.sampled_from([3, 40, 10**6]),
        "_ROOM_PER_PRODUCT": st.sampled_from([0, 100]),
        "_DENSE_SPEEDUP": st.sampled_from([0, 1000]),
    }
)


def run_sum_tile(rows, shortlist, tuning):
    columns = ["users", "prefs", "targets", "counts"]
    tile_rows = [
        ([*prefs], [*prefs.values()], [*cells], [*cells.values()])
        for prefs, cells in rows
    ]
    tile = pa.Table.from_pylist([dict(zip(columns, row)) for row in tile_rows])
    with patch.multiple(tile_sums, **tuning):
        batches = sum_tile(pa.Table.from_batches(tile.to_batches(2)), shortlist)
        return [row for batch in batches for row in batch.to_pylist()]


def reference_sums(rows):
    """Return sorted ``(user, item, weighted_sum, weight)`` tuples with positive weight."""
    sums, weights = Counter(), Counter()
    for prefs, cells in rows:
        for user, pref in prefs.items():
            for item, n in cells.items():
                sums[user, item] += n * pref
                weights[user, item] += n
    return sorted(
        (*pair, sums[pair], weight) for pair, weight in weights.items() if weight > 0
    )


@settings(deadline=None, database=None)
@given(ROWS, TUNINGS)
def test_sum_tile_matches_reference(rows, tuning):
    actual = sorted(tuple(row.values()) for row in run_sum_tile(rows, None, tuning))
    assert actual == [(*row, 1) for row in reference_sums(rows)]


@settings(deadline=None, database=None, max_examples=200)
@given(ROWS, TUNINGS, st.sampled_from(["user_id", "item_id"]), st.sampled_from([1, 3]))
def test_top_k_retains_top_rows_and_counts_all_candidates(rows, tuning, group_col, k):
    entries_by_key = defaultdict(list)
    for user, item, total, weight in reference_sums(rows):
        half_stars = math.ceil(
            math.floor(total / weight * 10 + (0.5 + TIE_TOLERANCE)) / 5
        )
        entry = (-half_stars, -weight, (user, item, total, weight))
        entries_by_key[user if group_col == "user_id" else item].append(entry)
    expected = {
        row for entries in entries_by_key.values() for _, _, row in sorted(entries)[:k]
    }

    top_k_rows = run_sum_tile(rows, TopKSpec(group_col, k, TIE_TOLERANCE), tuning)
    actual = {tuple(row.values())[:4] for row in top_k_rows}
    assert len(actual) == len(top_k_rows)
    assert expected <= actual <= set(reference_sums(rows))
    candidate_counts = Counter()
    for row in top_k_rows:
        candidate_counts[row[group_col]] += row["candidates"]
    assert candidate_counts == {
        key: len(entries) for key, entries in entries_by_key.items()
    }


def test_users_with_equal_weights_and_sums_are_contiguous():
    rows = [
        (
            {user: 1.0 + user % 2 for user in range(60) if user % 3 >= item},
            {7: 10.0**item},
        )
        for item in range(3)
    ]
    actual = run_sum_tile(rows, None, {"_STEP_PRODUCTS": 40})
    assert sorted(tuple(row.values())[:4] for row in actual) == reference_sums(rows)
    for column, distinct_count in (("weight", 3), ("weighted_sum", 6)):
        assert len(list(groupby(row[column] for row in actual))) == distinct_count


def long_profile_peak_bytes_per_cell(shortlist):
    """Return peak traced bytes per matrix cell when one user rates all items and another one."""
    num_items = 1200
    row = {"targets": list(range(num_items)), "counts": [1.0] * num_items}
    raters = [[1, 2], *[[2]] * (num_items - 1)]
    rows = [{"users": users, "prefs": [3.0] * len(users), **row} for users in raters]
    tile = pa.Table.from_pylist(rows)
    tracemalloc.start()
    try:
        sums = pa.Table.from_batches(sum_tile(tile, shortlist))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert Counter(sums["weighted_sum"].to_pylist()) == {
        3.0: num_items,
        3.0 * num_items: num_items,
    }
    return peak_bytes / num_items**2


def test_summing_long_profile_does_not_copy_matrix():
    assert long_profile_peak_bytes_per_cell(None) < 8


def test_per_item_top_k_of_long_profile_does_not_copy_matrix():
    assert long_profile_peak_bytes_per_cell(TopKSpec("item_id", 2, TIE_TOLERANCE)) < 8


def test_top_k_memory_is_bounded_for_many_tied_users():
    num_users, num_items = 3000, 1000
    raters = {"users": list(range(num_users)), "prefs": [3.0] * num_users}
    cells = {"targets": list(range(num_items)), "counts": [1.0] * num_items}
    tile = pa.Table.from_pylist([raters | cells] * 4)
    row_count = 0
    candidate_counts = np.zeros(num_items)
    tracemalloc.start()
    try:
        for batch in sum_tile(tile, TopKSpec("item_id", 100, TIE_TOLERANCE)):
            row_count += len(batch)
            candidate_counts += np.bincount(
                batch["item_id"], batch["candidates"], num_items
            )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row_count == num_users * num_items and set(candidate_counts) == {num_users}
    assert peak_bytes < 70_000_000


def make_single_item_tile(users, num_items):
    """Build a tile in which all users rate the same single item with the same pref."""
    raters = {"users": list(range(users))[::-1], "prefs": [3.0] * users}
    return pa.Table.from_pylist(
        [raters | {"targets": list(range(num_items)), "counts": [1.0] * num_items}]
    )


def test_top_k_memory_is_bounded_for_single_rating_users():
    tile = make_single_item_tile(15_000, 200)
    tracemalloc.start()
    try:
        row_count = sum(
            map(len, sum_tile(tile, TopKSpec("item_id", 100, TIE_TOLERANCE)))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row_count == 15_000 * 200
    assert peak_bytes < 40_000_000


def test_tiebreaker_limits_tied_users_to_k_per_item():
    top_k_spec = TopKSpec("item_id", 3, TIE_TOLERANCE, then_by="user_id")
    actual = pa.Table.from_batches(
        sum_tile(make_single_item_tile(5000, 200), top_k_spec)
    )
    assert Counter(actual["user_id"].to_pylist()) == {0: 200, 1: 200, 2: 200}
    assert set(np.bincount(actual["item_id"], actual["candidates"])) == {5000}


@settings(deadline=None, database=None, max_examples=300)
@given(
    ROWS,
    TUNINGS,
    st.permutations(["user_id", "item_id"]),
    st.sampled_from([1, 3]),
    st.sampled_from([7, 60, 10**6]),
)
def test_tiebreaker_retains_top_rows_and_counts_all_candidates(
    rows, tuning, columns, k, max_rows
):
    group_col, tiebreaker_col = columns
    entries_by_key = defaultdict(list)
    for user, item, total, weight in reference_sums(rows):
        half_stars = math.ceil(
            math.floor(total / weight * 10 + (0.5 + TIE_TOLERANCE)) / 5
        )
        entry = (-half_stars, -weight, (user, item, total, weight))
        entries_by_key[user if group_col == "user_id" else item].append(entry)
    expected = {
        row for entries in entries_by_key.values() for _, _, row in sorted(entries)[:k]
    }

    top_k_spec = TopKSpec(group_col, k, TIE_TOLERANCE, tiebreaker_col)
    top_k_rows = run_sum_tile(rows, top_k_spec, tuning | {"_SHORTLIST_ROWS": max_rows})
    actual = {tuple(row.values())[:4] for row in top_k_rows}
    assert len(actual) == len(top_k_rows)
    assert expected <= actual <= set(reference_sums(rows))
    candidate_counts = Counter()
    for row in top_k_rows:
        candidate_counts[row[group_col]] += row["candidates"]
    assert candidate_counts == {
        key: len(entries) for key, entries in entries_by_key.items()
    }


def test_extreme_values_do_not_cause_false_ties():
    top_k_spec = TopKSpec("user_id", 1, TIE_TOLERANCE, then_by="item_id")
    extreme_pref_rows = [({1: 4096.0}, {7: 1.0}), ({1: 8192.0}, {8: 1.0})]
    extreme_weight_rows = [({1: 3.0}, {7: 1.0, 8: 2.0}), ({1: 1.0}, {9: 2.0**62})]
    for rows in (extreme_pref_rows, extreme_weight_rows):
        assert 8 in {
            row["item_id"]
            for row in run_sum_tile(rows, top_k_spec, {"_STEP_PRODUCTS": 40})
        }


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(-5, 20),
        st.tuples(
            entries_strategy(-1.0, 0.0, 0.5, 1.0),
            entries_strategy(0.0, 1.0, 2.0, 2.0**35),
        ),
        max_size=6,
    ),
    st.dictionaries(st.integers(-5, 20), st.sets(st.integers(-5, 20), min_size=1)),
    TUNINGS,
)
def test_answer_tile_matches_reference(rows, requests, tuning):
    assume(rows or requests)
    expected = []
    for item, user in (
        (item, user) for item, users in requests.items() for user in users
    ):
        terms = [
            (rated_item, prefs[user], cells[item])
            for rated_item, (prefs, cells) in sorted(rows.items())
            if user in prefs and item in cells
        ]
        if terms:
            total = sum(pref * n for _, pref, n in terms)
            weight = sum(n for _, _, n in terms)
            own_pref = next(
                (pref for rated_item, pref, _ in terms if rated_item == item), None
            )
            top_term = max(terms, key=lambda term: term[1] * term[2])
            expected.append(
                (user, item, total, weight, len(terms), own_pref, *top_term)
            )

    ids_type = pa.list_(pa.int64())
    values_type = pa.list_(pa.float64())
    columns = ["item_id", "users", "prefs", "targets", "counts", "askers"]
    tile_rows = [
        (item, [*p], [*p.values()], [*c], [*c.values()])
        for item, (p, c) in rows.items()
    ]
    request_rows = [
        {"item_id": item, "askers": [*users]} for item, users in requests.items()
    ]
    schema = pa.schema(
        zip(
            columns,
            [pa.int64(), ids_type, values_type, ids_type, values_type, ids_type],
        )
    )
    tile = pa.Table.from_pylist(
        [*request_rows, *(dict(zip(columns, row)) for row in tile_rows)], schema
    )
    with patch.multiple(tile_sums, **tuning):
        batches = answer_tile(pa.Table.from_batches(tile.to_batches(2)))
        actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert sorted(actual) == sorted(expected)
