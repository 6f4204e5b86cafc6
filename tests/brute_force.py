"""Plain Python readers for the input tables and brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import pyarrow.parquet as pq


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def read_valid_ratings(tables_dir: str, name: str = "ratings") -> list[dict]:
    rows = read_table_rows(tables_dir, name)
    non_null_rows = [
        row for row in rows if None not in (row["user_id"], row["item_id"], row["pref"])
    ]
    return [row for row in non_null_rows if math.isfinite(row["pref"])]


def prefs(tables_dir: str, name: str = "ratings") -> dict[tuple[int, int], float]:
    """Return the maximum ``pref`` for each user and item."""
    rows = sorted(read_valid_ratings(tables_dir, name), key=lambda row: row["pref"])
    return {(row["user_id"], row["item_id"]): row["pref"] for row in rows}


def read_requests(tables_dir: str) -> set[tuple[int, int]]:
    pairs = {
        (row["user_id"], row["item_id"])
        for row in read_table_rows(tables_dir, "test_ratings")
    }
    return {pair for pair in pairs if None not in pair}


def grouped(pairs: Iterable[tuple]) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def read_baskets(tables_dir: str) -> list[set]:
    return [
        set(row["item_codes"] or []) - {None}
        for row in read_table_rows(tables_dir, "baskets")
    ]


def read_transactions(tables_dir: str) -> list[set]:
    lines = [
        row["raw_line"] for row in read_table_rows(tables_dir, "transaction_lines")
    ]
    return [set(line.rstrip(" ").split(" ")[1:]) for line in lines]


def count_pairs(groups: Iterable[set]) -> Counter:
    return Counter(pair for group in groups for pair in combinations(sorted(group), 2))


def count_frequent_itemsets(
    transactions: list[set], min_count: float, max_size: int = 8
) -> dict[tuple, int]:
    """Return support counts for the sorted itemsets in at least ``min_count`` transactions."""
    tids_by_item = grouped(
        (item, tid) for tid, items in enumerate(transactions) for item in items
    )
    frequent_items = sorted(
        item for item in tids_by_item if len(tids_by_item[item]) >= min_count
    )
    counts = {}

    def extend(itemset: tuple, tids: set, candidates: list) -> None:
        for position, item in enumerate(candidates):
            shared_tids = tids & tids_by_item[item]
            if len(shared_tids) >= min_count and len(itemset) < max_size:
                counts[*itemset, item] = len(shared_tids)
                extend((*itemset, item), shared_tids, candidates[position + 1 :])

    extend((), set(range(len(transactions))), frequent_items)
    return counts


def rmse(errors: Iterable[float]) -> float:
    squared_errors = [error**2 for error in errors]
    return math.sqrt(sum(squared_errors) / len(squared_errors))
