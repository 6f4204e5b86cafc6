"""Test itemset mining against brute force and FP-growth, plus support thresholds and text output."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import sort_array

from pairwell import Support, frequent_itemsets, to_basket
from pairwell.functions.itemsets import format_itemset_line
from pairwell.operators.itemsets import reports
from pairwell.operators.itemsets.fp_growth import fp_growth_itemsets
from pairwell.operators.itemsets.sequences import frequent_sequences
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted
from tests.sessions import executed_plans


def make_baskets_df(spark, item_lists):
    df = spark.createDataFrame(zip(item_lists), "codes array<string>")
    return df.select(to_basket("codes").alias("items"))


def random_item_lists(seed, n_items, density, count=40):
    rng = random.Random(seed)
    item_lists = [
        [f"i{n}" for n in range(n_items) if rng.random() < density]
        for _ in range(count)
    ]
    return [*item_lists, item_lists[0] * 2, [None, "i0"], [], None]


def expected_itemsets(item_lists, min_count, max_size=8):
    baskets = [set(codes or []) - {None} for codes in item_lists]
    counts = brute_force.count_frequent_itemsets(baskets, min_count, max_size)
    return [
        (list(items), len(items), freq, freq / len(baskets))
        for items, freq in counts.items()
    ]


@pytest.mark.parametrize("items, density, share", [(10, 0.95, 0.4), (25, 0.25, 0.06)])
def test_frequent_itemsets_match_brute_force(spark, any_limits, items, density, share):
    item_lists = random_item_lists(1, items, density)
    support = Support(share)
    expected = expected_itemsets(item_lists, support.min_count(len(item_lists)))
    assert_rows(
        frequent_itemsets(make_baskets_df(spark, item_lists), support), expected
    )


@pytest.mark.parametrize("mine", [frequent_itemsets, fp_growth_itemsets])
@pytest.mark.parametrize("max_size", [1, 3, 10])
def test_max_itemset_size_is_configurable(spark, mine, max_size):
    item_lists = random_item_lists(2, 10, 0.97)
    actual = mine(make_baskets_df(spark, item_lists), Support(at_least=25), max_size)
    assert_rows(actual, expected_itemsets(item_lists, 25, max_size))


def test_fp_growth_stops_at_max_size(spark):
    baskets = make_baskets_df(spark, [[f"i{n}" for n in range(32)]] * 10)
    assert (
        fp_growth_itemsets(baskets, Support(1.0), max_size=3).count() == 32 + 496 + 4960
    )


def test_fp_growth_uses_multiple_partitions_at_low_support(spark, tight_limits):
    item_lists = random_item_lists(6, 12, 0.3, count=300)
    with executed_plans(spark) as plans:
        actual = fp_growth_itemsets(
            make_baskets_df(spark, item_lists), Support(at_least=10)
        )
        assert_rows(actual, expected_itemsets(item_lists, 10))
    assert not any("FlatMapGroups" in plan for plan in plans)
    partition_counts = re.findall(
        r"hashpartitioning\(row_id#\w+, (\d+)\)", "".join(plans)
    )
    assert int(partition_counts[0]) > 1


def test_sharded_fp_growth_matches_mllib(spark, tight_limits):
    item_lists = (
        random_item_lists(5, 9, 0.5, count=1200) + [["i1", "i2", "i3", "hot"]] * 600
    )
    baskets = make_baskets_df(spark, item_lists)
    mllib_itemsets = FPGrowth(minSupport=0.15).fit(baskets).freqItemsets
    actual = fp_growth_itemsets(baskets, Support(0.15)).select("itemset", "freq")
    assert_rows(
        actual, collect_sorted(mllib_itemsets.select(sort_array("items"), "freq"))
    )


@pytest.mark.parametrize("count", [1, 6, 40, 500])
def test_top_itemsets_match_brute_force(spark, count):
    # The most frequent items never co-occur, so the top pairs consist of less frequent items.
    item_lists = random_item_lists(3, 6, 0.5, 12) + [
        [f"alone{n % 30}"] for n in range(450)
    ]
    ranked = sorted(
        (-freq, k, items)
        for items, k, freq, _ in expected_itemsets(item_lists, 1)
        if k > 1
    )
    expected = [
        (rank, items, k, -neg_freq)
        for rank, (neg_freq, k, items) in enumerate(ranked, 1)
    ]
    assert_rows(
        reports.most_frequent(make_baskets_df(spark, item_lists), count),
        expected[:count],
    )


def test_sequences_with_tied_timestamps_and_duplicate_histories_match_brute_force(
    spark,
):
    rng = random.Random(4)
    histories = [
        [(rng.randrange(5), item) for item in rng.sample(range(9), 7)]
        for _ in range(25)
    ]
    histories += [[(start + step, 8 - step) for step in range(5)] for start in range(5)]
    counts = Counter(
        tuple(item for _, item in subsequence)
        for events in histories
        for size in range(2, 6)
        for subsequence in combinations(sorted(events), size)
        if all(earlier[0] < later[0] for earlier, later in pairwise(subsequence))
    )
    rows = [
        (user, item, timestamp)
        for user, events in enumerate(histories)
        for timestamp, item in events
    ]
    events = spark.createDataFrame(rows, "user_id int, item_id int, at int")
    expected = [
        (list(sequence), len(sequence), n, n / 30)
        for sequence, n in counts.items()
        if n >= 5
    ]
    assert max(size for _, size, _, _ in expected) > 2
    assert_rows(frequent_sequences(events, Support(at_least=5)), expected)


@pytest.mark.parametrize(
    "share, at_least, n, min_count",
    [(0.85, 1, 7, 6), (0.85, 1, 20, 17), (0.07, 1, 100, 7), (0.1, 5, 9, 5)],
)
def test_support_thresholds_are_exact(spark, share, at_least, n, min_count):
    support = Support(share, at_least)
    assert support.min_count(n) == min_count
    counts = spark.range(n + 1).selectExpr("id AS freq", f"{n} AS n")
    assert min(collect_sorted(counts.where(support.is_met()))) == (min_count, n)


@pytest.mark.parametrize("arguments", [(-0.1,), (85,), (0.5, 0)])
def test_rejects_invalid_support_thresholds(arguments):
    with pytest.raises(ValueError):
        Support(*arguments)


def test_itemset_lines_use_full_precision_decimal_notation(spark):
    rows = [(["a", "b"], 1.0), (["c"], 6 / 7), (["", "d"], 1 / 30000)]
    itemsets = spark.createDataFrame(rows, "itemset array<string>, support double")
    lines = ["a,b:1.0", "c:0.8571428571428571", ",d:0.000033333333333333335"]
    assert_rows(itemsets.select(format_itemset_line()), list(zip(lines)))
