"""Tests for correctness and partition balance of the helpers for large and skewed tables."""

from collections import Counter
from itertools import accumulate, combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, spark_partition_id

from pairwell.scale import limits
from pairwell.scale.clustering import filter_by_keys
from pairwell.scale.joins import (
    many_to_many_join,
    lookup_join,
    repeated_lookup,
    tiered_lookup_join,
)
from pairwell.scale.pairs import (
    count_basket_pairs,
    generate_group_pairs,
    deduplicate_baskets,
)
from pairwell.scale.pinning import pin, step_tables
from pairwell.scale.ranking import top_n_per_group, with_running_total
from pairwell.sources.folders import list_folder, ensure_checkpoint_root
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted
from tests.sessions import executed_plans, settings


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return skewed rows: 50% are exact duplicates with key 0, and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id % 70 END AS key"
    return spark.range(6000).selectExpr(key_expr, "if(id % 2 = 0, 0, id) AS value")


@pytest.fixture
def labels(spark):
    return spark.range(60).selectExpr(
        "id AS key", "if(id = 0, 3000, 30 + id) AS demand"
    )


@pytest.fixture(params=["checkpoint", "table"])
def store(spark, request):
    with step_tables(spark) as pin_step:
        yield pin if request.param == "checkpoint" else pin_step


def test_step_tables_retains_one_table_and_cleans_up_on_exit(spark):
    def list_step_tables():
        return [
            name
            for name in list_folder(spark, ensure_checkpoint_root(spark))
            if name.startswith("step-")
        ]

    state_df = spark.range(3)
    with step_tables(spark) as pin_step:
        for _ in range(3):
            state_df = pin_step(state_df.selectExpr("id + 1 AS id")).frame
            assert len(list_step_tables()) == 1
        assert_rows(state_df, [(3,), (4,), (5,)])
    assert not list_step_tables()


def test_pinning_reports_row_count_size_and_metrics(spark, store):
    rows = [(1, "é" * 500, [("abc", [1.0, 2.0])]), (2, None, None)]
    schema = (
        "id int, text string, parts array<struct<name: string, values: array<double>>>"
    )
    pinned = store(spark.createDataFrame(rows, schema), top=F.max("id"))
    assert (pinned.rows, pinned.frame.count(), pinned.metrics) == (2, 2, {"top": 2})
    assert 1020 < pinned.bytes < 1300
    with settings(spark, {limits.BROADCAST_BYTES.key: "1000"}):
        assert not pinned.fits_broadcast


def test_pinning_empty_dataframe_reports_zero_size(spark):
    pinned = pin(spark.range(5).where("id > 9"))
    assert (pinned.rows, pinned.bytes) == (0, 0)


def test_task_count_scales_with_workload_within_bounds(spark):
    counts = [limits.task_count(spark, 10**power) for power in range(14)]
    assert counts == sorted(counts) and counts[0] == 1 and counts[-1] == counts[-2] > 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(skewed, labels, any_limits, how):
    assert_rows(
        lookup_join(skewed, labels, ["key"], how),
        collect_sorted(skewed.join(labels, "key", how)),
    )


def test_lookup_join_distributes_hot_key_across_partitions(
    skewed, labels, tight_limits
):
    assert max_partition_fraction(lookup_join(skewed, labels, ["key"], "left")) < 0.25


def test_tiered_lookup_join_matches_builtin_join(skewed, labels, any_limits):
    joined_df = tiered_lookup_join(skewed, pin(labels), ["key"], "demand")
    assert_rows(joined_df, collect_sorted(skewed.join(labels, "key")))


@pytest.mark.parametrize("keys", [0, 1, 35])
def test_filter_by_keys_matches_semi_join(spark, skewed, any_limits, keys):
    keys_df = spark.range(keys).selectExpr(
        "if(id = 1, -9223372036854775808, 2 * id) AS key"
    )
    assert_rows(
        filter_by_keys(skewed, pin(keys_df)),
        collect_sorted(skewed.join(keys_df, "key", "left_semi")),
    )


def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark, tight_limits):
    left_df = spark.range(200).selectExpr(
        "if(id < 120, 0, nullif(id % 30, 1)) AS key", "id AS a"
    )
    right_df = spark.range(150).selectExpr(
        "if(id < 90, 0, nullif(id % 40, 1)) AS key", "id % 7 AS b"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert_rows(joined_df, collect_sorted(left_df.join(right_df, "key")))
    assert max_partition_fraction(joined_df) < 0.2


def test_many_to_many_join_distributes_key_with_few_wide_rows(
    spark, labels, tight_limits
):
    wide_df = spark.range(40).selectExpr(
        "0L AS key", "sequence(id, id + 2000) AS entries"
    )
    narrow_df = spark.range(3000).selectExpr(
        "1 + id % 59 AS key", "array(id) AS entries"
    )
    joined_df = many_to_many_join(wide_df.union(narrow_df), labels, ["key"])
    assert max_partition_fraction(joined_df.select(explode("entries"))) < 0.25


def test_repeated_lookup_shuffles_edges_once(spark, skewed, labels, any_limits):
    expected = collect_sorted(skewed.join(labels, "key"))
    with repeated_lookup(pin(skewed), "key", "value", sources=60) as join:
        with executed_plans(spark) as plans:
            assert_rows(join(labels), expected)
    assert "InMemoryTableScan" in plans[-1]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("diagonal", [False, True])
def test_generates_each_pair_once_per_group(spark, any_limits, diagonal):
    groups = [range(30), range(25, 34), range(3), [5]]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    members = pin(spark.createDataFrame(rows, "owner int, member int"))
    pairs = [
        pair for group in groups for pair in combinations_with_replacement(group, 2)
    ]
    expected = [(low, high) for low, high in pairs if diagonal or low < high]
    assert_rows(
        generate_group_pairs(members, "owner", col("member"), diagonal), expected
    )


def test_large_group_pairs_are_distributed_across_partitions(spark, tight_limits):
    members = pin(spark.range(120).selectExpr("1 AS owner", "id AS member"))
    assert (
        max_partition_fraction(generate_group_pairs(members, "owner", col("member")))
        < 0.15
    )


def test_counts_pairs_in_large_duplicate_and_empty_baskets(spark, any_limits):
    baskets = [
        list(range(13)),
        list(range(13)),
        list(range(4, 12)),
        [1, 2, 3, 4],
        [7],
        [],
    ]
    deduplicated = deduplicate_baskets(
        spark.createDataFrame(zip(baskets), "items array<int>")
    )
    expected = [
        (*pair, freq) for pair, freq in brute_force.count_pairs(baskets).items()
    ]
    assert_rows(count_basket_pairs(deduplicated), expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, skewed):
    with executed_plans(spark) as plans:
        top_rows = collect_sorted(top_n_per_group(skewed, ["key"], [desc("value")], 3))
    assert set(Counter(key for key, _, _ in top_rows).values()) == {3}
    assert "row_number(), 3, Partial" in plans[-1]


def test_running_total_spans_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_total(
            spark.range(300), [desc("id")], col("id") * 2**30, "total"
        )
    ids = range(299, -1, -1)
    assert_rows(totals_df, list(zip(ids, accumulate(row_id * 2**30 for row_id in ids))))
