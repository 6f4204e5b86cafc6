"""Incremental updates match a full recompute, are idempotent and can resume after an interruption."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, upper

from pairwell import Support
from pairwell.operators.itemsets import mining
from pairwell.operators.itemsets.branches import narrow_branches
from pairwell.operators.itemsets.resuming import RunMismatchError, mine_resumably
from pairwell.operators.itemsets.upkeep import ItemsetStore, itemset_table
from pairwell.operators.recommender import changes
from pairwell.operators.recommender.cooccurrence import fit_model
from pairwell.operators.recommender.lists import top_lists
from pairwell.plans import basket_patterns, text_jobs, updating
from pairwell.scale.pinning import pin
from pairwell.sources.tables import read_table
from pairwell.sources.text import read_lines
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted
from tests.made_up import write_lines


def get_file_mtimes(directory, pattern):
    return {path: path.stat().st_mtime_ns for path in directory.glob(pattern)}


def test_ratings_merge_is_idempotent(spark, odd_tables, tmp_path):
    first_run_rows = collect_sorted(
        updating.ratings_merge(spark, odd_tables, str(tmp_path))
    )
    quarantine = changes.RatingStore(spark, str(tmp_path)).quarantine
    rejected = [(row.change_id, row.reason) for row in quarantine.read().collect()]
    assert {reason for _, reason in rejected} == {"missing_id", "bad_pref", "bad_op"}
    assert_rows(
        updating.ratings_merge(spark, odd_tables, str(tmp_path)), first_run_rows
    )
    assert_rows(quarantine.read().select("change_id", "reason"), rejected)


def test_cooccurrence_update_matches_full_recompute(spark, odd_tables, tmp_path):
    assert not updating.cooccurrence_update(spark, odd_tables, str(tmp_path)).isEmpty()
    assert updating.cooccurrence_update(spark, odd_tables, str(tmp_path)).isEmpty()
    refit = fit_model(pin(changes.RatingStore(spark, str(tmp_path)).ratings()))
    assert_rows(
        changes.matrix_table(spark, str(tmp_path / "matrix")).read(),
        collect_sorted(refit.frame),
    )


def test_serving_table_refresh_matches_full_recompute(spark, odd_tables, tmp_path):
    diff_df = updating.top_recommendations_refresh(spark, odd_tables, str(tmp_path))
    ratings = pin(changes.RatingStore(spark, str(tmp_path)).ratings())
    expected = collect_sorted(top_lists(ratings, fit_model(ratings)).drop("weight"))
    serving = changes.serving_table(spark, str(tmp_path / "serving"))
    assert_rows(serving.read(), expected)
    changes.apply_differences(serving, diff_df)
    assert_rows(serving.read(), expected)


def test_itemset_append_is_idempotent_and_matches_full_recompute(
    spark, odd_tables, tmp_path
):
    first_run_rows = collect_sorted(
        updating.frequent_itemsets_append(spark, odd_tables, str(tmp_path))
    )
    mtimes_before = get_file_mtimes(tmp_path, "*/*")
    assert_rows(
        updating.frequent_itemsets_append(spark, odd_tables, str(tmp_path)),
        first_run_rows,
    )
    assert get_file_mtimes(tmp_path, "*/*") == mtimes_before
    saved_df = itemset_table(spark, str(tmp_path)).read()
    assert_matches_sql(saved_df, basket_patterns.FREQUENT_ITEMSETS_SQL, odd_tables)


def make_daily_baskets(spark, batches):
    """Build a baskets DataFrame with one batch per day, starting on 2024-01-01."""
    rows = [
        (items, datetime(2024, 1, day))
        for day, batch in enumerate(batches, 1)
        for items in batch
    ]
    return spark.createDataFrame(
        rows, "items array<string>, received_at timestamp_ntz"
    ).coalesce(2)


def assert_matches_full_recompute(store, batches, support):
    baskets = [set(items) for batch in batches for items in batch]
    counts = brute_force.count_frequent_itemsets(
        baskets, support.min_count(len(baskets))
    )
    expected = [
        (list(items), len(items), freq, freq / len(baskets))
        for items, freq in counts.items()
    ]
    assert_rows(store.itemsets.read(), expected)


def test_large_batch_adds_and_drops_itemsets(spark, tmp_path):
    old_batch = [["a", "b"]] * 50 + [["b", "c", "d"]] * 35 + [[]] * 15
    new_batch = [["c", "d"]] * 45 + [["a"]] * 30 + [["e"]] * 25
    store = ItemsetStore(spark, str(tmp_path), Support(0.4))
    kept = [(["a"], 50, 80, "kept"), (["b"], 85, 85, "kept")]
    added = [(itemset, 35, 80, "added") for itemset in (["c"], ["d"], ["c", "d"])]
    dropped = [(["a", "b"], 50, 50, "dropped")]
    diff_df = store.append(
        make_daily_baskets(spark, [old_batch, new_batch]), datetime(2024, 1, 2)
    )
    assert_rows(diff_df, kept + added + dropped)
    assert_matches_full_recompute(store, [old_batch, new_batch], Support(0.4))


def test_successive_appends_match_brute_force(spark, tmp_path):
    rng, support = random.Random(1), Support(0.2)
    large_batch = [rng.sample("abcdefg", rng.randrange(6)) for _ in range(40)] + [
        list("wxyz")
    ] * 9
    batches = [large_batch, [list("wxyz")], [list("abcz")] * 25, [list("dwxy")] * 14]
    with_late_arrivals = [*batches[:3], batches[3] + [["q"]] * 30]
    for snapshot in (
        batches[:2],
        batches[:3],
        batches[:3],
        batches,
        with_late_arrivals,
    ):
        store = ItemsetStore(spark, str(tmp_path), support)
        store.append(
            pin(make_daily_baskets(spark, snapshot)).frame,
            datetime(2024, 1, len(snapshot)),
        )
        assert_matches_full_recompute(store, snapshot, support)
    with pytest.raises(ValueError, match="must start after"):
        store.append(make_daily_baskets(spark, batches), datetime(2024, 1, 2))


def test_small_batch_without_newly_frequent_itemsets_skips_history_scan(
    spark, tmp_path
):
    batches = [[["a", "b"]] * 9 + [["c"]], [["a"]], [["a", "b", "c"]]]
    store = ItemsetStore(spark, str(tmp_path), Support(0.5))
    store.append(make_daily_baskets(spark, batches[:2]), datetime(2024, 1, 2))
    guarded_items = expr(
        "if(day(received_at) < 3, raise_error('the history was read'), items)"
    )
    store.append(
        make_daily_baskets(spark, batches).withColumn("items", guarded_items),
        datetime(2024, 1, 3),
    )
    assert_matches_full_recompute(store, batches, Support(0.5))


def test_interrupted_text_mining_preserves_completed_levels(
    spark, odd_tables, tmp_path, monkeypatch
):
    def read_text_levels(directory):
        return sorted(
            (part_file.parent.name, line)
            for part_file in directory.glob("result-*/part-*")
            for line in part_file.read_text().splitlines()
        )

    def interrupt_at_level_five(branches, path_length, level, by):
        if len(level.frame.first().path) == 4:
            raise InterruptedError
        return narrow_branches(branches, path_length, level, by)

    text_jobs.frequent_itemsets_from_text(spark, odd_tables, str(tmp_path / "whole"))
    source = str(tmp_path / "whole" / "transaction_lines")
    output = tmp_path / "resumed"
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(mining, "narrow_branches", interrupt_at_level_five)
        text_jobs.mine_files(spark, source, str(output), resumable=True)
    mtimes_before = get_file_mtimes(output, "result-*/*")
    assert len(list(output.glob("result-*/_SUCCESS"))) == 4
    # Simulate partial output left by an interrupted write.
    write_lines(output / "result-5" / "part-00077", ["c1,c2"])
    text_jobs.mine_files(spark, source, str(output), min_partitions=5, resumable=True)
    assert read_text_levels(output) == read_text_levels(tmp_path / "whole")
    assert get_file_mtimes(output, "result-[1-4]/*") == mtimes_before
    with pytest.raises(RunMismatchError):
        mine_resumably(read_lines(spark, source), str(output), Support(0.85))
    with pytest.raises(FileExistsError):
        text_jobs.mine_files(spark, source, str(tmp_path / "whole"), resumable=True)


@pytest.mark.parametrize("finished", [0, 1, 2, 5])
def test_mining_resumes_from_any_completed_level(spark, odd_tables, tmp_path, finished):
    lines_df = read_table(spark, odd_tables, "transaction_lines")
    mine_resumably(lines_df, str(tmp_path), Support(0.9), finished + 1)
    # Corrupt the last level to simulate an interrupted write.
    incomplete_dir = tmp_path / f"result-{finished + 1}"
    (incomplete_dir / "_SUCCESS").unlink()
    (incomplete_dir / "part-99999.parquet").write_text("torn")
    mtimes_before = get_file_mtimes(tmp_path, f"result-[0-{finished}]/*")
    resumed_df = mine_resumably(lines_df.repartition(3), str(tmp_path), Support(0.9))
    assert_matches_sql(resumed_df, updating.FREQUENT_ITEMSETS_RESUME_SQL, odd_tables)
    assert get_file_mtimes(tmp_path, f"result-[0-{finished}]/*") == mtimes_before
    assert len(list(tmp_path.glob("result-*/_SUCCESS"))) == 8


def test_resume_rejects_changed_input_or_support(spark, odd_tables, tmp_path):
    lines_df = read_table(spark, odd_tables, "transaction_lines")
    mine_resumably(lines_df, str(tmp_path), Support(0.9), 1)
    with pytest.raises(RunMismatchError):
        mine_resumably(lines_df, str(tmp_path), Support(0.85))
    modified_df = lines_df.withColumn("raw_line", upper("raw_line"))
    with pytest.raises(RunMismatchError):
        mine_resumably(modified_df, str(tmp_path), Support(0.9))
