"""Tests that streaming results are consistent across restarts, batching and arrival order."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pairwell import Support
from pairwell.plans import streams
from pairwell.scale.limits import BROADCAST_BYTES, COMPACT_EVERY
from pairwell.streaming import baskets, ratings
from pairwell.streaming.replay import replay
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import write_lines, write_table
from tests.sessions import executed_plans, pinned_rows, settings

EXPECTED_SQL_BY_JOB = {
    "ratings-ingest": streams.STREAM_RATINGS_INGEST_SQL,
    "rating-changes": streams.STREAM_RATING_CHANGES_SQL,
    "cooccurrence": streams.STREAM_COOCCURRENCE_SQL,
    "predictions": streams.STREAM_PREDICTIONS_SQL,
    "top-lists": streams.STREAM_TOP_RECOMMENDATIONS_SQL,
    "weekly-activity": streams.STREAM_WEEKLY_ITEM_ACTIVITY_SQL,
    "frequent-items": streams.STREAM_FREQUENT_ITEMS_SQL,
    "watched-support": streams.STREAM_WATCHED_SUPPORT_SQL,
    "recent-itemsets": streams.STREAM_RECENT_ITEMSETS_SQL,
}


def land_and_process(job, landing_dir, rows):
    """Write a new file to the landing directory, process pending input and return the result."""
    path = landing_dir / f"delivery-{len(list(landing_dir.glob('*')))}"
    if isinstance(rows[0], str):
        write_lines(path, rows)
    else:
        write_table(path, job.reads, rows)
    return job.catch_up(job.watch(str(landing_dir), files_per_batch=1))


@pytest.mark.parametrize("name", streams.LIVE_JOBS)
def test_recovers_from_failure_between_batch_write_and_commit(
    spark, odd_tables, tmp_path, tight_limits, name
):
    failing_job = streams.LIVE_JOBS[name](spark, str(tmp_path), odd_tables)
    write_batch = failing_job.apply

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    failing_job.apply = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replay(failing_job, odd_tables, batches=4)
    restarted_job = streams.LIVE_JOBS[name](spark, str(tmp_path), odd_tables)
    assert_matches_sql(
        replay(restarted_job, odd_tables, batches=1),
        EXPECTED_SQL_BY_JOB[name],
        odd_tables,
    )


def test_counts_duplicate_lines_and_quarantines_invalid_lines_once(spark, tmp_path):
    job = ratings.LineIngest(spark, str(tmp_path / "job"))
    # The invalid line is synthetic.
    land_and_process(job, tmp_path / "in", ["1,2,3", "1,2,3", "oops"])
    assert_rows(land_and_process(job, tmp_path / "in", ["1::2::2.5"]), [(1, 2, 3.0, 3)])
    assert_rows(job.quarantine.read(), [("delivery-0", "oops", "too_few_fields")])


def test_stale_upsert_does_not_restore_deleted_rating(spark, tmp_path):
    job = ratings.ChangeMerge(spark, str(tmp_path / "job"))
    land_and_process(
        job, tmp_path / "in", [(1, "delete", 5, 6, None, datetime(2025, 1, 9))]
    )
    result_df = land_and_process(
        job, tmp_path / "in", [(2, "upsert", 5, 6, 4.0, datetime(2025, 1, 8))]
    )
    assert_rows(result_df, [(5, 6, None, True, 1)])


def test_item_becomes_frequent_again_after_dropping_below_min_support(spark, tmp_path):
    job = baskets.LiveFrequentItems(spark, str(tmp_path / "job"), Support(0.6))
    assert_rows(
        land_and_process(job, tmp_path / "in", ["T a b", "T a a"]), [("a", 2, 1.0)]
    )
    assert_rows(
        land_and_process(job, tmp_path / "in", ["T b", "T b"]), [("b", 3, 0.75)]
    )
    assert_rows(
        land_and_process(job, tmp_path / "in", ["T a"]), [("a", 3, 0.6), ("b", 3, 0.6)]
    )


def test_baskets_outside_window_are_evicted(spark, tmp_path):
    def make_basket(item_code, day):
        return "B", [item_code], 1, datetime(2024, 1, day), datetime(2024, 2, 1)

    job = baskets.RecentItemsets(spark, str(tmp_path / "job"), Support(0.5), days=3)
    land_and_process(
        job, tmp_path / "in", [make_basket("old", 2), make_basket("edge", 3)]
    )
    result_df = land_and_process(
        job, tmp_path / "in", [make_basket("new", 5), make_basket("too late", 1)]
    )
    assert_rows(result_df, [(["edge"], 1, 1, 0.5), (["new"], 1, 1, 0.5)])
    assert job.window.read().count() == 2


def test_window_is_written_incrementally_and_expired_baskets_are_purged(
    spark, tmp_path
):
    def read_window_files():
        return spark.read.parquet(*map(str, tmp_path.glob("job/window/*"))).drop("day")

    job = baskets.RecentItemsets(spark, str(tmp_path / "job"), Support(0.5), days=3)
    for item_code, day in (("old", 1), ("edge", 2), ("new", 4), ("newer", 4)):
        land_and_process(
            job,
            tmp_path / "in",
            [("B", [item_code], 1, *[datetime(2024, 1, day)] * 2)] * 5,
        )
        if item_code == "edge":
            assert_rows(read_window_files(), [(["old"], 5, 0), (["edge"], 5, 1)])
    assert_rows(
        read_window_files(), [(["edge"], 5, 2), (["new"], 5, 2), (["newer"], 5, 3)]
    )


def test_prediction_request_pushes_down_user_and_item_filters(spark, tmp_path):
    ratings_df = spark.range(3000).selectExpr(
        "id div 5 AS user_id", "id % 200 AS item_id", "3D AS pref"
    )
    job = ratings.LivePredictions(spark, str(tmp_path), ratings_df)
    request_df = spark.createDataFrame([(7, 11)], "user_id bigint, item_id bigint")
    with settings(spark, {BROADCAST_BYTES.key: "1000"}), executed_plans(spark) as plans:
        with pinned_rows(spark) as row_counts:
            job.apply(request_df, 0)
    assert max(row_counts) == 5
    assert "EqualTo(user_id,7)" in "".join(plans) and "EqualTo(other_id,11)" in "".join(
        plans
    )


@pytest.mark.parametrize(
    "name, table, pushed",
    [
        ("cooccurrence", "history", "EqualTo(user_id,1006)"),
        ("top-lists", "history", "EqualTo(user_id,1006)"),
        ("weekly-activity", "events", "EqualTo(day,6)"),
    ],
)
def test_state_is_compacted_and_filters_are_pushed_down_across_restarts(
    spark, odd_tables, tmp_path, name, table, pushed
):
    with settings(
        spark, {COMPACT_EVERY.key: "2", "spark.sql.maxMetadataStringLength": "1000"}
    ):
        for batch_id in range(7):
            job = streams.LIVE_JOBS[name](spark, str(tmp_path), odd_tables)
            batch_df = spark.sql(
                f"SELECT {1000 + batch_id}L user_id, 10L item_id, 4D pref,"
                f" timestamp_ntz'1970-01-0{1 + batch_id}' rated_at, rated_at received_at"
            )
            with executed_plans(spark) as plans:
                job.apply(job.prepare(batch_df), batch_id)
    assert (
        len({path.split("/")[-2] for path in getattr(job, table).read().inputFiles()})
        == 3
    )
    assert pushed in "".join(plans)
    assert str(tmp_path / table / "delta-0000000000") in job.leftovers()


def test_deduplicates_redelivered_ratings_and_stores_late_arrivals_separately(
    spark, tmp_path
):
    sunday = datetime(2024, 3, 10, 23)

    def make_rating(user, pref, delay_hours):
        return user, 9, pref, sunday, sunday + timedelta(hours=delay_hours)

    job = ratings.WeeklyActivity(spark, str(tmp_path / "job"))
    land_and_process(
        job, tmp_path / "in", [make_rating(1, 4.0, 0), make_rating(3, 1.0, 169)]
    )
    result_df = land_and_process(
        job, tmp_path / "in", [make_rating(1, 4.0, 100), make_rating(2, 3.0, 168)]
    )
    assert_rows(result_df, [(9, date(2024, 3, 4), 2, 3.5)])
    assert_rows(job.late.read(), [make_rating(3, 1.0, 169)])
