"""Tests for output directories and versioned tables, including reruns and failed writes."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from pairwell.plans import basket_patterns, streams, text_jobs
from pairwell.sources import folders
from pairwell.sources.sinks import overwrite_table, write_raw_lines
from pairwell.sources.tables import read_table
from pairwell.sources.text import read_lines
from pairwell.sources.versioned import (
    VersionedTable,
    merge_latest_by_key,
    merge_sum_by_key,
)
from tests.comparing import assert_rows
from tests.made_up import write_lines, write_tables

SCHEMA = "key string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda **amounts: spark.createDataFrame(list(amounts.items()), SCHEMA)


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert folders.new_temp_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.ensure_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_overwrite_table_replaces_all_partitions(rows, tmp_path):
    overwrite_table(rows(a=1, b=2), str(tmp_path), partition_by=["key"])
    assert_rows(
        overwrite_table(rows(c=3), str(tmp_path), partition_by=["key"]), [("c", 3)]
    )


def test_overwrite_table_rejects_directory_with_unrelated_files(rows, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        overwrite_table(rows(a=1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_saved_itemsets_are_partitioned_by_size(spark, odd_tables, tmp_path):
    basket_patterns.frequent_itemsets(spark, odd_tables, str(tmp_path), max_size=2)
    assert sorted(path.name for path in tmp_path.glob("k=*")) == ["k=1", "k=2"]


def test_append_is_idempotent_per_version(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, merge_sum_by_key("key"))
    assert table.latest() == -1 and table.read().isEmpty()
    table.append(0, rows(a=1, b=2))
    table.append(1, rows(a=10))
    table.append(1, rows(a=10))
    assert_rows(table.read(), [("a", 11), ("b", 2)])
    assert_rows(table.read(0), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("write", [VersionedTable.append, VersionedTable.replace])
def test_failed_write_preserves_previous_version(spark, rows, tmp_path, write):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, merge_latest_by_key("key"))
    table.replace(0, rows(a=1, b=2))
    failing_expr = when(col("key") == "b", raise_error("lost")).otherwise(col("amount"))
    with pytest.raises(PySparkException):
        write(table, 1, rows(a=5, b=6).withColumn("amount", failing_expr))
    assert_rows(table.read(), [("a", 1), ("b", 2)])
    write(table, 1, rows(a=5, b=6))
    assert_rows(table.read(), [("a", 5), ("b", 6)])


def test_compaction_deletes_only_versions_from_same_instance(
    spark, rows, tmp_path, tight_limits
):
    VersionedTable(spark, str(tmp_path), SCHEMA).append(0, rows(a=1))
    table = VersionedTable(spark, str(tmp_path), SCHEMA, merge_sum_by_key("key"))
    for version in range(1, 5):
        table.append(version, rows(a=1))
    assert_rows(table.read(), [("a", 5)])
    assert_rows(table.read(3), [("a", 4)])
    assert {int(path.name[-2:]) for path in tmp_path.iterdir()} == {0, 3, 4}
    assert table.superseded() == [str(tmp_path / "delta-0000000000")]
    assert table.has_history_from(3) and not table.has_history_from(0)


def test_tiered_compaction_preserves_tombstones(spark, rows, tmp_path, tight_limits):
    def open_table():
        return VersionedTable(
            spark,
            str(tmp_path),
            SCHEMA,
            merge_latest_by_key("key"),
            deleted="amount < 0",
        )

    open_table().replace(0, rows(a=0, b=0, c=0))
    for version in range(1, 7):
        open_table().append(
            version, rows(a=version, b=-1) if version == 4 else rows(a=version)
        )
    assert_rows(open_table().read(), [("a", 6), ("c", 0)])
    input_dirs = {path.split("/")[-2] for path in open_table().read().inputFiles()}
    assert input_dirs == {"full-0000000003", "run2-0000000005", "delta-0000000006"}


def test_raw_line_round_trip_preserves_leading_bom(spark, tmp_path):
    # The line with a leading byte order mark is synthetic and is invalid at any position in a file.
    lines = ["\ufeff1,10,5", "1,20,3", "2,10,4", "\ufeff\ufeff"]
    tables = write_tables(
        tmp_path, rating_lines=[(i, "f", line) for i, line in enumerate(lines)]
    )
    write_raw_lines(
        read_table(spark, tables, "rating_lines").repartition(4), str(tmp_path / "text")
    )
    assert_rows(
        read_lines(spark, str(tmp_path / "text")).select("raw_line"), list(zip(lines))
    )
    assert text_jobs.recommend_from_text(spark, tables).isEmpty()
    assert_rows(
        streams.stream_ratings_ingest(spark, tables), [(1, 20, 3.0, 1), (2, 10, 4.0, 1)]
    )


def test_read_lines_respects_min_partitions(spark, tmp_path):
    write_lines(tmp_path / "lines", ["T a"] * 30)
    lines_df = read_lines(spark, str(tmp_path), min_partitions=12)
    assert (lines_df.rdd.getNumPartitions(), lines_df.count()) == (12, 30)
