"""Tests for parsing rating and transaction lines. The malformed lines are synthetic."""

import pytest

from pairwell.operators import parsing
from pairwell.plans import ingest
from pairwell.sources.text import read_numbered_lines
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted
from tests.made_up import write_lines
from tests.sessions import settings

VALID_RATINGS = {
    "1::10::5::978300760": (1, 10, 5.0),
    "2\t20\t2.5": (2, 20, 2.5),
    "3,30::4\tnote, with more": (3, 30, 4.0),
    "007,+8, -.5 ": (7, 8, -0.5),
    "-9223372036854775808,9223372036854775807,7.": (-(2**63), 2**63 - 1, 7.0),
    f"{'0' * 30}1,2,40e-1": (1, 2, 4.0),
}
INVALID_RATINGS = {
    "blank": ["", "   "],
    "too_few_fields": ["1::10", "1;10;5", "\t", "# a comment"],
    "bad_user": [
        "x::10::5",
        " 1,2,3",
        "1.0,2,3",
        "٣,2,3",
        '"1",2,3',
        f"{2**63},2,3",
        ",,",
    ],
    "bad_item": ["1,,3", "1:::2::3", "1,2 ,3", "1,1e3,3"],
    "bad_pref": [
        "1::10::",
        "1,2,NaN",
        "1,2,Infinity",
        "1,2,1e999",
        "1,2,4d",
        "1,2,0x1p2",
        "1,2,.",
    ],
}
TRANSACTIONS = {
    "T1 b a": ("T1", ["b", "a"], ["b", "a"]),
    "T1 a b  ": ("T1", ["a", "b"], ["a", "b"]),
    "T a  b": ("T", ["a", "", "b"], ["a", "", "b"]),
    "T1 a a B": ("T1", ["a", "a", "B"], ["a", "B"]),
    " a b\tc": ("", ["a", "b\tc"], ["a", "b\tc"]),
    "T9": ("T9", [], []),
    "": ("", [], []),
}


def make_lines_df(spark, lines):
    return spark.createDataFrame(zip(lines), "raw_line string")


def test_parses_valid_rating_lines(spark):
    parsed_df = parsing.parse_rating_lines(make_lines_df(spark, VALID_RATINGS))
    assert_rows(
        parsed_df, [(line, *values, "ok") for line, values in VALID_RATINGS.items()]
    )


def test_invalid_rating_lines_report_first_error(spark):
    expected = [
        (line, status) for status, lines in INVALID_RATINGS.items() for line in lines
    ]
    parsed_df = parsing.parse_rating_lines(
        make_lines_df(spark, [line for line, _ in expected])
    )
    assert_rows(parsed_df.select("raw_line", "status"), expected)


def test_parses_transaction_lines(spark):
    parsed_df = parsing.parse_transaction_lines(make_lines_df(spark, TRANSACTIONS))
    assert_rows(parsed_df, list(TRANSACTIONS.values()))


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    files = {
        "a.txt": [f"a{n}" for n in range(300)],
        "b.txt": [],
        "c.txt": ["same", "", "same"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    ordered_lines = [(name, line) for name, lines in files.items() for line in lines]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert_rows(
        numbered_df, [(line_id, *line) for line_id, line in enumerate(ordered_lines, 1)]
    )


def test_every_line_is_loaded_or_quarantined(spark, odd_tables, tmp_path):
    for _ in range(2):
        ratings_df = ingest.ratings_ingest(spark, odd_tables, str(tmp_path))
    loaded_ids = [line_id for line_id, *_ in collect_sorted(ratings_df)]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    lines = [
        tuple(row.values())
        for row in brute_force.read_table_rows(odd_tables, "rating_lines")
    ]
    assert len(set(loaded_ids)) == len(loaded_ids)
    assert_rows(
        quarantine_df.drop("reason"),
        [line for line in lines if line[0] not in loaded_ids],
    )
    assert {row.reason for row in quarantine_df.collect()} == set(INVALID_RATINGS)


def test_strict_ingest_fails_before_writing(spark, odd_tables, tmp_path):
    with pytest.raises(parsing.InvalidLinesError):
        ingest.ratings_ingest(spark, odd_tables, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
