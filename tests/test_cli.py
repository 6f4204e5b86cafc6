"""End-to-end tests for the command-line interface."""

import pytest

from pairwell import Support, cli
from pairwell.plans.registry import parse_parameters
from tests.comparing import assert_rows
from tests.made_up import write_lines

RATING_LINES = [
    "1::10::5::978300760",
    "1::20::3",
    "2\t10\t4",
    "2\t20\t2",
    "2\t30\t5",
    "3,20,4",
]
RECOMMENDATION_LINES = ["1:30:4.0", "3:10:4.0", "3:30:4.0"]
TRANSACTION_LINES = [*[f"T{i} a b c" for i in range(5)], "T5 a b", "T6 c b a d"]
SIX_OF_SEVEN = "0.8571428571428571"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def read_output_lines(output_dir):
    return sorted(
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text().splitlines()
    )


@pytest.mark.parametrize("paths", [[], ["a", "b"], ["a", "b", "c", "d"]])
def test_recommend_requires_exactly_three_paths(paths):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["recommend", *paths])
    assert exc_info.value.code == 2


def test_recommend_overwrites_stale_output_and_quarantines_malformed_lines(
    spark, run, tmp_path
):
    # Simulate a header row and stale output from an interrupted run.
    write_lines(tmp_path / "in" / "ratings.dat", ["user,item,pref", *RATING_LINES])
    write_lines(tmp_path / "out" / "part-00077", ["9:9:9.0"])
    assert (
        run("recommend", tmp_path / "in", tmp_path / "never-read", tmp_path / "out")
        == 0
    )
    assert read_output_lines(tmp_path / "out") == RECOMMENDATION_LINES
    quarantine_df = spark.read.parquet(str(tmp_path / "out-quarantine"))
    assert_rows(quarantine_df, [("ratings.dat", "user,item,pref", "bad_user")])


def test_strict_mode_fails_on_malformed_line(run, tmp_path, capsys):
    write_lines(tmp_path / "in" / "ratings.dat", [*RATING_LINES, "1::10::"])
    assert run("recommend", "--strict", tmp_path / "in", "-", tmp_path / "out") == 1
    assert "bad_pref" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_mine_writes_eight_levels_and_never_overwrites(run, tmp_path):
    write_lines(tmp_path / "in" / "transactions.txt", TRANSACTION_LINES)
    assert run("mine", tmp_path / "in", tmp_path / "out") == 0
    assert run("mine", "--min-support", 0.1, tmp_path / "in", tmp_path / "out") == 1
    assert [
        read_output_lines(level_dir)
        for level_dir in sorted((tmp_path / "out").iterdir())
    ] == [
        ["a:1.0", "b:1.0", f"c:{SIX_OF_SEVEN}"],
        ["a,b:1.0", f"a,c:{SIX_OF_SEVEN}", f"b,c:{SIX_OF_SEVEN}"],
        [f"a,b,c:{SIX_OF_SEVEN}"],
        *[[]] * 5,
    ]


def test_load_train_and_score(spark, run, tmp_path):
    write_lines(tmp_path / "in" / "ratings.dat", RATING_LINES)
    ratings_path = tmp_path / "loaded" / "ratings"
    assert run("load-ratings", tmp_path / "in", tmp_path / "loaded") == 0
    assert run("train", ratings_path, tmp_path / "model") == 0
    assert run("score", ratings_path, tmp_path / "model", tmp_path / "lists") == 0
    recommendations_df = spark.read.parquet(str(tmp_path / "lists"))
    assert_rows(
        recommendations_df, [(1, 1, 30, 4.0, 2), (3, 1, 10, 4.0, 2), (3, 2, 30, 4.0, 1)]
    )


def test_load_transactions(spark, run, tmp_path):
    write_lines(tmp_path / "in" / "transactions.txt", ["T1 b a b", ""])
    assert run("load-transactions", tmp_path / "in", tmp_path / "out") == 0
    transactions_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(transactions_df, [(1, "T1", ["a", "b"], 3), (2, "", [], 0)])


def test_listed_jobs_can_be_run(spark, run, odd_tables, tmp_path, capsys):
    assert run("jobs") == 0
    assert "ratings_dedup" in capsys.readouterr().out
    assert run("run", "ratings_dedup", odd_tables, tmp_path / "out") == 0
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_job_parameter_types_are_inferred_from_defaults(run, capsys):
    assert run("jobs", "frequent_itemsets") == 0
    assert "max_size = 8" in capsys.readouterr().out
    parsed = parse_parameters(
        "frequent_itemsets", ["support=0.2", "max_size=3", "output=a=b"]
    )
    assert parsed == {
        "support": Support(0.2, at_least=10),
        "max_size": 3,
        "output": "a=b",
    }
    assert parse_parameters("support_sweep", ["percents=70,90"]) == {
        "percents": (70, 90)
    }
    assert parse_parameters("ratings_ingest", ["strict=false"]) == {"strict": False}


@pytest.mark.parametrize("assignment", ["size=3", "strict=maybe"])
def test_invalid_job_parameter_exits_with_usage_error(assignment):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["run", "ratings_ingest", "tables", "output", "--set", assignment])
    assert exc_info.value.code == 2


def test_watch_processes_existing_files(run, tmp_path):
    write_lines(tmp_path / "in" / "ratings.dat", RATING_LINES)
    assert run("watch", "ratings-ingest", tmp_path / "in", tmp_path / "state") == 0
    assert list((tmp_path / "state" / "ratings").glob("*/_SUCCESS"))
