"""Command-line interface. Invalid arguments exit with status 2, a failed run with status 1."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pairwell.operators.itemsets.mining import MAX_SIZE
from pairwell.operators.itemsets.resuming import RunMismatchError
from pairwell.operators.itemsets.support import Support
from pairwell.operators.parsing import InvalidLinesError
from pairwell.plans import ingest, recommending, streams, text_jobs
from pairwell.plans.inputs import DENSE_SUPPORT
from pairwell.plans.registry import (
    JOBS,
    describe_job,
    format_job_overview,
    parse_parameters,
)
from pairwell.session import build_session
from pairwell.sources.sinks import overwrite_table
from pairwell.sources.text import read_numbered_lines

_REFUSALS = (InvalidLinesError, RunMismatchError, FileExistsError, FileNotFoundError)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "jobs":
        print(describe_job(options.job) if options.job else format_job_overview())
        return 0
    if options.command == "run":
        try:
            options.parameters = parse_parameters(options.job, options.set)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pairwell").setLevel(logging.INFO)
    try:
        options.run(build_session(f"pairwell {options.command}"), options)
    except _REFUSALS as error:
        print(f"pairwell: {error}", file=sys.stderr)
        return 1
    return 0


def _run_recommend(spark: SparkSession, options: Namespace) -> None:
    """Score all unrated items from rating text files into user:item:score lines."""
    text_jobs.recommend_files(
        spark, options.training, options.output, options.strict, options.quarantine
    )


def _run_mine(spark: SparkSession, options: Namespace) -> None:
    """Mine transaction text files into one folder of itemsets per size."""
    text_jobs.mine_files(
        spark,
        options.input,
        options.output,
        options.min_support,
        options.max_size,
        options.min_partitions,
        options.resumable,
    )


def _load_ratings(spark: SparkSession, options: Namespace) -> None:
    """Load rating text files into a typed table, quarantining invalid lines."""
    lines = read_numbered_lines(spark, options.input)
    ingest.load_rating_lines(lines, options.output, options.strict)


def _load_transactions(spark: SparkSession, options: Namespace) -> None:
    """Load transaction text files into a typed table."""
    ingest.load_transaction_lines(
        read_numbered_lines(spark, options.input), options.output
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Build the co-occurrence model from a Parquet table of ratings and save it."""
    recommending.train_model(spark.read.parquet(options.ratings), options.model)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Write top-N recommendations for a Parquet table of profiles, using a saved model."""
    top_n_df = recommending.score_profiles(
        spark.read.parquet(options.profiles), options.model
    )
    overwrite_table(top_n_df, options.output)


def _run_batch_job(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in job on a folder of tables and write the result as Parquet."""
    overwrite_table(
        JOBS[options.job](spark, options.tables, **options.parameters), options.output
    )


def _run_streaming_job(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    job = streams.LIVE_JOBS[options.job](spark, options.state, options.tables)
    stream = job.watch(options.landing, options.files_per_batch)
    if options.every:
        job.start(stream, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream)


def _parse_support(text: str) -> Support:
    return Support(float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pairwell")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    recommend = add_command(
        "recommend",
        _run_recommend,
        training="folder of rating files",
        test="place of the test set, which this command does not read",
        output="text folder to replace",
    )
    recommend.add_argument(
        "--quarantine", help="table for invalid lines (OUTPUT-quarantine)"
    )
    load = add_command(
        "load-ratings", _load_ratings, input="folder of rating files", output="folder"
    )
    for ratings_parser in (recommend, load):
        ratings_parser.add_argument(
            "--strict", action="store_true", help="fail on an invalid line"
        )
    add_command(
        "load-transactions", _load_transactions, input="folder of files", output="table"
    )

    mine = add_command(
        "mine",
        _run_mine,
        input="folder of transaction files",
        output="parent of result-K",
    )
    mine.add_argument(
        "--min-support", type=_parse_support, default=DENSE_SUPPORT, help="share (0.85)"
    )
    mine.add_argument(
        "--max-size", type=int, default=MAX_SIZE, help="largest itemset (8)"
    )
    mine.add_argument(
        "--min-partitions", type=int, default=0, help="fewest parts of the input"
    )
    mine.add_argument(
        "--resumable",
        action="store_true",
        help="save size by size and continue a stopped run",
    )

    add_command("train", _train, ratings="table of ratings", model="table to replace")
    add_command(
        "score",
        _score,
        profiles="table of ratings",
        model="saved model",
        output="table",
    )

    jobs = subparsers.add_parser(
        "jobs", help="List the ready-made jobs, or describe one."
    )
    jobs.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    run = add_command("run", _run_batch_job)
    run.add_argument("job", choices=JOBS, metavar="job", help="one of `pairwell jobs`")
    run.add_argument("tables", help="folder of the input tables")
    run.add_argument("output", help="table to replace")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    watch = add_command("watch", _run_streaming_job)
    watch.add_argument("job", choices=streams.LIVE_JOBS)
    watch.add_argument("landing", help="folder in which files arrive")
    watch.add_argument("state", help="folder for the job's tables and progress")
    watch.add_argument(
        "--tables", default=".", help="folder of the fixed tables, if any are used"
    )
    watch.add_argument("--files-per-batch", type=int, default=1000)
    watch.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    return parser
