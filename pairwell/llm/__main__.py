"""``python -m pairwell.llm JOB TABLES OUTPUT``: run a built-in job and write Parquet output."""

import argparse
from collections.abc import Sequence

from pairwell.llm import jobs
from pairwell.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.near_duplicate_classes,
        jobs.license_report,
        jobs.document_fingerprints,
        jobs.source_mix,
        jobs.embedding_classes,
        jobs.backoff_scores,
        jobs.packing_manifest,
        jobs.personal_data_report,
        jobs.quality_scores,
        jobs.url_verdicts,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. Existing output is never overwritten."""
    parser = argparse.ArgumentParser(
        prog="python -m pairwell.llm",
        epilog="\n".join(
            f"{name:24}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("tables", help="folder of the corpus tables")
    parser.add_argument("output", help="table to create")
    options = parser.parse_args(arguments)
    spark = build_session(f"pairwell {options.job}")
    JOBS[options.job](spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
