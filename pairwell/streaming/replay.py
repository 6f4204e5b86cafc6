"""Backfill a streaming job by replaying a stored table in micro-batches."""

import math

from pyspark.sql import DataFrame

from pairwell.scale.limits import task_count
from pairwell.sources import folders
from pairwell.sources.sinks import overwrite_table, write_raw_lines
from pairwell.sources.tables import TEXT_TABLES, read_table
from pairwell.streaming.job import StreamJob


def replay(job: StreamJob, tables_dir: str, batches: int = 3) -> DataFrame:
    """Stage the job's input table as files if needed, then process it in ``batches`` batches."""
    landing_path = f"{job.folder}/landing"
    if not folders.is_complete(job.spark, landing_path):
        df = _repartition_for_batches(
            read_table(job.spark, tables_dir, job.reads), batches
        )
        if job.reads in TEXT_TABLES:
            write_raw_lines(df, landing_path)
        else:
            overwrite_table(df, landing_path)
    num_files = sum(
        name.startswith("part-")
        for name in folders.list_folder(job.spark, landing_path)
    )
    return job.catch_up(job.watch(landing_path, max(1, math.ceil(num_files / batches))))


def _repartition_for_batches(df: DataFrame, batches: int) -> DataFrame:
    """Repartition the table if it has too few files to spread evenly across the batches."""
    min_files = batches * task_count(df.sparkSession, df.count() / batches)
    return df if len(df.inputFiles()) >= min_files else df.repartition(min_files)
