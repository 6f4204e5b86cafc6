"""A local SparkSession tuned for small test tables, and helpers to configure and inspect it."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from pairwell.session import SETTINGS

_TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "4",
    "spark.driver.memory": "4g",
    "spark.driver.host": "127.0.0.1",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


def get_local_session(temp_dir: Path) -> SparkSession:
    """Get or create a local session with its checkpoint and warehouse directories under ``temp_dir``."""
    return (
        SparkSession.builder.master("local[*]")
        .config(map={**SETTINGS, **_TEST_SETTINGS})
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def pinned_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that records the row count of each DataFrame checkpointed in the block."""
    row_counts, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_count(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    with patch.object(df_class, "checkpoint", checkpoint_and_count):
        yield row_counts


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that records ``explain`` output on each use of ``checkpoint``, ``toArrow`` or ``write``."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            with redirect_stdout(StringIO()) as buffer:
                df.explain()
            plans.append(buffer.getvalue())
            return action(df)

        return wrapper

    patched_actions = {
        name: capture_plan(getattr(df_class, name))
        for name in ("checkpoint", "toArrow")
    }
    with patch.multiple(
        df_class, write=property(capture_plan(df_class.write.fget)), **patched_actions
    ):
        yield plans
