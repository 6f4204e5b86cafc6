"""Shared fixtures for the Spark session and the input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pairwell.scale import limits
from tests import made_up
from tests.sessions import get_local_session, settings

# Low thresholds let a few hundred rows exercise the code paths for very large and skewed tables.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES.key: "300",
    limits.ROWS_PER_TASK.key: "400",
    limits.MAX_TASKS.key: "128",
    limits.BLOCK_SIZE.key: "4",
    limits.TILE_CELLS.key: "150",
    limits.INLINE_ITEMS.key: "2",
    limits.COMPACT_EVERY.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return get_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


def _sample_tables_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path to a dataset large enough to measure held-out accuracy."""
    return _sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
