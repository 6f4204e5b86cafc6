"""Config overrides that let a few synthetic documents exercise the large-corpus code paths."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pairwell.llm.tasks import BATCH_BYTES
from pairwell.scale import limits
from tests.conftest import TIGHT_LIMITS
from tests.sessions import settings

_TIGHT_LIMITS = TIGHT_LIMITS | {
    BATCH_BYTES.key: "3000",
    limits.ROWS_PER_TASK.key: "5000",
}


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with settings(spark, _TIGHT_LIMITS):
        yield
