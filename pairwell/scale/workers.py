"""Make this package importable on Python workers."""

import os
from pathlib import Path

from pyspark.sql import SparkSession


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add the driver's import path for this package to the workers' ``PYTHONPATH``.

    This is sufficient in local mode. On a cluster, install the package on the executors or pass
    it with ``--py-files``.
    """
    import_root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])
