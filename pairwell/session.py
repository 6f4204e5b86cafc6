"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# These settings do not affect the library's results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let streaming aggregation state spill to disk instead of filling the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Iterations and micro-batches repeat the same plans, so they can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pairwell") -> SparkSession:
    """Get a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster's setup."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
