"""SparkSession builder and default configuration for orderscope jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use AQE to plan joins from runtime shuffle statistics and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when partitions are within this size, to avoid sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Shuffle data is mostly IDs, which the default LZ4 codec fails to compress.
    "spark.io.compression.codec": "zstd",
    # Cap Arrow batch size: Python tasks hold several off-heap copies, and text size is unbounded.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A refresh runs hundreds of stages, many of which can reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit.

    Results do not depend on these settings, so all functions also accept a session built elsewhere.
    """
    builder = SparkSession.builder.appName("orderscope")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONFIG, **(settings or {})}).getOrCreate()
