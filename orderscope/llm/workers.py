"""Helpers that bound the memory usage of Python workers running text operators."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from orderscope.llm.words import SLICE_BYTES

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session already sets it. Results are unaffected.

    Text batches reach Spark's 64 MB default, and each task holds several off-heap copies of one.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def nondeterministic_arrow_udf(return_type: str) -> Callable[[Callable], Callable]:
    """Return a decorator for an Arrow UDF that runs once per row, however its result is used.

    Spark would inline a deterministic UDF into a downstream filter, starting a second worker.
    """
    return lambda func: arrow_udf(func, return_type).asNondeterministic()
