"""Materialise intermediate tables for operators that shuffle corpus-sized data at every step."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, size

from orderscope.sources.scratch import new_scratch_path

BROADCAST_ROWS = 2_000_000
BROADCAST_LIST_ITEMS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active writers and the original shuffle cleanup setting.
_ACTIVE_WRITERS: dict[SparkSession, tuple[int, str]] = {}
_ACTIVE_WRITERS_LOCK = Lock()


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, by default in the shared checkpoint directory, and read it back.

    The table survives executor loss, so upstream shuffle files are deleted immediately instead of
    filling local disks while the next step runs.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(narrow: DataFrame, array_col: str | None = None) -> DataFrame:
    """Materialise a narrow table and add a broadcast hint if it has at most `BROADCAST_ROWS` rows.

    If `array_col` is given, the limit is instead `BROADCAST_LIST_ITEMS` elements in total across
    that column. A larger table gets no hint and falls back to a shuffle join.
    """
    stored_df = store(narrow)
    if array_col:
        is_small = (
            stored_df.agg(F.sum(size(array_col))).first()[0] or 0
        ) <= BROADCAST_LIST_ITEMS
    else:
        is_small = stored_df.count() <= BROADCAST_ROWS
    return broadcast(stored_df) if is_small else stored_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the original setting when the last thread exits."""
    with _ACTIVE_WRITERS_LOCK:
        num_writers, original_value = _ACTIVE_WRITERS.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _ACTIVE_WRITERS[spark] = num_writers + 1, original_value
    try:
        yield
    finally:
        with _ACTIVE_WRITERS_LOCK:
            num_writers, original_value = _ACTIVE_WRITERS.pop(spark)
            if num_writers > 1:
                _ACTIVE_WRITERS[spark] = num_writers - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
