"""Read Parquet sources from a data directory: `raw_<table>.parquet`, `order_updates.parquet`, etc.

Each source may be a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from orderscope.frames import Frames, LazyFrames
from orderscope.sources.files import Folder
from orderscope.sources.schemas import CSV_RECORDS, ORDER_UPDATES, TABLES

MICRO_BATCH_BYTES = 64 * 2**30

_SOURCES = {
    **{f"raw_{name}": spec for name, spec in TABLES.items()},
    "order_updates": ORDER_UPDATES,
    "csv_records": CSV_RECORDS,
}


def read_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read one source with its declared schema."""
    return spark.read.schema(_SOURCES[source].schema).parquet(
        f"{data_dir}/{source}.parquet"
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> Frames:
    """Return the nine raw tables, keyed by name without the `raw_` prefix."""
    return LazyFrames(TABLES, lambda name: read_source(spark, data_dir, f"raw_{name}"))


def read_raw_tables_allow_missing(spark: SparkSession, data_dir: str) -> Frames:
    """Like `read_raw_tables`, but a missing table fails only the queries that read it."""

    def read_or_placeholder(name: str) -> DataFrame:
        if Folder(spark, data_dir).names(f"raw_{name}.parquet"):
            return read_source(spark, data_dir, f"raw_{name}")
        error = raise_error(f"There is no raw_{name}.parquet in {data_dir}")
        columns = (
            error.cast(field.dataType).alias(field.name)
            for field in TABLES[name].schema
        )
        return spark.range(1, numPartitions=1).filter(error.isNull()).select(*columns)

    return LazyFrames(TABLES, read_or_placeholder)


def stream_source(
    spark: SparkSession,
    data_dir: str,
    source: str,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read one source as a file stream, with about `batch_bytes` per micro-batch."""
    # A plain path would have to be a directory; a glob matches a single file as well.
    pattern = f"{data_dir}/{{{source}}}.parquet"
    reader = spark.readStream.schema(_SOURCES[source].schema)
    # By default, Spark skips files more than a week older than the latest file it has read.
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d").parquet(
        pattern
    )
