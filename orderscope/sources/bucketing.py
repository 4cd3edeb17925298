"""Read and write Spark bucketed tables stored in plain directories.

Tables with the same bucketing can be grouped and joined on the bucket key without a shuffle. Spark
only reads the bucket spec from its catalog, so a directory is registered as an external table just
long enough to write it or plan a read. Dropping the external table leaves its files intact.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderscope.operators.joins import estimated_bytes
from orderscope.sources.files import Folder, parquet_writer

BUCKET_BYTES = 128 * 2**20


class Bucketing(NamedTuple):
    """Bucket spec: rows are hashed on `column` into `buckets` and sorted by it within each file."""

    column: str
    buckets: int

    @classmethod
    def fitting(
        cls, spark: SparkSession, column: str, tables: Iterable[DataFrame]
    ) -> "Bucketing":
        """Choose a bucket count for the largest file-backed table, with at least one per core."""
        sizes = (estimated_bytes(table) for table in tables if table.inputFiles())
        min_buckets = math.ceil(max(sizes, default=0) / BUCKET_BYTES)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            column,
            min(max(min_buckets, spark.sparkContext.defaultParallelism), max_buckets),
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by bucket for `write`. Unlike `repartition`, splits skewed partitions."""
        return rows.hint("rebalance", self.buckets, self.column)

    def write(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        writer = (
            parquet_writer(df).bucketBy(self.buckets, self.column).sortBy(self.column)
        )
        with _temporary_catalog_table(spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=Folder(spark, path).location)

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        schema_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        location = (
            Folder(spark, path).location.replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
                f" CLUSTERED BY (`{self.column}`) SORTED BY (`{self.column}`)"
                f" INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"orderscope_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
