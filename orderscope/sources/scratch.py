"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderscope.sources.files import Folder, parquet_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@cache
def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.gettempdir()
    return Folder(spark, checkpoint_dir).create_temporary_folder("orderscope")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that all executors can access until the application exits."""
    return f"{_scratch_root(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    Unlike a cache, the files survive executor loss. Later scans benefit from column pruning, and
    Spark uses the actual size when deciding whether the table is small enough to broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    parquet_writer(df).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, partition_column: str, num_partitions: int
) -> list[DataFrame]:
    """Materialize `df` in a single pass and return one DataFrame per partition.

    The partitions are the `partition_column` values from 0 to `num_partitions - 1`.
    """
    spark = df.sparkSession
    schema = df.drop(partition_column).schema
    path = new_scratch_path(spark)
    parquet_writer(df).partitionBy(partition_column).parquet(path)
    output_dir = Folder(spark, path)
    return [
        spark.read.schema(schema).parquet(
            *(
                f"{path}/{name}"
                for name in output_dir.names(f"{partition_column}={value}")
            )
        )
        for value in range(num_partitions)
    ]
