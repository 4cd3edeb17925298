"""Gapless row numbers within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from orderscope.llm.stored import broadcast_if_small, store
from orderscope.operators.joins import join_dimension


def add_row_number_by_partition(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based `number` within each group, ordered by partition id and then `order_by`.

    Rows are numbered within each partition and offset by the row counts of earlier partitions. The
    input is only shuffled if the offsets table is too large to broadcast.
    """
    indexed = store(
        df.sortWithinPartitions(group_col, *order_by).withColumns(
            {"task": spark_partition_id(), "counter": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(group_col, "task").agg(
        count("*").alias("rows"), F.max("counter").alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(group_col).orderBy("task"))
    offsets = partition_stats.select(
        group_col, "task", (cumulative_rows - 1 - col("last")).alias("shift")
    )
    joined = join_dimension(
        indexed, broadcast_if_small(offsets), [group_col, "task"], match_nulls=True
    )
    return joined.select(*df.columns, (col("counter") + col("shift")).alias("number"))


def add_global_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based `number` per group, ordered by `order_by`. Large groups span partitions."""
    # Salt with the input partition id to spread out rows that tie on every sort key.
    salted = df.withColumn("origin", spark_partition_id())
    repartitioned = salted.repartitionByRange(group_col, *order_by, "origin").drop(
        "origin"
    )
    return add_row_number_by_partition(repartitioned, group_col, order_by)
