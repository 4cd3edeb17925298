"""Distributed running totals and ranks over entire tables.

A window ordered over an entire table or a large group runs in a single task. This module instead
range-partitions the rows into slices, processes each slice in its own task, and adds the totals of
the preceding slices as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
    when,
    zeroifnull,
)

from orderscope.operators.joins import (
    hot_keys_from_counts,
    join_dimension,
    salted_lookup,
)
from orderscope.operators.reshape import aggregate
from orderscope.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def materialize_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and materialize the rows, with the ordered partition ID in `SLICE_COLUMN`."""
    # Spark resamples the range boundaries on each run, so materialize the result before reusing it.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `<weight>_before`, the sum over the group's preceding rows, and `<weight>_total`.

    `order_by` must be unique within a group, which also keeps the slices balanced. If `df` comes
    from `materialize_range_slices`, its slices are reused and must follow the same group and order.
    """
    sliced_df = (
        df
        if SLICE_COLUMN in df.columns
        else materialize_range_slices(df, *by, *order_by)
    )
    if len(sliced_df.inputFiles()) == 1:
        return _totals_within_one_slice(
            sliced_df.drop(SLICE_COLUMN), order_by, weights, by
        )
    slice_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = aggregate(
        sliced_df, *by, SLICE_COLUMN, **{name: F.sum(name) for name in weights}
    ).select(
        *by,
        SLICE_COLUMN,
        *(
            F.sum(name).over(preceding_slices).alias(f"{name}_before")
            for name in weights
        ),
        *(F.sum(name).over(all_slices).alias(f"{name}_total") for name in weights),
    )
    running_window = (
        Window.partitionBy(*by, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_sums = {
        f"{name}_before": zeroifnull(f"{name}_before")
        + F.sum(name).over(running_window)
        - col(name)
        for name in weights
    }
    joined_df = join_dimension(
        sliced_df, offsets_df, [*by, SLICE_COLUMN], "left", match_nulls=True
    )
    # Hash partitioning on the slice ID would give some tasks several slices and others none.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        joined_df.repartitionById(num_partitions, SLICE_COLUMN)
        .withColumns(preceding_sums)
        .drop(SLICE_COLUMN)
    )


def _totals_within_one_slice(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute running totals for input that fits in one slice, such as a score's distinct values."""
    group_window = Window.partitionBy(*by).orderBy(*order_by)
    frame_ends = {"before": -1, "total": Window.unboundedFollowing}
    windows = {
        suffix: group_window.rowsBetween(Window.unboundedPreceding, frame_ends[suffix])
        for suffix in frame_ends
    }
    return df.withColumns(
        {
            f"{w}_{suffix}": zeroifnull(F.sum(w).over(windows[suffix]))
            for suffix in frame_ends
            for w in weights
        }
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    total_column: str | None = None,
) -> DataFrame:
    """Number the rows from 1 by a unique `order_by`; `total_column` optionally holds their count."""
    totals_df = running_totals(df.withColumn("_one", lit(1)), order_by, ["_one"])
    extra_columns = [col("_one_total").alias(total_column)] if total_column else []
    return totals_df.select(
        *df.columns, (col("_one_before") + 1).alias(output_column), *extra_columns
    )


def with_dense_rank(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add a descending dense rank starting at 1. Ties share a rank and nulls are not ranked."""
    counts_df = materialize_range_slices(
        _count_ties(df, column).withColumn("_one", lit(1)), desc(column)
    )
    totals_df = running_totals(counts_df, [desc(column)], ["_one"])
    ranks_df = totals_df.select(column, (col("_one_before") + 1).alias(output_column))
    return _join_ranks(df, ranks_df, counts_df, column)


def _count_ties(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    return aggregate(df.dropna(subset=[column]), *by, column, ties=count("*"))


def _join_ranks(
    materialized_df: DataFrame,
    ranks_df: DataFrame,
    counts_df: DataFrame,
    column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the ranks of its value, salting hot values to avoid skew."""
    indexed_df = materialized_df.withColumn("_row", monotonically_increasing_id())
    hot_keys = hot_keys_from_counts(counts_df, column, "ties")
    ranked_df = salted_lookup(
        indexed_df, ranks_df, column, "left", spread_by="_row", hot=hot_keys, within=by
    )
    return ranked_df.drop("_row")


def centered_rank(ties: str) -> Column:
    """Return a value's average rank minus the mean rank, from the `running_totals` of its count."""
    return col(f"{ties}_before") + (col(ties) - col(f"{ties}_total")) / 2


def with_average_rank(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the ascending `average_rank`, shared by tied values, and `standardized_rank`.

    Standardized ranks have mean 0 and population standard deviation 1, or are null in a constant
    group. Only distinct values are ranked, so frequent values add no cost. `df` is read twice.
    """
    counts_df = materialize_range_slices(_count_ties(df, column, by), *by, column)
    totals_df = running_totals(
        counts_df.withColumn("cubes", F.pow("ties", 3)), [column], ["ties", "cubes"], by
    )
    group_size = col("ties_total")
    stddev = sqrt((F.pow(group_size, 3) - col("cubes_total")) / (12 * group_size))
    ranks_df = totals_df.select(
        *by,
        column,
        (centered_rank("ties") + (group_size + 1) / 2).alias("average_rank"),
        when(col("ties") < group_size, centered_rank("ties") / stddev).alias(
            "standardized_rank"
        ),
    )
    return _join_ranks(df, ranks_df, counts_df, column, by)
