"""Combine and reshape aggregates and small report DataFrames without joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def aggregate(df: DataFrame, *by: Column | str, **measures: Column) -> DataFrame:
    """Apply `groupBy(*by).agg(...)`, aliasing each measure with its keyword."""
    return df.groupBy(*by).agg(*alias_columns(measures))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, recording each row's source in a leading `label_column`."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def merge_aggregates(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames with disjoint measures and one row per `by` group, or one row in total."""
    if len(dfs) == 1:
        return dfs[0]
    union_df = union_all(dfs)
    measures = {name: F.max(name) for name in union_df.columns if name not in by}
    return union_df.groupBy(*by).agg(*alias_columns(measures))


def _struct_array(rows: Iterable[Mapping[str, Any]]) -> Column:
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator column for `select` that emits one row per mapping of columns or literals."""
    return inline(_struct_array(rows))


def aggregate_to_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Any]], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and mapping of aggregates or literals, computed in a single pass."""
    return aggregate(df, *by, _rows=_struct_array(rows)).select(*by, inline("_rows"))


def constant_rows(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Create a small DataFrame of literals without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def label_sort_key(labels: Sequence[str], column: str) -> Column:
    """Return a sort key that orders a column's values by their position in `labels`."""
    return array_position(lit(list(labels)), col(column))


def fill_missing_months(
    monthly_df: DataFrame,
    month_column: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    end_month_column: str | None = None,
) -> DataFrame:
    """Fill the gaps in a monthly aggregate, setting all `measures` to zero for the missing months.

    Each `by` series runs from its first month to its last, or to the month in `end_month_column`.
    """
    next_month = lead(month_column).over(Window.partitionBy(*by).orderBy(month_column))
    gap_end = coalesce(
        add_months(next_month, -1), col(end_month_column or month_column)
    )
    exploded_df = monthly_df.withColumn("_gap_end", gap_end).withColumn(
        "_month", explode(sequence(month_column, "_gap_end", expr("interval 1 month")))
    )
    is_observed = col("_month") == col(month_column)
    return exploded_df.select(
        *by,
        col("_month").alias(month_column),
        *(zeroifnull(when(is_observed, col(name))).alias(name) for name in measures),
    )
