"""Find the most frequent values of several columns in one pass, without shuffling input rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from orderscope.operators.joins import max_hot_keys
from orderscope.operators.reshape import aggregate, explode_rows
from orderscope.operators.traits import CommonValues

MAX_TRACKED_VALUES = 3072

# Spark's frequent-items sketch overestimates a count by at most this factor * rows / tracked values.
_ERROR_FACTOR = 3.5
# Per-task sketches are first merged into this many groups, so that no task receives them all.
_MERGE_GROUPS = 256


def common_values(
    df: DataFrame, columns: Sequence[str], most: int | None = None
) -> CommonValues:
    """Return each column's most frequent values, with counts underestimated by about 0.1% of rows.

    `most` limits the values per column and defaults to the number worth salting in this session.
    """
    most = most or min(max_hot_keys(df.sparkSession), MAX_TRACKED_VALUES)
    max_tracked = lit(MAX_TRACKED_VALUES)

    def estimate_top_k(sketch_column: str) -> Column:
        merged_sketch = call_function(
            "approx_top_k_combine", col(sketch_column), max_tracked
        )
        return call_function("approx_top_k_estimate", merged_sketch, lit(most))

    sketches_df = aggregate(
        df.select(*columns, (spark_partition_id() % _MERGE_GROUPS).alias("_group")),
        "_group",
        _rows=F.count("*"),
        **{
            c: call_function("approx_top_k_accumulate", col(c), max_tracked)
            for c in columns
        },
    )
    # Group by a constant so that an empty table yields no rows rather than an untyped sketch.
    results = (
        sketches_df.groupBy(lit(True))
        .agg(F.sum("_rows"), *map(estimate_top_k, columns))
        .collect()
    )
    if not results:
        return dict.fromkeys(columns, [])
    _, row_count, *estimates = results[0]
    max_error = math.floor(_ERROR_FACTOR * row_count / MAX_TRACKED_VALUES)
    return {
        column: [
            [value, count - max_error]
            for value, count in counts
            if count - max_error > 1
        ]
        for column, counts in zip(columns, estimates)
    }


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Return exact counts of repeated, non-null strings in at least `min_percent` of a column's rows.

    The sketches cannot miss such a value, so only their candidates are counted individually. All
    other values share one group, so at most a few hundred rows per task are shuffled.
    """
    candidates = common_values(df, columns, most=200 // min_percent)

    def build_row(column: str) -> dict:
        is_candidate = col(column).isin([value for value, _ in candidates[column]])
        return {"column_name": column, "value": when(is_candidate, col(column))}

    unpivoted_df = df.select(explode_rows(map(build_row, columns)))
    counts_df = aggregate(unpivoted_df, "column_name", "value", row_count=F.count("*"))
    row_count = col("row_count")
    total_rows = F.sum("row_count").over(Window.partitionBy("column_name"))
    shares_df = counts_df.withColumn("row_share", 100 * row_count / total_rows)
    return shares_df.filter(
        isnotnull("value") & (row_count > 1) & (col("row_share") >= min_percent)
    )
