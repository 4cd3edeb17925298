"""Shared column expressions and helpers for avoiding name collisions with input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Compute the exact ceiling division of non-negative integers."""
    return call_function("div", dividend.cast("long") + (divisor - 1), lit(divisor))


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Append `working_cols`, renaming the original columns by position to avoid collisions."""
    positional_names = [f"_{position}" for position in range(len(df.columns))]
    return df.select("*", *working_cols.values()).toDF(*positional_names, *working_cols)


def restore_columns(
    carried: DataFrame, original_df: DataFrame, **result_cols: Column
) -> DataFrame:
    """Undo `stash_columns` and add `result_cols`, replacing any columns of the same name."""
    pending, columns = dict(result_cols), []
    for position, name in enumerate(original_df.columns):
        if name.lower() in pending:
            columns.append(pending.pop(name.lower()).alias(name.lower()))
        elif name.lower() not in result_cols:
            columns.append(col(f"_{position}").alias(name))
    return carried.select(
        *columns, *(expr.alias(name) for name, expr in pending.items())
    )
