"""Exact percentiles for groups of any size.

Spark's `percentile` collects all values of a group in one task. This module instead builds a
histogram over narrow ranges, or cells, and keeps the few cells that contain a target position.
Oversized cells are subdivided and counted again. Only the values in the final cells are shuffled
and sorted, so the cost is two to five scans regardless of group size.
"""

from collections.abc import Collection, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    nanvl,
    posexplode,
    when,
)

from orderscope.functions.conditions import any_of
from orderscope.operators.joins import join_dimension
from orderscope.operators.reshape import aggregate, merge_aggregates
from orderscope.sources.scratch import materialize

# A cell with more rows than this is subdivided, unless they all have the same value.
MAX_CELL_ROWS = 100_000

# The values in a cell share their leading bits. Each pass adds this many of a double's 53 bits,
# so a cell has at most 2**11 subdivisions and there are at most four passes.
BITS_PER_PASS = 11
_DOUBLE_PRECISION_BITS = 53
# A deferred plan cannot inspect its cells, so it always runs two passes, leaving 2**17 values each.
_FIXED_PASS_BITS = (18, 36)


class Percentile(NamedTuple):
    """The value at position `fraction * (n - 1)` among a column's n sorted non-null values."""

    column: str
    fraction: float


def median(column: str) -> Percentile:
    return Percentile(column, 0.5)


def summarize(df: DataFrame, *by: str, **measures: Column | Percentile) -> DataFrame:
    """Like `aggregate`, but a measure may also be an exact `Percentile`."""
    specs = {
        name: value for name, value in measures.items() if isinstance(value, Percentile)
    }
    other_measures = {
        name: value for name, value in measures.items() if name not in specs
    }
    merged_df = merge_aggregates(
        aggregate(df, *by, **other_measures), percentiles(df, *by, **specs), by=by
    )
    return merged_df.select(*by, *measures)


def percentiles(
    df: DataFrame,
    *by: str,
    first_digits: int = BITS_PER_PASS,
    deferred: bool = False,
    skewed: bool = True,
    **specs: Percentile,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of finite numbers for each group with any.

    `df` is read more than once, so materialize it first if it is expensive to compute. If a group's
    values are tightly clustered, raising `first_digits` (the bits of the first pass) saves a pass.
    With `deferred`, nothing is run or materialized now; all passes become part of the returned plan.
    Groups known not to be `skewed` are small enough to sort in full and skip the histogram passes.
    """
    columns = list(dict.fromkeys(percentile.column for percentile in specs.values()))
    fractions = sorted({percentile.fraction for percentile in specs.values()})
    exploded = posexplode(array(*(col(name).cast("double") for name in columns)))
    values_df = df.select(*by, exploded.alias("_column", "_value")).filter(
        isnotnull("_value")
    )
    pass_bits = (
        _FIXED_PASS_BITS
        if deferred
        else range(first_digits, _DOUBLE_PRECISION_BITS, BITS_PER_PASS)
    )
    bounds_df = _values_at_positions(
        values_df, [*by, "_column"], fractions, pass_bits if skewed else (), deferred
    )
    measures = {
        name: _interpolate_percentile(columns.index(column), fraction)
        for name, (column, fraction) in specs.items()
    }
    return aggregate(bounds_df, *by, **measures)


def _values_at_positions(
    values_df: DataFrame,
    series: Sequence[str],
    fractions: Collection[float],
    pass_bits: Sequence[int],
    deferred: bool,
) -> DataFrame:
    """Return the distinct values that bracket the target positions, one cell per value."""
    candidates = values_df.withColumns(
        {"_offset": lit(0), "_size": lit(None).cast("long")}
    )
    for num_bits in pass_bits:
        binned_df = candidates.withColumn(
            "_cell", _round_to_leading_bits(col("_value"), num_bits)
        )
        cells_df = _wanted_cells(binned_df, series, fractions)
        cells_df = cells_df if deferred else materialize(cells_df)
        candidates = join_dimension(
            binned_df.drop("_size"),
            cells_df,
            [*series, "_offset", "_cell"],
            match_nulls=True,
        ).select(*series, "_value", col("_below").alias("_offset"), "_size")
        oversized_df = cells_df.filter((col("_rows") > MAX_CELL_ROWS) & col("_mixed"))
        if not deferred and oversized_df.isEmpty():
            break
    return _wanted_cells(
        candidates.withColumn("_cell", col("_value")), series, fractions
    )


def _wanted_cells(
    candidates: DataFrame, series: Sequence[str], fractions: Collection[float]
) -> DataFrame:
    """Count the candidates per cell and keep the cells that contain or bracket a target position.

    `_below` counts the values of the series that precede a cell, and `_offset` those that precede
    its parent cell from the previous pass. `_size` is the total count, computed in the first pass.
    """
    counts_df = aggregate(
        candidates,
        *series,
        "_offset",
        "_size",
        "_cell",
        _rows=count("*"),
        _mixed=F.min("_value") < F.max("_value"),
    )
    running_window = Window.partitionBy(*series, "_offset").orderBy("_cell")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cells_df = counts_df.withColumns(
        {
            "_below": col("_offset")
            + F.sum("_rows").over(running_window)
            - col("_rows"),
            "_size": coalesce("_size", F.sum("_rows").over(full_window)),
        }
    )
    first = col("_below")
    last = col("_below") + col("_rows") - 1
    positions = map(_percentile_position, fractions)
    return cells_df.filter(
        any_of((first - 1 < pos) & (pos < last + 1) for pos in positions)
    )


def _round_to_leading_bits(value: Column, num_bits: int) -> Column:
    """Round a double to its leading `num_bits` bits using Veltkamp's split, preserving order."""
    scaled = value * float(2 ** (_DOUBLE_PRECISION_BITS - num_bits) + 1)
    return nanvl(scaled - (scaled - value), value)


def _percentile_position(fraction: float) -> Column:
    """Return the zero-based position, using decimal arithmetic so integer positions stay exact."""
    return lit(Decimal(str(fraction))) * (col("_size") - 1)


def _interpolate_percentile(column_index: int, fraction: float) -> Column:
    """Build an aggregate that interpolates a percentile between two single-valued cells."""
    position = _percentile_position(fraction)
    is_target_column = col("_column") == column_index
    lower = F.max(
        when(is_target_column & (col("_below") <= floor(position)), col("_cell"))
    )
    upper = F.max(
        when(is_target_column & (col("_below") <= ceil(position)), col("_cell"))
    )
    weight = F.max(when(is_target_column, (position % 1).cast("double")))
    return lower + weight * (upper - lower)
