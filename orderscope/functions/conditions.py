"""Helpers for building and combining boolean column expressions."""

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(isnull(name) for name in columns)


def all_null(columns: Iterable[str]) -> Column:
    return all_of(isnull(name) for name in columns)


def is_in_null_safe(column: str, values: Collection) -> Column:
    """Check whether a column's value is in `values`, where `None` matches null."""
    in_values = col(column).isin([value for value in values if value is not None])
    return when(isnull(column), None in values).otherwise(in_values)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))
