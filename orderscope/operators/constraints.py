"""Validation of primary key, foreign key and not-null constraints.

Parquet does not enforce constraints, so jobs validate their output before publishing it. Row and
null counts are collected during the staging write. Only the key columns are read back, unless a key
constraint is violated.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnull

from orderscope.frames import Frames, run_concurrently
from orderscope.functions.conditions import any_null, any_of
from orderscope.operators.joins import with_match_flag
from orderscope.operators.profiling import orphan_keys, repeated_keys
from orderscope.operators.reshape import alias_columns, union_all
from orderscope.operators.traits import get_table_metadata
from orderscope.sources.schemas import TableSpec
from orderscope.sources.scratch import materialize


@dataclass(frozen=True)
class Violations:
    """A table's total row count, violating row count and violation count per constraint."""

    rows: int
    violating_rows: int
    by_constraint: Mapping[str, int]


class NullObserver:
    """Collects row and null counts with a Spark `Observation` while a table is written."""

    def __init__(self, table: DataFrame, spec: TableSpec):
        """Attach the observation to `table` and expose the result as `rows`.

        Do not shuffle `rows` before writing: only the final stage counts retried tasks once.
        """
        self._observation = Observation()
        metrics = {"rows": count("*"), "incomplete": count_if(any_null(spec.required))}
        null_counts = {
            f"not_null_{column}": count_if(isnull(column)) for column in spec.required
        }
        self._constraints = list(null_counts)
        self.rows = table.observe(
            self._observation, *alias_columns(metrics | null_counts)
        )

    def violations(self) -> Violations:
        """Return the not-null violations. Blocks until `rows` has been written."""
        metrics = self._observation.get
        by_constraint = {name: metrics[name] for name in self._constraints}
        return Violations(metrics["rows"], metrics["incomplete"], by_constraint)


def find_violating_keys(
    table: DataFrame, spec: TableSpec, parents: Frames
) -> dict[str, DataFrame]:
    """Return the distinct keys that violate each primary key and foreign key constraint."""
    violating_keys = {"primary_key": repeated_keys(table, spec.key).drop("copies")}
    for column, parent in spec.parents.items():
        name = "foreign_key" if len(spec.parents) == 1 else f"foreign_key_{column}"
        if get_table_metadata(table).bucketed_by == column:
            distinct_keys = table.select(column).dropna().distinct()
            violating_keys[name] = distinct_keys.join(
                parents[parent], column, "left_anti"
            )
        else:
            violating_keys[name] = orphan_keys(table, parents[parent], column)
    return violating_keys


def violation_flags(table: DataFrame, spec: TableSpec, parents: Frames) -> DataFrame:
    """Return one boolean column per constraint, true for each row that violates it.

    The violating keys are materialized first. There are usually few or none, so Spark can then
    flag the rows without a shuffle. A null key violates only the `not_null_` constraint.
    """
    violating_keys = find_violating_keys(table, spec, parents)
    materialized_keys = run_concurrently(
        table.sparkSession,
        violating_keys,
        lambda name: materialize(violating_keys[name]),
    )
    for name, keys in materialized_keys.items():
        table = with_match_flag(table, keys, name)
    null_flags = (
        isnull(column).alias(f"not_null_{column}") for column in spec.required
    )
    return table.select(*violating_keys, *null_flags)


def count_violations(
    table: DataFrame,
    spec: TableSpec,
    parents: Frames,
    observed: Violations | None = None,
) -> Violations:
    """Count a table's constraint violations. `parents` holds the tables that it references.

    If there are no key violations, any `observed` counts from a `NullObserver` are reused.
    """
    violating_keys = find_violating_keys(table, spec, parents)
    if (
        observed
        and union_all(keys.select() for keys in violating_keys.values()).count() == 0
    ):
        return replace(
            observed,
            by_constraint=dict.fromkeys(violating_keys, 0) | observed.by_constraint,
        )
    flags = violation_flags(table, spec, parents)
    row_count, violating_row_count, *constraint_counts = flags.agg(
        count("*"),
        count_if(any_of(map(col, flags.columns))),
        *map(count_if, flags.columns),
    ).first()
    return Violations(
        row_count, violating_row_count, dict(zip(flags.columns, constraint_counts))
    )
