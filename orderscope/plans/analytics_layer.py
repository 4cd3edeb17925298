"""Build the curated layer and publish it only if all constraints pass.

Each table is written once to a transaction and validated before commit. Orders, items, payments
and reviews share the same bucketing, so neither validation nor downstream reports need a shuffle
to join them by order. Frequent-value sketches of all join keys are published with the tables.
"""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderscope.curation.tables import curate
from orderscope.frames import Frames, run_concurrently
from orderscope.marts.views import register_curated_views
from orderscope.operators.constraints import NullObserver, Violations, count_violations
from orderscope.operators.profiling import row_counts
from orderscope.operators.reshape import constant_rows
from orderscope.sources.bucketing import Bucketing
from orderscope.sources.schemas import TABLES
from orderscope.sources.snapshots import Draft, Snapshot, Store

ORDER_TABLES = tuple(name for name, spec in TABLES.items() if "order_id" in spec.key)


@dataclass(frozen=True)
class BuildResult:
    """Validation result for rebuilt tables, which are published only if there are no violations."""

    store: Store
    violations: Mapping[str, Violations]

    @property
    def published(self) -> bool:
        return not any(counts.violating_rows for counts in self.violations.values())

    def broken_constraints(self) -> dict[str, int]:
        """Return violating row counts for failed constraints, keyed by `<table>.<constraint>`."""
        return {
            f"{table}.{constraint}": row_count
            for table, counts in self.violations.items()
            for constraint, row_count in counts.by_constraint.items()
            if row_count
        }

    def table_report(self, raw_tables: Frames) -> DataFrame:
        """Return raw, curated and violating row counts per table, with the overall publish status."""
        curated_counts = constant_rows(
            self.store.spark,
            (
                {
                    "table_name": table,
                    "analytics_rows": lit(counts.rows).cast("long"),
                    "violating_rows": lit(counts.violating_rows).cast("long"),
                    "published": self.published,
                }
                for table, counts in self.violations.items()
            ),
        )
        return (
            row_counts(raw_tables)
            .toDF("table_name", "raw_rows")
            .join(curated_counts, "table_name")
        )

    def constraint_report(self, table: str) -> DataFrame:
        """Return violating row counts per constraint, with the table's published row count."""
        snapshot = self.store.latest()
        visible_count = snapshot[table].count() if table in snapshot else 0
        return constant_rows(
            self.store.spark,
            (
                {
                    "constraint_name": constraint,
                    "violating_rows": lit(row_count).cast("long"),
                    "published": self.published,
                    "visible_rows": lit(visible_count).cast("long"),
                }
                for constraint, row_count in self.violations[
                    table
                ].by_constraint.items()
            ),
        )


def _write(txn: Draft, table: str, df: DataFrame, bucketing: Bucketing) -> Violations:
    """Stage a table and return the not-null violations observed during the write."""
    spec = TABLES[table]
    if table in ORDER_TABLES:
        observer = NullObserver(bucketing.arrange(df), spec)
        txn.replace_bucketed(table, observer.rows, bucketing)
    else:
        observer = NullObserver(df, spec)
        txn.replace(table, observer.rows)
    if spec.join_keys:
        txn.sketch(table, spec.join_keys)
    return observer.violations()


def _validate_and_publish(store: Store, tables: Frames) -> BuildResult:
    """Publish the tables if they and the stored tables referencing them pass all constraints."""
    spark, txn = store.spark, store.draft()
    layer = ChainMap(tables, txn)
    # A single-table rebuild reuses the bucketing of the tables that are not being replaced.
    existing_bucketings = (txn.bucketing(name) for name in txn if name not in tables)
    order_dfs = (layer[name] for name in ORDER_TABLES if name in layer)
    bucketing = next(filter(None, existing_bucketings), None) or Bucketing.fitting(
        spark, "order_id", order_dfs
    )
    null_violations = run_concurrently(
        spark, tables, lambda name: _write(txn, name, tables[name], bucketing)
    )

    def validate_table(table: str) -> Violations:
        return count_violations(
            txn[table], TABLES[table], txn, null_violations.get(table)
        )

    child_tables = (
        name for name in txn if set(tables) & set(TABLES[name].parents.values())
    )
    result = BuildResult(
        store,
        run_concurrently(
            spark, dict.fromkeys([*tables, *child_tables]), validate_table
        ),
    )
    if result.published:
        txn.commit()
    return result


def build_analytics_layer(raw_tables: Frames, store: Store) -> BuildResult:
    """Curate all nine tables and publish them atomically if every constraint passes.

    Rows are never repaired or dropped: a violation is a defect in the export that needs review.
    Published tables are also registered as SQL views named `analytics_<table>`.
    """
    result = _validate_and_publish(store, curate(raw_tables))
    if result.published:
        register_curated_views(store.read())
    return result


def rebuild_table(table: str, df: DataFrame, store: Store) -> BuildResult:
    """Replace one curated table if it and the published tables referencing it remain valid."""
    return _validate_and_publish(store, {table: df})


def publish_bucketed_by_order(tables: Frames, store: Store) -> Snapshot:
    """Publish `ORDER_TABLES` in the curated layout without validation, to debug a bad export.

    The tables only need the columns that downstream readers use.
    """
    spark, txn = store.spark, store.draft()
    bucketing = Bucketing.fitting(
        spark, "order_id", (tables[name] for name in ORDER_TABLES)
    )

    def write_table(name: str) -> None:
        txn.replace_bucketed(name, bucketing.arrange(tables[name]), bucketing)
        txn.sketch(
            name, [key for key in TABLES[name].join_keys if key in tables[name].columns]
        )

    run_concurrently(spark, ORDER_TABLES, write_table)
    return txn.commit()
