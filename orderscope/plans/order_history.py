"""Maintain an SCD Type 2 history of orders for point-in-time reporting.

The store holds `order_history` and all `accepted_updates`. A no-op update creates no version but
must be retained, because a late-arriving update that precedes it can turn it into a real change.
Both tables are bucketed by order, and each run rebuilds only the orders that have updates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    zeroifnull,
)

from orderscope.operators.joins import join_dimension
from orderscope.operators.ranks import SLICE_COLUMN, materialize_range_slices
from orderscope.operators.reshape import aggregate, alias_columns
from orderscope.plans.order_updates import validate_updates
from orderscope.sources.schemas import BIGINT, TABLES, TIMESTAMP
from orderscope.sources.scratch import materialize
from orderscope.sources.snapshots import Snapshot, Store
from orderscope.sources.upserts import KeyedTable

_HISTORY_TABLE = KeyedTable("order_history", ("order_id",))
_ACCEPTED_UPDATES_TABLE = KeyedTable("accepted_updates", ("order_id",))
_TRACKED_COLUMNS = [
    column for column in TABLES["orders"].columns if column != "order_id"
]


def initialize_history(orders: DataFrame, store: Store) -> Snapshot:
    """Reset the history: each exported row becomes version 1, with an unbounded `valid_from`."""
    txn = store.draft()
    null_timestamp = lit(None).cast(TIMESTAMP)
    initial_versions = orders.withColumns(
        {"update_id": lit(None).cast(BIGINT), "valid_from": null_timestamp}
    )
    _HISTORY_TABLE.replace(
        txn, _to_history_rows(initial_versions, lit(1), null_timestamp)
    )
    _ACCEPTED_UPDATES_TABLE.replace(txn, initial_versions.limit(0))
    return txn.commit()


def merge_history_updates(
    updates: DataFrame, customers: DataFrame, store: Store
) -> Snapshot:
    """Merge valid updates into the history and add invalid ones to `rejected_updates`.

    Updates are deduplicated by order and `changed_at`, keeping the highest `update_id`. The merge
    is idempotent and does not depend on how updates are ordered or split across runs.
    """
    txn = store.draft()
    valid_updates = validate_updates(txn, updates, customers).withColumnRenamed(
        "changed_at", "valid_from"
    )
    existing_updates = materialize(_ACCEPTED_UPDATES_TABLE.rows_for(txn, valid_updates))
    latest_update = max_by(struct(*existing_updates.columns), "update_id")
    deduplicated = aggregate(
        existing_updates.unionByName(valid_updates),
        "order_id",
        "valid_from",
        last=latest_update,
    )
    accepted = materialize(deduplicated.select("last.*"))
    _ACCEPTED_UPDATES_TABLE.upsert(txn, accepted, existing_updates)

    existing_history = materialize(_HISTORY_TABLE.rows_for(txn, valid_updates))
    initial_versions = existing_history.filter(isnull("update_id")).select(
        *accepted.columns
    )
    _HISTORY_TABLE.upsert(
        txn,
        materialize(_build_versions(initial_versions.union(accepted))),
        existing_history,
    )
    return txn.commit()


def orders_as_of(history: DataFrame, timestamp: datetime | str) -> DataFrame:
    """Return the orders table as of a wall-clock time, in the schema that reports expect."""
    as_of = lit(str(timestamp)).cast(TIMESTAMP)
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return history.filter(has_started & not_expired).select(*TABLES["orders"].columns)


def _build_versions(states: DataFrame) -> DataFrame:
    """Drop consecutive duplicate states, number the rest, and set `valid_to` from the next version.

    A window per order would skew a heavily updated order onto one task. Instead, states are range
    partitioned into even slices, and only each slice's two boundary orders need cross-slice values.
    """
    sliced = materialize_range_slices(states, "order_id", "valid_from")
    segment_key = ["order_id", SLICE_COLUMN]
    tracked_values = struct(*_TRACKED_COLUMNS)
    slice_bounds = aggregate(
        sliced, SLICE_COLUMN, ends=array(F.min("order_id"), F.max("order_id"))
    )
    boundary_orders = materialize(
        slice_bounds.select(explode("ends").alias("order_id"), SLICE_COLUMN)
    )
    segment_window = Window.partitionBy(*segment_key).orderBy("valid_from")
    cross_slice_window = Window.partitionBy("order_id").orderBy(SLICE_COLUMN)

    def with_cross_slice_columns(df: DataFrame, **exprs: Column) -> DataFrame:
        segments = aggregate(
            join_dimension(df, boundary_orders, segment_key, "left_semi"),
            *segment_key,
            states=count("*"),
            first_from=F.min("valid_from"),
            last_content=F.max(struct("valid_from", tracked_values.alias("content")))[
                "content"
            ],
        )
        return join_dimension(
            df,
            materialize(segments.select(*segment_key, *alias_columns(exprs))),
            segment_key,
            "left",
        )

    with_previous = with_cross_slice_columns(
        sliced, carried=lag("last_content").over(cross_slice_window)
    )
    previous_values = coalesce(lag(tracked_values).over(segment_window), "carried")
    flagged = with_previous.withColumn(
        "is_new", ~tracked_values.eqNullSafe(previous_values)
    )
    changed_states = materialize(flagged.filter("is_new").select(*sliced.columns))
    with_offsets = with_cross_slice_columns(
        changed_states,
        earlier=F.sum("states").over(
            cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        next_from=lead("first_from").over(cross_slice_window),
    )
    version_number = zeroifnull("earlier") + row_number().over(segment_window)
    valid_to = coalesce(lead("valid_from").over(segment_window), "next_from")
    return _to_history_rows(with_offsets, version_number, valid_to)


def _to_history_rows(
    versions: DataFrame, version_number: Column, valid_to: Column
) -> DataFrame:
    return versions.select(
        "order_id",
        version_number.cast("int").alias("version_number"),
        *_TRACKED_COLUMNS,
        "update_id",
        "valid_from",
        valid_to.alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))
