"""Incrementally update the stored orders table and its monthly summary between full refreshes.

Orders are partitioned by key bucket and purchase month, and the summary keeps a partial aggregate
per partition. An update therefore touches only its order's old and new partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
    zeroifnull,
)

from orderscope.facts import aggregate_item_totals
from orderscope.functions import rules
from orderscope.functions.numbers import money_sum
from orderscope.operators.joins import with_match_flag
from orderscope.operators.reshape import aggregate
from orderscope.sources import upserts
from orderscope.sources.schemas import BIGINT, TABLES, TIMESTAMP
from orderscope.sources.scratch import materialize
from orderscope.sources.snapshots import Draft, Snapshot, Store

_ORDERS_SPEC = TABLES["orders"]
_ORDERS_TABLE = upserts.KeyedTable(
    "orders", _ORDERS_SPEC.key, "order_purchase_timestamp"
)
_ORDER_VALUES_TABLE = upserts.KeyedTable("order_values", _ORDERS_SPEC.key)
_REJECTED_UPDATES_TABLE = upserts.KeyedTable("rejected_updates", ("update_id",))


def initialize_orders(orders: DataFrame, store: Store) -> Snapshot:
    """Overwrite the stored `orders` table with a full export."""
    txn = store.draft()
    replace_orders(txn, orders)
    return txn.commit()


def replace_orders(txn: Draft, orders: DataFrame) -> None:
    """Overwrite `orders` like `initialize_orders`, but within an existing transaction."""
    null_version_columns = {
        "last_update_id": lit(None).cast(BIGINT),
        "last_changed_at": lit(None).cast(TIMESTAMP),
    }
    _ORDERS_TABLE.replace(txn, orders.withColumns(null_version_columns))


def with_rejection_reason(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a `reason` column listing the `orders` constraints an update violates, or null if none."""
    referenced_ids = updates.select("customer_id")
    existing_ids = upserts.filter_by_keys(
        customers.select("customer_id"), referenced_ids, "left_semi"
    )
    flagged = with_match_flag(
        updates, existing_ids, "customer_known", spread_by="update_id"
    )
    violations = concat_ws(
        ", ",
        *(
            when(isnull(column), f"missing {column}")
            for column in _ORDERS_SPEC.required
        ),
        when(isnotnull("customer_id") & ~col("customer_known"), "unknown customer"),
    )
    return flagged.withColumn("reason", nullif(violations, lit(""))).drop(
        "customer_known"
    )


def merge_updates(updates: DataFrame, customers: DataFrame, store: Store) -> Snapshot:
    """Upsert the latest valid version of each order and add invalid updates to `rejected_updates`.

    Each stored row tracks its version, so the merge is idempotent and does not depend on how
    updates are ordered or split across runs.
    """
    txn = store.draft()
    apply_updates(txn, updates, customers)
    return txn.commit()


def validate_updates(txn: Draft, updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the valid updates, and deduplicate and upsert invalid ones into `rejected_updates`."""
    validated = materialize(with_rejection_reason(updates, customers))
    _REJECTED_UPDATES_TABLE.upsert(
        txn, validated.filter(isnotnull("reason")).dropDuplicates(["update_id"])
    )
    return validated.filter(isnull("reason")).drop("reason")


def apply_updates(txn: Draft, updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Merge like `merge_updates` within an existing transaction, and return the upserted orders."""
    valid_updates = validate_updates(txn, updates, customers).select(
        *_ORDERS_SPEC.columns,
        col("update_id").alias("last_update_id"),
        col("changed_at").alias("last_changed_at"),
    )
    version = struct("last_changed_at", "last_update_id")
    deduplicated = aggregate(
        valid_updates, "order_id", row=max_by(struct(*valid_updates.columns), version)
    )
    latest_updates = materialize(deduplicated.select("row.*"))
    stored_orders = _ORDERS_TABLE.rows_for(txn, latest_updates).select(
        "order_id", struct("*").alias("old")
    )
    stored_version = struct("old.last_changed_at", "old.last_update_id")
    is_newer = isnull("old.last_update_id") | (version > stored_version)
    newer_updates = materialize(
        latest_updates.join(stored_orders, "order_id", "left").filter(is_newer)
    )
    superseded_rows = newer_updates.dropna(subset=["old"]).select("old.*")
    _ORDERS_TABLE.upsert(txn, newer_updates.drop("old"), superseded_rows)
    return newer_updates.drop("old")


def _partial_sales_aggregates(
    orders: DataFrame, order_values: DataFrame, partition: Column
) -> DataFrame:
    """Aggregate status counts, late deliveries and delivered GMV per partition and month."""
    return aggregate(
        orders.join(order_values, "order_id", "left"),
        partition.alias(upserts.SOURCE_PART),
        rules.purchase_month().alias("month"),
        total_orders=count("*"),
        delivered_orders=count_if(rules.is_delivered()),
        canceled_orders=count_if(rules.is_canceled()),
        late_orders=count_if(rules.is_late()),
        product_gmv=money_sum(when(rules.is_delivered(), col("product_value"))),
    )


def _monthly_sales(partials: DataFrame) -> DataFrame:
    counts = {
        name: F.sum(name) for name in partials.columns if name.endswith("_orders")
    }
    gmv = zeroifnull(money_sum("product_gmv"))
    return aggregate(partials, "month", **counts, product_gmv=gmv)


def refresh_monthly_sales(
    orders_snapshot: Snapshot, items: DataFrame, store: Store
) -> DataFrame:
    """Incrementally refresh `monthly_sales` from the stored orders and return it.

    The summary tracks its source files. Only partitions rewritten since the last refresh are
    reaggregated, and months with no remaining orders are removed. The `refreshed` flag marks the
    months affected by the latest such change. Updates never change items, so `items` is aggregated
    per order only when every partition has changed; other runs look up the stored totals.
    """
    summary = store.latest()
    current_partitions = orders_snapshot.parts("orders")
    stale_partitions = upserts.get_changed_parts(
        summary.notes.get("order_parts", {}), current_partitions
    )
    month = col("month").cast("string")
    if stale_partitions or not summary:
        txn = store.draft()
        if stale_partitions >= current_partitions.keys():
            order_values = aggregate_item_totals(items).select(
                "order_id", "product_value"
            )
            _ORDER_VALUES_TABLE.replace(
                txn, order_values, sized_like=orders_snapshot["orders"]
            )
        affected_orders = orders_snapshot.read_parts("orders", stale_partitions)
        order_values = _ORDER_VALUES_TABLE.rows_for(txn, affected_orders)
        new_partials = _partial_sales_aggregates(
            affected_orders, order_values, _ORDERS_TABLE.part(orders_snapshot)
        )
        partials = upserts.update_partial_sums(
            txn, "partial_sales", new_partials, stale_partitions
        )
        stale_months = sorted(set(map(upserts.month_of_part, stale_partitions)))
        recomputed = _monthly_sales(partials.filter(month.isin(stale_months)))
        txn.replace_parts("monthly_sales", recomputed, month, stale_months)
        summary = txn.commit(
            order_parts=current_partitions, refreshed=stale_months if summary else []
        )
    return summary["monthly_sales"].withColumn(
        "refreshed", month.isin(summary.notes["refreshed"])
    )
