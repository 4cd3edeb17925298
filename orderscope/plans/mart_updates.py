"""Incrementally update the dashboard marts as orders change, and record the changes.

The marts share a store with the merged orders, so both are committed atomically. The `mart_changes`
table lists each mart and order affected by the latest run that merged any updates.

The store also holds every source table needed to rebuild mart rows and a buyer-to-order index, all
bucketed by key. An update therefore reads only the relevant buckets, regardless of table size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    struct,
    when,
)

from orderscope.facts import PARTY_TABLES
from orderscope.frames import run_concurrently
from orderscope.functions import rules
from orderscope.functions.conditions import is_true
from orderscope.marketplace import DETAILS, Marketplace
from orderscope.marts import MARTS, all_marts
from orderscope.marts.dashboard import with_buyer_history
from orderscope.marts.views import register_mart_views
from orderscope.operators.reshape import aggregate, union_labelled
from orderscope.plans.order_updates import apply_updates, replace_orders
from orderscope.sources.scratch import materialize
from orderscope.sources.snapshots import Draft, Snapshot, Store
from orderscope.sources.upserts import KeyedTable, filter_by_keys

# Marts that depend on columns of the orders table, mapped to their keys. The other two expose only
# item and payment data, which updates never change.
AFFECTED_MARTS = {
    "dashboard_orders": ("order_id",),
    "dashboard_order_sellers": ("order_id", "seller_id"),
    "dashboard_order_geography": ("order_id",),
    "dashboard_installment_orders": ("order_id",),
}

# Source tables for those marts, each keyed by the join key used to look up an order's rows.
SOURCES = {
    table.name: table
    for table in (
        KeyedTable("customers", ("customer_id",)),
        KeyedTable("order_items", ("order_id",)),
        KeyedTable("payments", ("order_id",)),
        KeyedTable("reviews", ("order_id",)),
        KeyedTable("sellers", ("seller_id",)),
        KeyedTable("geolocation", ("geolocation_zip_code_prefix",)),
    )
}

_BUYER_KEY = "customer_unique_id"
# Each entry locates an order's mart row and has enough to compute buyer history without reading it.
BUYER_INDEX = KeyedTable(
    "buyer_orders", (_BUYER_KEY, "order_id"), "order_month", bucketed_by=(_BUYER_KEY,)
)
_BUYER_INDEX_COLUMNS = (*BUYER_INDEX.key, "order_month", "is_delivered")
_BUYER_HISTORY_COLUMNS = ("customer_delivered_orders", "is_repeat_customer")

_MONTH_PARTITIONED_MARTS = ("dashboard_orders", "dashboard_installment_orders")
_RELATIVE_TOLERANCE = 1e-9


def initialize_marts(market: Marketplace, store: Store) -> Snapshot:
    """Fully refresh the stored orders, marts and lookup tables used by incremental updates."""
    txn, marts = store.draft(), all_marts(market)
    orders = market.tables["orders"]
    months = orders.select(rules.purchase_month().alias("order_month"))

    def write_table(name: str) -> None:
        if name == "orders":
            replace_orders(txn, orders)
        elif name in SOURCES:
            SOURCES[name].replace(txn, market.tables[name])
        else:
            _mart_table(name).replace(txn, marts[name], months)

    run_concurrently(store.spark, [*MARTS, "orders", *SOURCES], write_table)
    BUYER_INDEX.replace(txn, txn["dashboard_orders"].select(*_BUYER_INDEX_COLUMNS))
    return txn.commit()


def propagate_updates(updates: DataFrame, store: Store) -> Snapshot:
    """Merge the updates, rebuild mart rows for affected orders only, and register the mart views.

    Reruns are idempotent.
    """
    txn = store.draft()
    orders = apply_updates(txn, updates, SOURCES["customers"].rows_for(txn, updates))
    if "mart_changes" not in txn or not orders.isEmpty():
        rebuilt = all_marts(_marketplace_for_orders(txn, orders))
        changes = run_concurrently(
            store.spark,
            AFFECTED_MARTS,
            lambda name: _replace_changed_orders(txn, name, orders, rebuilt[name]),
        )
        txn.replace("mart_changes", union_labelled(changes, "mart"))
    snapshot = txn.commit()
    register_mart_views({name: snapshot[name] for name in MARTS})
    return snapshot


def _mart_table(mart: str) -> KeyedTable:
    return KeyedTable(
        mart, ("order_id",), "order_month" if mart in _MONTH_PARTITIONED_MARTS else None
    )


def _marketplace_for_orders(txn: Draft, orders: DataFrame) -> Marketplace:
    """Build a `Marketplace` limited to the given orders and their related rows."""

    def lookup_rows(name: str, keys: DataFrame = orders) -> DataFrame:
        return materialize(SOURCES[name].rows_for(txn, keys))

    spark = orders.sparkSession
    tables = run_concurrently(
        spark, ("customers", "order_items", "payments", "reviews"), lookup_rows
    )
    tables["sellers"] = lookup_rows("sellers", tables["order_items"])
    customer_zips, seller_zips = (
        tables[f"{party}s"].select(f"{party}_zip_code_prefix") for party in PARTY_TABLES
    )
    tables["geolocation"] = lookup_rows(
        "geolocation",
        customer_zips.union(seller_zips).toDF(*SOURCES["geolocation"].key),
    )
    market = Marketplace(spark, {**tables, "orders": orders})
    return market.sharing(orders=DETAILS["orders"], shipments=DETAILS["shipments"])


def _replace_changed_orders(
    txn: Draft, mart: str, orders: DataFrame, after: DataFrame
) -> DataFrame:
    """Upsert a mart's rows only for orders whose rows changed, and return the diff."""
    table = _mart_table(mart)
    before, after = materialize(table.rows_for(txn, orders)), materialize(after)
    if mart == "dashboard_orders":
        before, after = _with_buyer_histories(txn, before, after)
    changes = materialize(_diff_orders(before, after, AFFECTED_MARTS[mart]))
    changed_keys = changes.select("order_id")
    new_rows, old_rows = (
        filter_by_keys(df, changed_keys, "left_semi") for df in (after, before)
    )
    table.upsert(txn, new_rows, old_rows)
    return changes


def _with_buyer_histories(
    txn: Draft, before: DataFrame, after: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Update the buyer index and use it to recompute each affected buyer's history.

    Buyer history is denormalized onto every order, so a buyer's other orders are read and added to
    both `before` and `after`, but only if the buyer's delivered order count changed.
    """
    old_entries = before.select(*_BUYER_INDEX_COLUMNS)
    new_entries = after.select(*_BUYER_INDEX_COLUMNS)
    deltas = old_entries.withColumn("sign", lit(-1)).union(
        new_entries.withColumn("sign", lit(1))
    )
    net_deltas = materialize(
        aggregate(deltas, *_BUYER_INDEX_COLUMNS, sign=F.sum("sign"))
    )
    added, removed = (
        net_deltas.filter(col("sign") == sign).drop("sign") for sign in (1, -1)
    )
    BUYER_INDEX.upsert(txn, added, removed)

    index_entries = materialize(BUYER_INDEX.rows_for(txn, net_deltas))
    delivered_deltas = aggregate(
        net_deltas.filter("is_delivered"), _BUYER_KEY, gain=F.sum("sign")
    )
    stale_entries = filter_by_keys(
        index_entries,
        delivered_deltas.filter("gain != 0").select(_BUYER_KEY),
        "left_semi",
    )
    row_locations = materialize(stale_entries.join(after, "order_id", "left_anti"))
    other_orders = materialize(
        _mart_table("dashboard_orders").rows_at(txn, row_locations)
    )
    histories = with_buyer_history(index_entries).select(
        "order_id", *_BUYER_HISTORY_COLUMNS
    )
    recomputed = (
        after.unionByName(other_orders)
        .drop(*_BUYER_HISTORY_COLUMNS)
        .join(histories, "order_id")
    )
    return before.unionByName(other_orders), materialize(
        recomputed.select(*before.columns)
    )


def _diff_orders(
    before: DataFrame, after: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Return the `change` type for each changed order, with `changed_columns` for updates."""
    value_dtypes = {
        name: dtype for name, dtype in sorted(after.dtypes) if name not in key_columns
    }
    old_rows, new_rows = (
        df.select(*key_columns, struct(*value_dtypes)) for df in (before, after)
    )
    joined = old_rows.toDF(*key_columns, "old").join(
        new_rows.toDF(*key_columns, "new"), list(key_columns), "full"
    )

    def is_changed(name: str) -> Column:
        old_value = col("old")[name]
        new_value = col("new")[name]
        is_equal = old_value.eqNullSafe(new_value)
        if value_dtypes[name] == "double":
            tolerance = _RELATIVE_TOLERANCE * greatest(
                F.abs(old_value), F.abs(new_value)
            )
            is_equal |= is_true(F.abs(old_value - new_value) <= tolerance)
        return ~is_equal

    changed_columns = concat_ws(
        ",", *(when(bool_or(is_changed(name)), name) for name in value_dtypes)
    )
    has_old = count("old") > 0
    has_new = count("new") > 0
    return aggregate(
        joined,
        "order_id",
        change=when(~has_old, "inserted")
        .when(~has_new, "deleted")
        .when(changed_columns != "", "updated"),
        changed_columns=when(has_old & has_new, changed_columns),
    ).dropna(subset=["change"])
