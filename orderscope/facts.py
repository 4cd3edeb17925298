"""Fact table joins shared by reports, marts and analyses.

Items, payments and reviews are aggregated to one row per order before they are joined, which
prevents join fan-out. These functions are usually accessed through `Marketplace`.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    when,
)

from orderscope.frames import Frames
from orderscope.functions import rules
from orderscope.functions.conditions import is_true
from orderscope.functions.geo import BoundingBox, great_circle_km
from orderscope.functions.numbers import money_sum
from orderscope.operators.joins import (
    find_hot_keys,
    is_broadcastable,
    join_dimension,
    may_be_skewed,
    salted_lookup,
)
from orderscope.operators.reshape import aggregate
from orderscope.operators.traits import get_table_metadata
from orderscope.sources.schemas import TABLES


def aggregate_item_totals(
    items: DataFrame, *extra_keys: str, skewed: bool = True
) -> DataFrame:
    """Aggregate counts and amounts by order and `extra_keys`. Each item row is one unit sold.

    For two distinct counts, Spark triples the rows and shuffles them twice. When `skewed` is
    false, orders are known to be small, so products and sellers are counted with `collect_set`.
    """

    def count_distinct(column: str) -> Column:
        return (
            F.count_distinct(column)
            if skewed
            else size(collect_set(column)).cast("long")
        )

    return aggregate(
        items,
        "order_id",
        *extra_keys,
        items_count=count("*"),
        unique_products_count=count_distinct("product_id"),
        sellers_count=count_distinct("seller_id"),
        product_value=money_sum("price"),
        freight_value=money_sum("freight_value"),
    )


def is_bucketed_by_order(table: DataFrame) -> bool:
    return get_table_metadata(table).bucketed_by == "order_id"


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order.

    `card_installments` is the maximum over valid card payments, or null if there are none.
    """
    installments = when(rules.has_valid_installments(), col("payment_installments"))
    return aggregate(
        payments,
        "order_id",
        payment_records_count=count("*"),
        payment_methods_count=F.count_distinct("payment_type"),
        total_payment_value=money_sum("payment_value"),
        card_records_count=count_if(rules.is_card_payment()),
        card_installments=F.max(installments),
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews per order. The mean score is used as the order's score everywhere."""
    return aggregate(
        reviews,
        "order_id",
        review_records_count=count("*"),
        avg_review_score=avg("review_score"),
        has_comment=bool_or(rules.has_comment()),
    )


ORDER_DETAILS = ("customer", "items", "payments", "reviews", "variety")
ITEM_DETAILS = ("product", "seller", "reviews")
BUYER_DETAILS = ("items", "payments")
SHIPMENT_DETAILS = ("location", "variety")

# Maps each shipment party to the table that references it by foreign key.
PARTY_TABLES = {"customer": "orders", "seller": "order_items"}


def _drop_variety_unless_requested(
    facts: DataFrame, details: Collection[str]
) -> DataFrame:
    """Drop the distinct product and seller counts unless "variety" is requested.

    They cost more to compute than all other item totals combined.
    """
    return (
        facts
        if "variety" in details
        else facts.drop("unique_products_count", "sellers_count")
    )


def order_facts(tables: Frames, details: Collection[str]) -> DataFrame:
    """Return all orders with status flags, delivery timing and the requested `ORDER_DETAILS`."""
    facts = tables["orders"]
    # These joins are one-to-one, so they cannot be skewed and all share the same partitioning.
    if "items" in details:
        items = tables["order_items"]
        skewed = "variety" in details and may_be_skewed(items, "order_id")
        facts = facts.join(
            aggregate_item_totals(items, skewed=skewed), "order_id", "left"
        )
    for table, aggregate_fn in (
        ("payments", payment_totals),
        ("reviews", review_totals),
    ):
        if table in details:
            facts = facts.join(aggregate_fn(tables[table]), "order_id", "left")
    # Join customers last, since that join loses the partitioning by order_id.
    if "customer" in details:
        customers = tables["customers"].withColumn("has_customer", lit(True))
        facts = join_parent(
            tables, "orders", customers, "customer_id", "left", rows=facts
        )
    # Derive these columns after the joins to avoid shuffling them along with their source columns.
    return _drop_variety_unless_requested(facts, details).withColumns(
        {
            "is_delivered": rules.is_delivered(),
            "is_canceled": rules.is_canceled(),
            "month": rules.purchase_month(),
            "delivery_time_days": rules.delivery_time_days(),
            "delivery_deviation_days": rules.delivery_deviation_days(),
            "is_late": rules.is_late(),
        }
    )


def join_product_categories(tables: Frames) -> DataFrame:
    """Return each product with its original and English category names."""
    products = tables["products"].select("product_id", "product_category_name")
    return join_dimension(
        products, tables["categories"], "product_category_name", "left"
    )


def join_parent(
    tables: Frames,
    child_table: str,
    parents: DataFrame,
    key: str,
    how: str = "inner",
    rows: DataFrame | None = None,
) -> DataFrame:
    """Join `child_table`, or `rows` derived from it, to `parents` on `key`.

    Hot keys, such as the best-selling products, are salted.
    """
    salt_column = next(column for column in TABLES[child_table].key if column != key)
    children = tables[child_table] if rows is None else rows
    hot_keys = find_hot_keys(tables[child_table], key)
    return salted_lookup(
        children, parents, key, how, spread_by=salt_column, hot=hot_keys
    )


def item_facts(
    tables: Frames, orders: DataFrame, details: Collection[str]
) -> DataFrame:
    """Return the items of the given order facts, with month and the requested `ITEM_DETAILS`."""
    order_columns = ["month", "avg_review_score"] if "reviews" in details else ["month"]
    items = join_parent(
        tables, "order_items", orders.select("order_id", *order_columns), "order_id"
    )
    items = items.drop("order_item_id", "shipping_limit_date")
    if "product" in details:
        products = join_product_categories(tables).select(
            "product_id",
            "product_category_name",
            rules.category_label().alias("category"),
            lit(True).alias("has_product"),
        )
        items = join_parent(
            tables, "order_items", products, "product_id", "left", rows=items
        )
    if "seller" in details:
        sellers = tables["sellers"].select(
            "seller_id", "seller_state", lit(True).alias("has_seller")
        )
        items = join_parent(
            tables, "order_items", sellers, "seller_id", "left", rows=items
        )
    return items


def build_payment_facts(tables: Frames, orders: DataFrame) -> DataFrame:
    """Return the payment records of the given order facts."""
    return join_parent(
        tables, "payments", orders.select("order_id"), "order_id", "left_semi"
    )


def buyer_facts(orders: DataFrame, details: Collection[str]) -> DataFrame:
    """Aggregate order facts per buyer, with the requested `BUYER_DETAILS`.

    Buyers are identified by `customer_unique_id`, since each order gets a new `customer_id`.
    """
    measures = {
        "orders": count("*"),
        "last_purchase": F.max("order_purchase_timestamp"),
        # At most one entry per calendar month, regardless of the buyer's order count.
        "active_months": collect_set("month"),
    }
    if "items" in details:
        measures.update(
            items_count=F.sum("items_count"), product_value=money_sum("product_value")
        )
    if "payments" in details:
        measures.update(total_payment_value=money_sum("total_payment_value"))
    return aggregate(orders, "customer_unique_id", **measures)


def shipment_facts(
    tables: Frames, orders: DataFrame, details: Collection[str], area: BoundingBox
) -> DataFrame:
    """Return item totals, both addresses and requested `SHIPMENT_DETAILS` per order and seller."""
    destinations = orders.select(
        "order_id",
        "is_delivered",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )
    items = tables["order_items"]
    if hot_keys := find_hot_keys(items, "order_id"):
        item_totals = aggregate_item_totals(items, "seller_id")
        joined = salted_lookup(
            item_totals, destinations, "order_id", spread_by="seller_id", hot=hot_keys
        )
    else:
        # One shuffle by order_id is reused by this aggregation, the join and later order totals.
        partitioned_items = (
            items if is_bucketed_by_order(items) else items.repartition("order_id")
        )
        item_totals = aggregate_item_totals(partitioned_items, "seller_id")
        joined = item_totals.join(destinations, "order_id")
    joined = joined.drop("sellers_count")
    shipments = join_parent(
        tables, "order_items", tables["sellers"], "seller_id", rows=joined
    )
    if "location" in details:
        shipments = add_shipment_geolocation(tables, shipments, area)
    return _drop_variety_unless_requested(shipments, details)


def join_on_zip_prefix(
    tables: Frames, shipments: DataFrame, party: str, places: DataFrame
) -> DataFrame:
    """Left join `places` to shipments on the ZIP prefix of `party`, a key of `PARTY_TABLES`.

    If `places` is too large to broadcast, hot prefixes are salted. A prefix is hot if many parties
    share it, or if it belongs to a single party with many shipments.
    """
    prefix_column = f"{party}_zip_code_prefix"
    if is_broadcastable(places):
        return join_dimension(shipments, places, prefix_column, "left")
    parties, key = tables[f"{party}s"], f"{party}_id"
    hot_prefixes = find_hot_keys(parties, prefix_column)
    if hot_ids := find_hot_keys(tables[PARTY_TABLES[party]], key):
        prefix_by_id = dict(
            parties.filter(col(key).isin(hot_ids))
            .groupBy(key)
            .agg(F.min(prefix_column))
            .collect()
        )
        ranked = [
            *enumerate(hot_prefixes),
            *enumerate(
                prefix_by_id[party_id]
                for party_id in hot_ids
                if party_id in prefix_by_id
            ),
        ]
        hot_prefixes = [
            prefix for _, prefix in sorted(ranked, key=lambda entry: entry[0])
        ]
    return salted_lookup(
        shipments, places, prefix_column, "left", spread_by="order_id", hot=hot_prefixes
    )


def add_shipment_geolocation(
    tables: Frames, shipments: DataFrame, area: BoundingBox
) -> DataFrame:
    """Add customer and seller coordinates, and the distance between them, to shipment facts.

    `geocoded_distance_km` uses any matched coordinates. `distance_km` is null unless
    `has_valid_geolocation` is true: each point is inside `area` and matches its party's state.
    """
    is_valid = lit(True)
    for party in PARTY_TABLES:
        geocodes = tables["geolocation"].select(
            col("geolocation_zip_code_prefix").alias(f"{party}_zip_code_prefix"),
            lit(True).alias(f"{party}_geocoded"),
            col("geolocation_lat").alias(f"{party}_lat"),
            col("geolocation_lng").alias(f"{party}_lng"),
            col("geolocation_state").alias(f"{party}_geocoded_state"),
        )
        shipments = join_on_zip_prefix(tables, shipments, party, geocodes)
        is_valid &= area.contains(f"{party}_lat", f"{party}_lng")
        is_valid &= col(f"{party}_geocoded_state") == col(f"{party}_state")
    distance = great_circle_km(
        "customer_lat", "customer_lng", "seller_lat", "seller_lng"
    )
    return shipments.withColumns(
        {
            "has_valid_geolocation": is_true(is_valid),
            "geocoded_distance_km": distance,
            "distance_km": when(is_valid, distance),
        }
    )
