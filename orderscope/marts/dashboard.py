"""The six dashboard marts. All but the installment mart cover orders of every status.

Categories, sellers and payments have separate marts, so filtering a dashboard on one of them never
inflates the order mart's totals through join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    month,
    when,
    year,
)

from orderscope.facts import (
    ORDER_DETAILS,
    join_product_categories,
    aggregate_item_totals,
    join_parent,
)
from orderscope.functions import rules
from orderscope.marketplace import Marketplace
from orderscope.operators.joins import may_be_skewed, with_group_count
from orderscope.operators.reshape import aggregate


def with_buyer_history(orders: DataFrame, skewed: bool = True) -> DataFrame:
    """Add each buyer's delivered order count within `orders` and a repeat-customer flag."""
    orders_with_counts = with_group_count(
        orders,
        key="customer_unique_id",
        name="customer_delivered_orders",
        spread_by="order_id",
        where=col("is_delivered"),
        skewed=skewed,
    )
    return orders_with_counts.withColumn(
        "is_repeat_customer", col("customer_delivered_orders") > 1
    )


def dashboard_orders(market: Marketplace) -> DataFrame:
    """Return one row per order. Missing counts are 0; missing amounts and scores stay null.

    The repeat-customer flag uses the buyer's full history, so it is also set on their first order.
    """
    orders = market.tables["orders"]
    customers = market.tables["customers"]
    skewed = may_be_skewed(orders, "customer_id") or may_be_skewed(
        customers, "customer_unique_id"
    )
    mart = with_buyer_history(market.orders(*ORDER_DETAILS), skewed).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        "is_delivered",
        "is_canceled",
        "order_purchase_timestamp",
        col("order_purchase_timestamp").cast("date").alias("order_purchase_date"),
        col("month").alias("order_month"),
        year("month").alias("order_year"),
        month("month").alias("order_month_number"),
        "customer_city",
        "customer_state",
        "customer_delivered_orders",
        "is_repeat_customer",
        "items_count",
        "unique_products_count",
        "sellers_count",
        "product_value",
        "freight_value",
        "payment_records_count",
        "total_payment_value",
        "review_records_count",
        "avg_review_score",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "delivery_time_days",
        "delivery_deviation_days",
        "is_late",
    )
    return mart.fillna(0, [name for name in mart.columns if name.endswith("_count")])


def dashboard_order_categories(market: Marketplace) -> DataFrame:
    """Return one row per order and source category, with the category's display name."""
    products = join_product_categories(market.tables).select(
        "product_id",
        coalesce("product_category_name", lit("unknown")).alias(
            "product_category_name"
        ),
        rules.category_label("Unknown").alias("category_name"),
    )
    items = join_parent(market.tables, "order_items", products, "product_id")
    skewed = may_be_skewed(market.tables["order_items"], "order_id")
    # When partitioned by product, an order's items are rarely co-located, so partial aggregation
    # would only widen the shuffled rows.
    by_order = items if skewed else items.repartition("order_id")
    return aggregate_item_totals(
        by_order, "product_category_name", "category_name", skewed=skewed
    )


def dashboard_order_sellers(market: Marketplace) -> DataFrame:
    """Return one row per order and seller, with the distance if both geolocations are valid."""
    return market.shipments("location", "variety").select(
        "order_id",
        "seller_id",
        "seller_city",
        "seller_state",
        "customer_city",
        "customer_state",
        "customer_lat",
        "customer_lng",
        "seller_lat",
        "seller_lng",
        "has_valid_geolocation",
        "items_count",
        "unique_products_count",
        "product_value",
        "freight_value",
        "distance_km",
    )


def order_distances(shipments: DataFrame) -> DataFrame:
    """Aggregate shipment distances to one row per order.

    Distances are null if any shipment has an invalid geolocation, as it could be the farthest.
    """
    all_valid = bool_and("has_valid_geolocation")
    return aggregate(
        shipments,
        "order_id",
        seller_pairs_count=count("*"),
        valid_geo_pairs_count=count_if("has_valid_geolocation"),
        has_complete_geolocation=all_valid,
        max_seller_distance_km=when(all_valid, F.max("distance_km")),
        avg_seller_distance_km=when(all_valid, avg("distance_km")),
    )


def dashboard_order_geography(market: Marketplace) -> DataFrame:
    """Return one row of seller distance metrics per order that has items."""
    return order_distances(market.shipments("location"))


def dashboard_payments(market: Marketplace) -> DataFrame:
    """Return one row per payment record, with eligibility flags for installment analyses."""
    payments = with_group_count(
        market.tables["payments"],
        key="order_id",
        name="payment_records_count",
        spread_by="payment_sequential",
        skewed=may_be_skewed(market.tables["payments"], "order_id"),
    )
    return payments.withColumns(
        {
            "is_single_payment_order": col("payment_records_count") == 1,
            "has_valid_installments": rules.has_valid_installments(),
            "has_invalid_installments": rules.has_invalid_installments(),
        }
    )


def card_orders(market: Marketplace, *details: str) -> DataFrame:
    """Return delivered orders whose only payment is a card payment with valid installments.

    These are the only orders where the installment count applies to the whole order.
    """
    orders = market.delivered_orders("items", "payments", *details).withColumnsRenamed(
        {"card_installments": "installments", "product_value": "product_gmv"}
    )
    return orders.filter(
        (col("payment_records_count") == 1) & isnotnull("installments")
    )


def single_card_orders(market: Marketplace, *details: str) -> DataFrame:
    """Return the `card_orders` that have items."""
    return card_orders(market, *details).filter(isnotnull("items_count"))


def dashboard_installment_orders(market: Marketplace) -> DataFrame:
    """Return one row per order in `single_card_orders`, with its installments and order value."""
    return single_card_orders(market, "customer").select(
        "order_id",
        col("order_purchase_timestamp").cast("date").alias("order_purchase_date"),
        col("month").alias("order_month"),
        "customer_unique_id",
        "customer_state",
        "installments",
        col("total_payment_value").cast("decimal(10,2)").alias("payment_value"),
        "product_gmv",
    )
