"""Checks that each mart has its declared grain and reconciles with its source tables."""

from pyspark.sql.functions import col, isnotnull, when

from orderscope.frames import Frames
from orderscope.operators.checks import Check, count, expect_no_rows, total, unique


def mart_checks(tables: Frames, marts: Frames, totals: Frames) -> dict[str, Check]:
    """Build checks that reconcile `marts` with the curated `tables` and their control `totals`."""
    return {
        **_order_checks(marts, totals),
        **_item_checks(tables, marts, "categories", "product_category_name"),
        **_item_checks(tables, marts, "sellers", "seller_id"),
        **_distance_checks(marts),
        **_payment_checks(tables, marts, totals),
    }


def _order_checks(marts: Frames, totals: Frames) -> dict[str, Check]:
    mart = marts["dashboard_orders"]
    order_totals = totals["orders"]

    def check_delivered_total(
        subject: str, control_column: str, mart_column: str
    ) -> Check:
        delivered_value = when(col("is_delivered"), col(mart_column))
        return Check(
            total(totals[subject], control_column), total(mart, delivered_value)
        )

    return {
        "dashboard_orders_row_count_matches": Check(
            total(order_totals, "total_orders"), count(mart)
        ),
        "dashboard_orders_order_id_unique": unique(mart, "order_id"),
        "dashboard_orders_delivered_count_matches": Check(
            total(order_totals, "delivered_orders"), count(mart, "is_delivered")
        ),
        "dashboard_orders_canceled_count_matches": Check(
            total(order_totals, "canceled_orders"), count(mart, "is_canceled")
        ),
        "dashboard_orders_items_sold_matches": check_delivered_total(
            "items", "items_sold", "items_count"
        ),
        "dashboard_orders_product_gmv_matches": check_delivered_total(
            "items", "product_gmv", "product_value"
        ),
        "dashboard_orders_payment_value_matches": check_delivered_total(
            "payments", "total_payment_value", "total_payment_value"
        ),
    }


def _item_checks(
    tables: Frames, marts: Frames, dimension: str, key: str
) -> dict[str, Check]:
    """Build checks for a mart that aggregates items by order and `key`."""
    items = tables["order_items"]
    mart = marts[f"dashboard_order_{dimension}"]
    checks = {
        "grain_unique": unique(mart, "order_id", key),
        "items_match": Check(count(items), total(mart, "items_count")),
        "product_value_matches": Check(
            total(items, "price"), total(mart, "product_value")
        ),
        "freight_matches": Check(
            total(items, "freight_value"), total(mart, "freight_value")
        ),
    }
    return {
        f"dashboard_{dimension}_{suffix}": check for suffix, check in checks.items()
    }


def _distance_checks(marts: Frames) -> dict[str, Check]:
    order_sellers = marts["dashboard_order_sellers"]
    orders = marts["dashboard_order_geography"]
    return {
        "seller_geo_flag_distance_consistent": expect_no_rows(
            order_sellers,
            ~isnotnull("distance_km").eqNullSafe(col("has_valid_geolocation")),
        ),
        "negative_distance": expect_no_rows(order_sellers, col("distance_km") < 0),
        "dashboard_order_geography_grain_unique": unique(orders, "order_id"),
        "dashboard_order_geography_complete_flag_consistent": expect_no_rows(
            orders,
            ~isnotnull("max_seller_distance_km").eqNullSafe(
                col("has_complete_geolocation")
            ),
        ),
    }


def _payment_checks(tables: Frames, marts: Frames, totals: Frames) -> dict[str, Check]:
    source = tables["payments"]
    payments = marts["dashboard_payments"]
    paid_order_totals = totals["paid_orders"]
    installments = marts["dashboard_installment_orders"]
    return {
        "dashboard_payments_record_count_matches": Check(
            count(source), count(payments)
        ),
        "dashboard_payments_grain_unique": unique(
            payments, "order_id", "payment_sequential"
        ),
        "dashboard_payments_value_matches": Check(
            total(source, "payment_value"), total(payments, "payment_value")
        ),
        "dashboard_installments_order_count_matches": Check(
            total(paid_order_totals, "single_card_orders"), count(installments)
        ),
        "dashboard_installments_order_id_unique": unique(installments, "order_id"),
        "dashboard_installments_gmv_matches": Check(
            total(paid_order_totals, "single_card_gmv"),
            total(installments, "product_gmv"),
        ),
    }
