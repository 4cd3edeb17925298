"""Validation checks for the customer and geography reports."""

import math

from pyspark.sql.functions import col, isnull, when

from orderscope.functions.geo import EARTH_RADIUS_KM
from orderscope.operators.checks import Check, count, expect_no_rows, total
from orderscope.reports.customers import FREQUENCY_GROUPS
from orderscope.reports.geography import sales_by_destination
from orderscope.validation.evidence import Evidence


def customer_checks(evidence: Evidence) -> dict[str, Check]:
    """Build checks that every customer grouping counts each buyer and order exactly once."""
    frequency, customer_value, monthly_buyers, cohorts, rfm = evidence.fetch(
        "purchase_frequency",
        "customer_value",
        "new_vs_returning",
        "cohort_retention",
        "buyer_rfm",
    )
    per_buyer = evidence.market.buyers("items", "payments")
    expected_buyers = evidence.control("buyers", "delivered_customers")
    expected_orders = evidence.control("orders", "delivered_orders")
    expected_gmv = evidence.control("items", "product_gmv")

    is_repeat = (col("order_frequency") != FREQUENCY_GROUPS[0]).cast("int")
    new = col("new_buyers")
    returning = col("returning_buyers")
    cohort_age = col("month_number")
    cohort_size = col("cohort_size")
    active = col("active_customers")
    return {
        "frequency_customers_match": Check(
            expected_buyers, total(frequency, "customers")
        ),
        "frequency_repeat_customers_match": Check(
            evidence.control("buyers", "repeat_customers"),
            total(frequency, is_repeat * col("customers")),
        ),
        # Check the input of the frequency report; the value report's input also joins in totals.
        "customer_order_counts_match_delivered_orders": Check(
            expected_orders, total(evidence.market.buyers(), "orders")
        ),
        "customer_count_matches_overall": Check(
            expected_buyers, total(customer_value, "customers")
        ),
        "customer_orders_match_overall": Check(
            expected_orders, total(per_buyer, "orders")
        ),
        "customer_items_match_overall": Check(
            evidence.control("items", "items_sold"), total(per_buyer, "items_count")
        ),
        "customer_gmv_matches_overall": Check(
            expected_gmv, total(per_buyer, "product_value")
        ),
        "customer_payment_value_matches_overall": Check(
            evidence.control("payments", "total_payment_value"),
            total(per_buyer, "total_payment_value"),
        ),
        "monthly_active_equals_new_plus_returning": expect_no_rows(
            monthly_buyers, col("monthly_active_buyers") != new + returning
        ),
        "each_customer_is_new_exactly_once": Check(
            expected_buyers, total(monthly_buyers, new), as_gap=True
        ),
        "cohort_month_zero_equals_cohort_size": expect_no_rows(
            cohorts, (cohort_age == 0) & (active != cohort_size)
        ),
        "cohort_active_customers_exceed_size": expect_no_rows(
            cohorts, active > cohort_size
        ),
        "negative_cohort_month_number": expect_no_rows(cohorts, cohort_age < 0),
        "cohort_customers_match_delivered_customers": Check(
            expected_buyers,
            total(cohorts, when(cohort_age == 0, cohort_size)),
            as_gap=True,
        ),
        "rfm_customer_count_matches": Check(expected_buyers, count(rfm)),
        "rfm_frequency_matches_delivered_orders": Check(
            expected_orders, total(rfm, "frequency")
        ),
        "rfm_monetary_matches_product_gmv": Check(expected_gmv, total(rfm, "monetary")),
        "rfm_recency_less_than_one": expect_no_rows(rfm, col("recency_days") < 1),
        "rfm_frequency_less_than_one": expect_no_rows(rfm, col("frequency") < 1),
        "rfm_null_monetary": expect_no_rows(rfm, isnull("monetary")),
    }


def geography_checks(evidence: Evidence) -> dict[str, Check]:
    """Build checks that state and city totals reconcile and that distances are within range."""
    market = evidence.market
    customer_states, seller_states, distances = evidence.fetch(
        "customer_states", "seller_states", "distance_summary"
    )
    cities = sales_by_destination(market, "state", "city")
    expected_orders = evidence.control("orders", "delivered_orders")
    expected_items = evidence.control("items", "items_sold")
    expected_gmv = evidence.control("items", "product_gmv")

    orders = market.delivered_orders("customer")
    geocoded = market.delivered_shipments("location").filter(
        col("customer_geocoded") & col("seller_geocoded")
    )
    distance_km = col("geocoded_distance_km")
    return {
        "customer_state_orders_match_overall": Check(
            expected_orders, total(customer_states, "orders")
        ),
        "customer_state_items_match_overall": Check(
            expected_items, total(customer_states, "items_sold")
        ),
        "customer_state_gmv_matches_overall": Check(
            expected_gmv, total(customer_states, "product_gmv")
        ),
        "customer_city_orders_match_overall": Check(
            expected_orders, total(cities, "orders")
        ),
        "customer_city_items_match_overall": Check(
            expected_items, total(cities, "items_sold")
        ),
        "customer_city_gmv_matches_overall": Check(
            expected_gmv, total(cities, "product_gmv")
        ),
        "seller_state_items_match_overall": Check(
            expected_items, total(seller_states, "items_sold")
        ),
        "seller_state_gmv_matches_overall": Check(
            expected_gmv, total(seller_states, "product_gmv")
        ),
        "geolocation_pairs_match_distance_pairs": Check(
            evidence.control("shipments", "geocoded_pairs"),
            total(distances, "pairs_with_distance"),
        ),
        "delivered_orders_without_customer_state": expect_no_rows(
            orders, isnull("customer_state")
        ),
        "delivered_orders_without_customer_city": expect_no_rows(
            orders, isnull("customer_city")
        ),
        "delivered_items_without_seller_state": expect_no_rows(
            market.sold_items("seller"), isnull("seller_state")
        ),
        "negative_customer_seller_distance": expect_no_rows(geocoded, distance_km < 0),
        "distance_exceeds_half_earth_circumference": expect_no_rows(
            geocoded, distance_km > math.pi * EARTH_RADIUS_KM
        ),
        "null_distance_after_geo_join": expect_no_rows(geocoded, distance_km.isNull()),
    }
