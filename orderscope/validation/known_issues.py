"""Missing data and out-of-order timestamps in delivered orders: source issues, not report bugs."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, when, zeroifnull

from orderscope.functions import rules
from orderscope.functions.numbers import money_sum
from orderscope.marketplace import Marketplace
from orderscope.operators.checks import (
    Metric,
    KnownIssue,
    anomaly_status,
    count,
    measure,
)

_INVALID_INSTALLMENTS_CHECK = "credit_card_nonpositive_installments"

# Baseline of known anomalies, with their exact counts and amount. Pass your own for other datasets.
RECORDED_ISSUES = {
    "delivered_orders_without_payment": KnownIssue(1),
    "missing_approval_timestamp": KnownIssue(14),
    "missing_carrier_delivery_timestamp": KnownIssue(2),
    "missing_customer_delivery_timestamp": KnownIssue(8),
    "carrier_before_approval": KnownIssue(1350),
    "customer_delivery_before_carrier": KnownIssue(23),
    "credit_card_orders_excluded_from_installment_analysis": KnownIssue(2),
    "credit_card_nonpositive_installments": KnownIssue(2, Decimal("188.63")),
}

# Order lifecycle milestones and their timestamp columns.
MILESTONES = {
    "purchase": "order_purchase_timestamp",
    "approval": "order_approved_at",
    "carrier_delivery": "order_delivered_carrier_date",
    "customer_delivery": "order_delivered_customer_date",
    "estimated_delivery": "order_estimated_delivery_date",
}

# In each pair, the first milestone must not precede the second.
CHRONOLOGY_RULES = {
    "approval_before_purchase": ("approval", "purchase"),
    "carrier_before_approval": ("carrier_delivery", "approval"),
    "customer_delivery_before_carrier": ("customer_delivery", "carrier_delivery"),
    "customer_delivery_before_purchase": ("customer_delivery", "purchase"),
}


def known_data_issues(
    market: Marketplace, baseline: Mapping[str, KnownIssue] = RECORDED_ISSUES
) -> DataFrame:
    """Count anomalies by type and distinguish exact matches with `baseline` from new issues."""
    enriched_orders = market.delivered_orders("customer", "items", "payments")
    orders = market.delivered_orders("payments")
    invalid_payments = market.delivered_payments().filter(
        rules.has_invalid_installments()
    )
    anomalies = {
        "delivered_orders_without_items": count(enriched_orders, isnull("items_count")),
        "delivered_orders_without_payment": count(
            enriched_orders, isnull("payment_records_count")
        ),
        "delivered_orders_without_customer_unique_id": count(
            enriched_orders, isnull("customer_unique_id")
        ),
        "order_level_join_duplicates": Metric(
            enriched_orders, F.count("*") - count_distinct("order_id")
        ),
        **{
            f"missing_{milestone}_timestamp": count(orders, isnull(column))
            for milestone, column in MILESTONES.items()
        },
        **{
            name: count(orders, col(MILESTONES[later]) < col(MILESTONES[earlier]))
            for name, (later, earlier) in CHRONOLOGY_RULES.items()
        },
        "credit_card_orders_excluded_from_installment_analysis": count(
            orders, (col("card_records_count") > 0) & isnull("card_installments")
        ),
        _INVALID_INSTALLMENTS_CHECK: count(invalid_payments),
    }
    invalid_payment_total = Metric(
        invalid_payments, zeroifnull(money_sum("payment_value"))
    )
    anomaly_counts = measure({**anomalies, "worth": invalid_payment_total}).unpivot(
        "worth", list(anomalies), "check_name", "anomalies"
    )
    affected_amount = when(
        col("check_name") == _INVALID_INSTALLMENTS_CHECK, col("worth")
    )
    return anomaly_counts.select(
        "check_name",
        "anomalies",
        affected_amount.alias("affected_payment_value"),
        anomaly_status(baseline, col("anomalies"), affected_amount).alias("status"),
    )
