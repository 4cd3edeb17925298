"""Validation checks for the payment, delivery and review reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when, zeroifnull

from orderscope.facts import review_totals
from orderscope.functions import rules
from orderscope.operators.checks import (
    Check,
    Metric,
    equals,
    expect_no_rows,
    expect_shares_sum_to_100,
    total,
)
from orderscope.operators.reshape import aggregate, merge_aggregates
from orderscope.reports.delivery import delivery_counts, freight_sums
from orderscope.reports.payments import card_orders
from orderscope.reports.reviews import monthly_review_metrics
from orderscope.validation.evidence import Evidence


def payment_checks(evidence: Evidence) -> dict[str, Check]:
    """Build checks that reported and excluded payments add up to the control totals."""
    market = evidence.market
    methods_df, installments_df, multiple_payments_df, primary_method_df = (
        evidence.fetch(
            "payment_methods",
            "installment_distribution",
            "multiple_payments",
            "primary_payment_value",
        )
    )
    card_records_df = merge_aggregates(
        aggregate(
            installments_df, reported=zeroifnull(F.sum("credit_card_payment_records"))
        ),
        aggregate(
            market.delivered_payments(), rest=count_if(rules.has_invalid_installments())
        ),
    )
    card_groups_df = aggregate(
        card_orders(market),
        "in_installments",
        orders=count("*"),
        gmv=F.sum("product_value"),
    )
    orders_df = market.delivered_orders("payments")
    record_count = col("payment_records_count")
    method_count = col("payment_methods_count")
    buckets_df = merge_aggregates(
        multiple_payments_df,
        aggregate(
            orders_df,
            one_record=count_if(record_count == 1),
            one_method=count_if(method_count == 1),
        ),
    )

    def check_total(control_name: str, report_df: DataFrame, *columns: str) -> Check:
        return Check(
            evidence.control("paid_orders", control_name),
            total(report_df, sum(map(col, columns))),
        )

    return {
        "payment_method_value_matches_overall": Check(
            evidence.control("payments", "total_payment_value"),
            total(methods_df, "payment_value"),
        ),
        "payment_method_value_shares_sum_to_100": expect_shares_sum_to_100(
            methods_df, "payment_value"
        ),
        "credit_card_installment_records_reconcile": Check(
            evidence.control("payments", "card_records"),
            total(card_records_df, col("reported") + col("rest")),
        ),
        "installment_groups_orders_match": check_total(
            "card_orders", card_groups_df, "orders"
        ),
        "installment_groups_gmv_matches": check_total(
            "card_gmv", card_groups_df, "gmv"
        ),
        "payment_record_buckets_reconcile": check_total(
            "paid_orders",
            buckets_df,
            "one_record",
            "orders_with_multiple_payment_records",
        ),
        "payment_method_buckets_reconcile": check_total(
            "paid_orders",
            buckets_df,
            "one_method",
            "orders_with_multiple_payment_methods",
        ),
        "payment_methods_exceed_payment_records": expect_no_rows(
            orders_df, method_count > record_count
        ),
        "multiple_method_orders_without_multiple_records": expect_no_rows(
            orders_df, (method_count > 1) & (record_count <= 1)
        ),
        "primary_method_orders_match_payment_orders": check_total(
            "paid_orders_with_items", primary_method_df, "orders"
        ),
        "primary_method_gmv_matches_eligible_gmv": check_total(
            "paid_gmv", primary_method_df, "product_gmv"
        ),
    }


def delivery_checks(evidence: Evidence) -> dict[str, Check]:
    """Build checks that reconcile delivery counts and freight overall, by month and by state."""
    market = evidence.market
    overall_df, monthly_df, states_df, freight_df, state_freight_df = evidence.fetch(
        "delivery_performance",
        "monthly_delivery",
        "state_delivery",
        "freight_metrics",
        "state_freight",
    )
    # The grouped reports expose rates, so recompute the underlying counts.
    monthly_counts_df = aggregate(
        market.delivered_orders(), "month", **delivery_counts()
    )
    state_counts_df = aggregate(
        market.delivered_orders("customer", "items"),
        "customer_state",
        **delivery_counts(),
        **freight_sums(),
    )
    timeliness_df = merge_aggregates(
        overall_df,
        aggregate(market.delivered_orders(), in_time=count_if(~col("is_late"))),
    )
    delivered_orders, dated_orders, comparable_orders = (
        evidence.control("orders", f"{prefix}_orders")
        for prefix in ("delivered", "dated", "comparable")
    )
    items_sold, gmv, freight_value = (
        evidence.control("items", name)
        for name in ("items_sold", "product_gmv", "freight_value")
    )
    dated_col = "orders_with_delivery_timestamp"
    comparable_col = "orders_with_delivery_comparison"
    return {
        "delivery_classification_reconciles": Check(
            comparable_orders, total(timeliness_df, col("late_orders") + col("in_time"))
        ),
        "monthly_delivery_orders_match": Check(
            delivered_orders, total(monthly_df, "delivered_orders")
        ),
        "monthly_delivery_date_coverage_matches": Check(
            dated_orders, total(monthly_counts_df, dated_col)
        ),
        "monthly_delivery_comparison_matches": Check(
            comparable_orders, total(monthly_counts_df, comparable_col)
        ),
        "state_delivery_orders_match": Check(
            delivered_orders, total(states_df, "delivered_orders")
        ),
        "state_delivery_date_coverage_matches": Check(
            dated_orders, total(state_counts_df, dated_col)
        ),
        "state_delivery_comparison_matches": Check(
            comparable_orders, total(state_counts_df, comparable_col)
        ),
        "freight_items_match_overall": Check(
            items_sold, total(freight_df, "items_sold")
        ),
        "freight_product_gmv_matches_overall": Check(
            gmv, total(freight_df, "product_gmv")
        ),
        "freight_value_matches_overall": Check(
            freight_value, total(freight_df, "total_freight_value")
        ),
        "state_freight_items_match": Check(
            items_sold, total(state_counts_df, "items_sold")
        ),
        "state_freight_gmv_matches": Check(gmv, total(state_freight_df, "product_gmv")),
        "state_freight_value_matches": Check(
            freight_value, total(state_freight_df, "total_freight_value")
        ),
    }


def review_checks(evidence: Evidence) -> dict[str, Check]:
    """Build checks on score ranges and review totals by satisfaction, month and timeliness."""
    overall_df, satisfaction_df, monthly_df, timeliness_df = evidence.fetch(
        "review_metrics",
        "satisfaction_distribution",
        "monthly_reviews",
        "reviews_by_timeliness",
    )
    monthly_counts_df = monthly_review_metrics(evidence.market)
    scores_df = review_totals(evidence.market.tables["reviews"])
    reviewed_orders = col("reviewed_orders")
    score = col("avg_review_score")
    null_group_orders = zeroifnull(
        F.sum(when(isnull("delivery_group"), reviewed_orders))
    )

    def check_total(control_name: str, report_df: DataFrame, column: str) -> Check:
        return Check(
            evidence.control("reviews", control_name), total(report_df, column)
        )

    return {
        "reviewed_orders_exceed_delivered_orders": expect_no_rows(
            overall_df, reviewed_orders > col("delivered_orders")
        ),
        "review_comments_exceed_reviewed_orders": expect_no_rows(
            overall_df, col("orders_with_comment") > reviewed_orders
        ),
        "review_satisfaction_groups_do_not_reconcile": Check(
            total(overall_df, reviewed_orders),
            Metric(satisfaction_df, zeroifnull(F.sum(reviewed_orders))),
            as_gap=True,
        ),
        "order_review_score_below_one": expect_no_rows(scores_df, score < 1),
        "order_review_score_above_five": expect_no_rows(scores_df, score > 5),
        "null_order_review_score": expect_no_rows(scores_df, score.isNull()),
        "satisfaction_group_orders_match": check_total(
            "reviewed_orders", satisfaction_df, "reviewed_orders"
        ),
        "satisfaction_group_comments_match": check_total(
            "commented_orders", satisfaction_df, "orders_with_comment"
        ),
        "monthly_review_delivered_orders_match": Check(
            evidence.control("orders", "delivered_orders"),
            total(monthly_df, "delivered_orders"),
        ),
        "monthly_reviewed_orders_match": check_total(
            "reviewed_orders", monthly_df, "reviewed_orders"
        ),
        "monthly_positive_reviews_match": check_total(
            "positive_orders", monthly_counts_df, "positive_review_orders"
        ),
        "monthly_negative_reviews_match": check_total(
            "negative_orders", monthly_counts_df, "negative_review_orders"
        ),
        "delivery_review_groups_reconcile": check_total(
            "dated_reviewed_orders", timeliness_df, "reviewed_orders"
        ),
        "null_delivery_review_group": equals(
            0, Metric(timeliness_df, null_group_orders)
        ),
    }
