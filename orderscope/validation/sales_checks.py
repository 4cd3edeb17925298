"""Validation checks for the sales and seller reports."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, greatest

from orderscope.functions.conditions import all_of
from orderscope.operators.checks import (
    Check,
    count,
    expect_true,
    expect_no_rows,
    expect_shares_sum_to_100,
    total,
)
from orderscope.operators.ranks import with_row_number
from orderscope.operators.reshape import aggregate
from orderscope.reports.products import aggregate_product_sales
from orderscope.reports.sellers import (
    CONCENTRATION_SIZES,
    concentration_column,
    aggregate_seller_sales,
)
from orderscope.sources.scratch import materialize
from orderscope.validation.evidence import Evidence


def _reviewed_orders_exceed_total() -> Column:
    return col("orders_with_review") > col("orders")


def sales_checks(evidence: Evidence) -> dict[str, Check]:
    """Build checks that reconcile monthly, category and product sales with the control totals."""
    monthly_df, categories_df = evidence.fetch(
        "monthly_dynamics", "category_performance"
    )
    sum_columns = ("orders", "orders_with_review", "items_sold", "product_gmv")
    products_df = aggregate(
        aggregate_product_sales(evidence.market.sold_items("product", "reviews")),
        "product_id",
        categories=F.count("category"),
        **{name: F.sum(name) for name in sum_columns},
    )
    items_sold = evidence.control("items", "items_sold")
    gmv = evidence.control("items", "product_gmv")

    def check_monthly_total(control_group: str, column: str) -> Check:
        return Check(evidence.control(control_group, column), total(monthly_df, column))

    return {
        "monthly_total_orders_match_overall": check_monthly_total(
            "orders", "total_orders"
        ),
        "monthly_delivered_orders_match_overall": check_monthly_total(
            "orders", "delivered_orders"
        ),
        "monthly_canceled_orders_match_overall": check_monthly_total(
            "orders", "canceled_orders"
        ),
        "monthly_items_sold_match_overall": check_monthly_total("items", "items_sold"),
        "monthly_product_gmv_matches_overall": check_monthly_total(
            "items", "product_gmv"
        ),
        "monthly_payment_value_matches_overall": check_monthly_total(
            "payments", "total_payment_value"
        ),
        "category_items_match_overall": Check(
            items_sold, total(categories_df, "items_sold")
        ),
        "category_gmv_matches_overall": Check(gmv, total(categories_df, "product_gmv")),
        "product_items_match_overall": Check(
            items_sold, total(products_df, "items_sold")
        ),
        "product_gmv_matches_overall": Check(gmv, total(products_df, "product_gmv")),
        "products_mapped_to_multiple_categories": expect_no_rows(
            products_df, col("categories") > 1
        ),
        "category_review_coverage_exceeds_orders": expect_no_rows(
            categories_df, _reviewed_orders_exceed_total()
        ),
        "product_review_coverage_exceeds_orders": expect_no_rows(
            products_df, _reviewed_orders_exceed_total()
        ),
    }


def seller_checks(evidence: Evidence) -> dict[str, Check]:
    """Build checks that reconcile seller totals and validate seller ranks and shares."""
    sellers_df = materialize(
        aggregate_seller_sales(evidence.market.sold_items("reviews")).select(
            "seller_id", "orders", "orders_with_review", "items_sold", "product_gmv"
        )
    )
    ranked_df = with_row_number(
        sellers_df, [desc("product_gmv"), "seller_id"], "position"
    )
    ranks_are_contiguous = all_of(
        [
            F.min("position") == 1,
            F.max("position") == F.count("*"),
            count_distinct("position") == F.count("*"),
        ]
    )
    concentration_df = evidence.reports["seller_concentration"]
    shares = [F.max(concentration_column(size)) for size in CONCENTRATION_SIZES]
    shares_are_monotonic = all_of(
        share <= next_share for share, next_share in pairwise(shares)
    )

    def check_seller_total(column: str) -> Check:
        return Check(evidence.control("items", column), total(sellers_df, column))

    return {
        "seller_count_matches_overall": Check(
            evidence.control("items", "active_sellers"), count(sellers_df)
        ),
        "seller_items_match_overall": check_seller_total("items_sold"),
        "seller_gmv_matches_overall": check_seller_total("product_gmv"),
        "seller_gmv_shares_sum_to_100": expect_shares_sum_to_100(
            sellers_df, "product_gmv"
        ),
        "seller_review_coverage_exceeds_orders": expect_no_rows(
            sellers_df, _reviewed_orders_exceed_total()
        ),
        "seller_ranking_is_contiguous": expect_true(ranked_df, ranks_are_contiguous),
        "seller_concentration_shares_not_monotonic": expect_true(
            concentration_df, shares_are_monotonic
        ),
        "seller_concentration_share_above_100": expect_true(
            concentration_df, greatest(*shares) <= 100
        ),
    }
