"""Overall and monthly sales reports.

Order counts and status rates cover orders of any status. Customer, item and monetary metrics
cover delivered orders. GMV is the sum of item prices; freight and payments are reported separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    when,
    zeroifnull,
)

from orderscope.functions.numbers import money_sum, percent, ratio
from orderscope.marketplace import Marketplace
from orderscope.operators.joins import join_dimension
from orderscope.operators.reshape import (
    aggregate,
    fill_missing_months,
    merge_aggregates,
)


def _if_delivered(column: str) -> Column:
    return when(col("is_delivered"), col(column))


def _sales_measures() -> dict[str, Column]:
    return {
        "total_orders": count("*"),
        "delivered_orders": count_if("is_delivered"),
        "canceled_orders": count_if("is_canceled"),
        "items_sold": F.sum(_if_delivered("items_count")),
        "product_gmv": money_sum(_if_delivered("product_value")),
        "total_payment_value": money_sum(_if_delivered("total_payment_value")),
    }


def _status_columns() -> list[Column | str]:
    return [
        "total_orders",
        "delivered_orders",
        percent("delivered_orders", "total_orders").alias("delivered_rate"),
        "canceled_orders",
        percent("canceled_orders", "total_orders").alias("cancellation_rate"),
    ]


def business_kpis(market: Marketplace) -> DataFrame:
    """Return the business KPIs in one row. Per-order averages include orders without items."""
    per_customer = aggregate(
        market.orders("customer", "items", "payments"),
        "customer_unique_id",
        **_sales_measures(),
        first_purchase=F.min("order_purchase_timestamp"),
        last_purchase=F.max("order_purchase_timestamp"),
    )
    totals = aggregate(
        per_customer,
        total_orders=zeroifnull(F.sum("total_orders")),
        delivered_orders=zeroifnull(F.sum("delivered_orders")),
        canceled_orders=zeroifnull(F.sum("canceled_orders")),
        total_customers=count("customer_unique_id"),
        delivered_customers=count_if(col("delivered_orders") > 0),
        repeat_customers=count_if(col("delivered_orders") > 1),
        items_sold=F.sum("items_sold"),
        product_gmv=money_sum("product_gmv"),
        total_payment_value=money_sum("total_payment_value"),
        first_order_date=F.min("first_purchase").cast("date"),
        last_order_date=F.max("last_purchase").cast("date"),
    )
    product_seller_pairs = (
        market.sold_items().select("product_id", "seller_id").distinct()
    )
    assortment = aggregate(
        join_dimension(product_seller_pairs, market.tables["products"], "product_id"),
        sold_sku_count=count_distinct("product_id"),
        active_sellers=count_distinct("seller_id"),
        known_active_categories=count_distinct("product_category_name"),
    )
    return merge_aggregates(totals, assortment).select(
        *_status_columns(),
        "total_customers",
        "delivered_customers",
        "repeat_customers",
        percent("repeat_customers", "delivered_customers").alias(
            "repeat_customer_rate"
        ),
        ratio("delivered_orders", "delivered_customers").alias("purchase_frequency"),
        "items_sold",
        ratio("items_sold", "delivered_orders").alias("avg_items_per_order"),
        *assortment.columns,
        "product_gmv",
        "total_payment_value",
        ratio("product_gmv", "delivered_orders").alias("aov"),
        "first_order_date",
        "last_order_date",
    )


def monthly_dynamics(market: Marketplace) -> DataFrame:
    """Return sales by purchase month with month-over-month growth.

    Months without orders are zero-filled, so growth always compares consecutive months.
    """
    measures = {
        **_sales_measures(),
        "monthly_active_buyers": count_distinct(_if_delivered("customer_unique_id")),
    }
    monthly_sales = aggregate(
        market.orders("customer", "items", "payments"), "month", **measures
    )

    def compute_mom_growth(measure: str) -> Column:
        previous = lag(measure).over(Window.orderBy("month"))
        return percent(col(measure) - previous, previous)

    report = fill_missing_months(monthly_sales, "month", list(measures)).select(
        "month",
        *_status_columns(),
        "monthly_active_buyers",
        "items_sold",
        ratio("items_sold", "delivered_orders").alias("avg_items_per_order"),
        "product_gmv",
        "total_payment_value",
        ratio("product_gmv", "delivered_orders").alias("aov"),
        compute_mom_growth("delivered_orders").alias("delivered_orders_mom_growth"),
        compute_mom_growth("product_gmv").alias("gmv_mom_growth"),
        compute_mom_growth("monthly_active_buyers").alias("buyers_mom_growth"),
    )
    return report.orderBy("month")
