"""Payment method and installment reports for delivered orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from orderscope.functions import rules
from orderscope.functions.numbers import (
    exact_mean,
    money_sum,
    percent,
    ratio,
    percent_of_total,
)
from orderscope.marketplace import Marketplace
from orderscope.operators.reshape import aggregate, union_all


def payment_methods(market: Marketplace) -> DataFrame:
    """Return usage and value per method. Multi-method orders can push total usage above 100%."""
    # The order-level rows form an extra grand total group that counts orders with any payment.
    # Grouping sets would give the same result, but Spark would lose the partitioning by order.
    payments = market.by_order().delivered_payments()
    per_method = aggregate(
        payments, "order_id", "payment_type", value=F.sum("payment_value")
    )
    per_order = aggregate(per_method, "order_id", overall=lit(1), value=F.sum("value"))
    combined = union_all([per_method.withColumn("overall", lit(0)), per_order])
    method_totals = aggregate(
        combined,
        "overall",
        "payment_type",
        orders=count("*"),
        payment_value=money_sum("value"),
    )
    paid_orders = F.max(when(col("overall") == 1, col("orders"))).over(
        Window.partitionBy()
    )
    return (
        method_totals.withColumn("paid_orders", paid_orders)
        .filter(col("overall") == 0)
        .select(
            "payment_type",
            col("orders").alias("orders_using_method"),
            percent("orders", "paid_orders").alias("order_usage_share"),
            "payment_value",
            percent_of_total("payment_value").alias("payment_value_share"),
            ratio("payment_value", "orders").alias(
                "avg_method_value_per_order_using_method"
            ),
        )
        .orderBy(desc("payment_value"), "payment_type")
    )


def installment_distribution(market: Marketplace) -> DataFrame:
    """Aggregate card payment records (not orders) by installment count."""
    installment_totals = aggregate(
        market.delivered_payments().filter(rules.has_valid_installments()),
        "payment_installments",
        records=count("*"),
        value=money_sum("payment_value"),
    )
    return installment_totals.select(
        "payment_installments",
        col("records").alias("credit_card_payment_records"),
        percent_of_total("records").alias("payment_record_share"),
        col("value").alias("credit_card_payment_value"),
        ratio("value", "records").alias("avg_credit_card_payment_value"),
    ).orderBy("payment_installments")


def card_orders(market: Marketplace) -> DataFrame:
    """Return delivered orders with a valid card payment, flagging multi-installment orders."""
    orders = market.delivered_orders("items", "payments").filter(
        isnotnull("card_installments")
    )
    return orders.withColumn("in_installments", col("card_installments") > 1)


def installment_usage(market: Marketplace) -> DataFrame:
    """Compare counts and average value of installment and other card orders that have items."""
    in_installments = col("in_installments")
    value = col("product_value")
    return aggregate(
        card_orders(market).filter(value.isNotNull()),
        credit_card_orders=count("*"),
        installment_orders=count_if(in_installments),
        installment_order_share=percent(count_if(in_installments), count("*")),
        avg_product_value_non_installment_orders=exact_mean(
            when(~in_installments, value)
        ),
        avg_product_value_installment_orders=exact_mean(when(in_installments, value)),
    )


def multiple_payments(market: Marketplace) -> DataFrame:
    """Return the count and share of orders with multiple payment records or methods."""
    record_count = col("payment_records_count")
    method_count = col("payment_methods_count")
    return aggregate(
        market.delivered_orders("payments").filter(record_count.isNotNull()),
        orders_with_payment=count("*"),
        orders_with_multiple_payment_records=count_if(record_count > 1),
        multiple_payment_records_share=percent(count_if(record_count > 1), count("*")),
        orders_with_multiple_payment_methods=count_if(method_count > 1),
        multiple_payment_methods_share=percent(count_if(method_count > 1), count("*")),
        avg_payment_records_per_order=exact_mean(record_count),
        max_payment_records_per_order=F.max(record_count),
        max_payment_methods_per_order=F.max(method_count),
    )


def get_primary_payment_methods(payments: DataFrame) -> DataFrame:
    """Return the method with the highest total value per order, breaking ties alphabetically."""
    per_method = aggregate(
        payments, "order_id", "payment_type", value=money_sum("payment_value")
    )
    sort_key = struct(-col("value"), "payment_type")
    return aggregate(
        per_method, "order_id", primary_payment_type=F.min(sort_key)["payment_type"]
    )


def primary_payment_value(market: Marketplace) -> DataFrame:
    """Aggregate orders and GMV by primary payment method, so each order counts exactly once."""
    orders = (
        market.by_order().delivered_orders("items").filter(isnotnull("product_value"))
    )
    return aggregate(
        orders.join(get_primary_payment_methods(market.tables["payments"]), "order_id"),
        "primary_payment_type",
        orders=count("*"),
        product_gmv=money_sum("product_value"),
        aov=exact_mean("product_value"),
    ).orderBy(desc("product_gmv"), "primary_payment_type")
