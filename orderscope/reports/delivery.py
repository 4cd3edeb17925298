"""Delivery time, on-time performance and freight cost reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, isnotnull, when

from orderscope.functions.numbers import (
    to_cents,
    exact_mean,
    from_cents,
    money_sum,
    percent,
    ratio,
    round_half_up,
)
from orderscope.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
)
from orderscope.marketplace import Marketplace
from orderscope.operators.percentiles import Percentile, median, summarize
from orderscope.sources.scratch import materialize

# Fulfillment stage -> (start column, end column, seconds per reporting unit).
STAGES = {
    "approval_time_hours": (
        "order_purchase_timestamp",
        "order_approved_at",
        SECONDS_PER_HOUR,
    ),
    "approved_to_carrier_days": (
        "order_approved_at",
        "order_delivered_carrier_date",
        SECONDS_PER_DAY,
    ),
    "carrier_to_customer_days": (
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        SECONDS_PER_DAY,
    ),
}

_GROUPED_DELIVERY_COLUMNS = (
    "delivered_orders",
    "avg_delivery_days",
    "median_delivery_days",
    "p90_delivery_days",
    "late_orders",
    "late_delivery_rate",
    "avg_delivery_deviation_days",
)


def delivery_counts() -> dict[str, Column]:
    """Return aggregate expressions for the additive delivery metrics."""
    return {
        "delivered_orders": count("*"),
        "orders_with_delivery_timestamp": count("delivery_time_days"),
        "orders_with_delivery_comparison": count("delivery_deviation_days"),
        "late_orders": count_if("is_late"),
    }


def _delivery_metrics(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate delivery metrics by `group_cols`.

    Orders without a delivery time are counted but excluded from all durations and rates.
    """
    durations = {
        "avg_delivery_days": avg("delivery_time_days"),
        "median_delivery_days": median("delivery_time_days"),
        "p90_delivery_days": Percentile("delivery_time_days", 0.9),
    }
    deviation = col("delivery_deviation_days")
    metrics = summarize(
        orders,
        *group_cols,
        **delivery_counts(),
        **durations,
        avg_delivery_deviation_days=exact_mean(deviation),
        avg_late_days=exact_mean(when(col("is_late"), deviation)),
    )
    late_rate = percent("late_orders", "orders_with_delivery_comparison")
    return metrics.withColumns(
        {
            "late_delivery_rate": late_rate,
            **{name: round_half_up(name) for name in durations},
        }
    )


def delivery_performance(market: Marketplace) -> DataFrame:
    """Return overall delivery time, late delivery and timestamp coverage metrics."""
    coverage = percent("orders_with_delivery_timestamp", "delivered_orders")
    return _delivery_metrics(market.delivered_orders()).select(
        "delivered_orders",
        "orders_with_delivery_timestamp",
        coverage.alias("delivery_timestamp_coverage"),
        "avg_delivery_days",
        "median_delivery_days",
        "p90_delivery_days",
        "orders_with_delivery_comparison",
        "late_orders",
        "late_delivery_rate",
        "avg_delivery_deviation_days",
        "avg_late_days",
    )


def monthly_delivery(market: Marketplace) -> DataFrame:
    """Return delivery time and late delivery metrics by purchase month."""
    metrics = _delivery_metrics(market.delivered_orders(), "month")
    return metrics.select("month", *_GROUPED_DELIVERY_COLUMNS).orderBy("month")


def state_delivery(market: Marketplace) -> DataFrame:
    """Return delivery time and late delivery metrics by customer state, slowest first."""
    orders = market.delivered_orders("customer").select(
        col("customer_state").alias("state"),
        "delivery_time_days",
        "delivery_deviation_days",
        "is_late",
    )
    metrics = _delivery_metrics(materialize(orders), "state")
    report = metrics.select("state", *_GROUPED_DELIVERY_COLUMNS)
    return report.orderBy(desc("avg_delivery_days"), "state")


def fulfillment_stages(market: Marketplace) -> DataFrame:
    """Return the mean and median duration of each fulfillment stage in `STAGES`.

    A negative duration is a data error, so the order is excluded from that stage only.
    """
    durations, statistics = [], {}
    for stage, (start, end, unit_seconds) in STAGES.items():
        is_valid = col(end) >= col(start)
        durations.append(
            when(is_valid, seconds_between(start, end) / unit_seconds).alias(stage)
        )
        statistics[f"avg_{stage}"] = avg(stage)
        statistics[f"median_{stage}"] = median(stage)
    report = summarize(market.delivered_orders().select(*durations), **statistics)
    return report.withColumns({name: round_half_up(name) for name in statistics})


def freight_sums() -> dict[str, Column]:
    """Return aggregate expressions for the additive freight metrics."""
    return {
        "orders_with_items": count("items_count"),
        "items_sold": F.sum("items_count"),
        "product_gmv": money_sum("product_value"),
        "total_freight_value": money_sum("freight_value"),
    }


def _freight_metrics(orders: DataFrame, *group_cols: str) -> DataFrame:
    orders_with_items = orders.filter(isnotnull("items_count"))
    amounts = orders_with_items.select(
        *group_cols, "items_count", "product_value", "freight_value"
    )
    metrics = summarize(
        materialize(amounts).withColumn("freight_cents", to_cents("freight_value")),
        *group_cols,
        **freight_sums(),
        avg_freight_value_per_order=exact_mean("freight_value"),
        median_freight_value_per_order=median("freight_cents"),
    )
    return metrics.withColumns(
        {
            "median_freight_value_per_order": from_cents(
                "median_freight_value_per_order"
            ),
            "avg_freight_value_per_item": ratio("total_freight_value", "items_sold"),
            "freight_to_product_gmv_pct": percent("total_freight_value", "product_gmv"),
        }
    )


def freight_metrics(market: Marketplace) -> DataFrame:
    """Return freight cost per order, per item and as a percentage of GMV for orders with items."""
    return _freight_metrics(market.delivered_orders("items"))


def state_freight(market: Marketplace) -> DataFrame:
    """Return freight metrics by customer state, highest average cost first."""
    orders = market.delivered_orders("customer", "items")
    report = _freight_metrics(orders, "customer_state").select(
        col("customer_state").alias("state"),
        col("orders_with_items").alias("orders"),
        "product_gmv",
        "total_freight_value",
        "avg_freight_value_per_order",
        "median_freight_value_per_order",
        "freight_to_product_gmv_pct",
    )
    return report.orderBy(desc("avg_freight_value_per_order"), "state")
