"""Single-pass approximations from fixed-size sketches, for when exact metrics are too costly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from orderscope.facts import item_facts
from orderscope.marketplace import Marketplace
from orderscope.operators.reshape import aggregate

# Approximate percentiles have a relative rank error of at most 1/5,000.
PERCENTILE_ACCURACY = 5_000

# 2**14 registers take 8 KB per sketch and give distinct counts a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14


def approx_delivery_percentiles(
    market: Marketplace, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate the median, p90 and p99 delivery time for each customer state."""
    state_metrics = aggregate(
        market.delivered_orders("customer").filter(isnotnull("delivery_time_days")),
        col("customer_state").alias("state"),
        orders=count("*"),
        days=percentile_approx("delivery_time_days", [0.5, 0.9, 0.99], accuracy),
    )
    return state_metrics.select(
        "state",
        "orders",
        col("days")[0].alias("median_delivery_days"),
        col("days")[1].alias("p90_delivery_days"),
        col("days")[2].alias("p99_delivery_days"),
    )


def _hll_sketch(column: str) -> Column:
    # The sketch skips empty strings, so hash values first to count them like any other ID.
    return hll_sketch_agg(xxhash64(column), SKETCH_REGISTER_BITS)


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate the distinct count, self-merging the sketch so row order does not affect it."""
    return zeroifnull(hll_sketch_estimate(hll_union(sketch_col, sketch_col)))


def approx_monthly_reach(market: Marketplace) -> DataFrame:
    """Estimate distinct buyers, products and sellers per month, plus cumulative distinct buyers.

    The cumulative count merges the monthly sketches, avoiding another pass over the orders.
    """
    orders = market.delivered_orders("customer")
    items = item_facts(market.tables, orders, details=())
    order_sketches = aggregate(
        orders,
        "month",
        delivered_orders=count("*"),
        buyers=_hll_sketch("customer_unique_id"),
    )
    item_sketches = aggregate(
        items,
        "month",
        products=_hll_sketch("product_id"),
        sellers=_hll_sketch("seller_id"),
    )
    monthly_sketches = order_sketches.join(item_sketches, "month", "left").withColumn(
        "all_buyers", hll_union_agg("buyers").over(Window.orderBy("month"))
    )
    return monthly_sketches.select(
        "month",
        "delivered_orders",
        _estimate_cardinality("buyers").alias("monthly_active_buyers"),
        _estimate_cardinality("products").alias("sold_sku_count"),
        _estimate_cardinality("sellers").alias("active_sellers"),
        _estimate_cardinality("all_buyers").alias("buyers_to_date"),
    )
