"""Seller reports: top sellers, GMV concentration and the seller scorecard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, row_number, try_divide, when

from orderscope.functions.numbers import (
    to_cents,
    exact_mean,
    from_cents,
    money_sum,
    percent,
    ratio,
)
from orderscope.marketplace import Marketplace
from orderscope.operators.joins import find_hot_keys, salted_lookup
from orderscope.operators.percentiles import median, summarize
from orderscope.operators.ranks import with_dense_rank
from orderscope.operators.reshape import aggregate, merge_aggregates
from orderscope.reports.item_sales import (
    TOP_ROWS,
    gmv_by,
    is_in_top_by_gmv,
    review_and_rank_columns,
    sales_by,
    share_of_gmv,
)
from orderscope.sources.scratch import materialize

CONCENTRATION_SIZES = (10, 50, 100)


def aggregate_seller_sales(items: DataFrame) -> DataFrame:
    """Aggregate item sales and review metrics by seller."""
    return sales_by(items, ["seller_id"], {"sku_count": "product_id"})


def top_sellers(market: Marketplace, count: int = TOP_ROWS) -> DataFrame:
    """Return the top sellers by GMV, breaking ties at the cutoff by lowest seller ID."""
    gmv_totals = materialize(gmv_by(market.sold_items(), "seller_id"))
    items = market.sold_items("reviews").filter(
        is_in_top_by_gmv(gmv_totals, "seller_id", count)
    )
    report = aggregate_seller_sales(items).select(
        "seller_id",
        "orders",
        "items_sold",
        "sku_count",
        "product_gmv",
        share_of_gmv(gmv_totals, places=4).alias("gmv_share"),
        "aiv",
        ratio("product_gmv", "orders").alias("avg_seller_gmv_per_order"),
        *review_and_rank_columns(),
    )
    return report.orderBy("gmv_rank", "seller_id")


def concentration_column(top_n: int) -> str:
    return f"top_{top_n}_sellers_gmv_share"


def seller_concentration(
    market: Marketplace, sizes: Sequence[int] = CONCENTRATION_SIZES
) -> DataFrame:
    """Return median and mean seller GMV, and the top N sellers' GMV share for each N in `sizes`."""
    seller_gmv = materialize(
        gmv_by(market.sold_items(), "seller_id").select("product_gmv")
    )
    totals = summarize(
        seller_gmv.withColumn("gmv_cents", to_cents("product_gmv")),
        active_sellers=F.count("*"),
        total_product_gmv=money_sum("product_gmv"),
        median_seller_gmv=median("gmv_cents"),
        avg_seller_gmv=exact_mean("product_gmv"),
    ).withColumn("median_seller_gmv", from_cents("median_seller_gmv"))
    gmv_desc = desc("product_gmv")
    top_seller_gmv = seller_gmv.orderBy(gmv_desc).limit(max(sizes))
    ranked = top_seller_gmv.withColumn(
        "position", row_number().over(Window.orderBy(gmv_desc))
    )
    top_n_sums = {
        concentration_column(size): F.sum(
            when(col("position") <= size, col("product_gmv"))
        )
        for size in sizes
    }
    shares = {name: percent(name, "total_product_gmv") for name in top_n_sums}
    return merge_aggregates(totals, aggregate(ranked, **top_n_sums)).withColumns(shares)


def seller_scorecard(market: Marketplace) -> DataFrame:
    """Return each seller's GMV rank, delivery time, late delivery rate and review score, unrounded.

    An order counts once per seller, regardless of how many of that seller's items it contains.
    """
    shipments = aggregate(
        market.tables["order_items"],
        "order_id",
        "seller_id",
        units=F.count("*"),
        amount=money_sum("price"),
    )
    orders = market.delivered_orders("reviews").select(
        "order_id", "delivery_time_days", "is_late", "avg_review_score"
    )
    hot_keys = find_hot_keys(market.tables["order_items"], "order_id")
    delivered = salted_lookup(
        shipments, orders, "order_id", spread_by="seller_id", hot=hot_keys
    )
    scorecard = summarize(
        materialize(delivered.drop("order_id")),
        "seller_id",
        orders=F.count("*"),
        items_sold=F.sum("units"),
        product_gmv=money_sum("amount"),
        median_delivery_days=median("delivery_time_days"),
        late_delivery_rate=try_divide(count_if("is_late") * 100, F.count("is_late")),
        avg_order_review_score=avg("avg_review_score"),
    )
    return with_dense_rank(materialize(scorecard), "product_gmv", "gmv_rank").select(
        "seller_id",
        "orders",
        "items_sold",
        "product_gmv",
        "gmv_rank",
        "median_delivery_days",
        "late_delivery_rate",
        "avg_order_review_score",
    )
