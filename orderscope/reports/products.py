"""Sales reports by category and product."""

from pyspark.sql import DataFrame

from orderscope.functions.numbers import ratio, percent_of_total
from orderscope.marketplace import Marketplace
from orderscope.reports.item_sales import (
    TOP_ROWS,
    gmv_by,
    is_in_top_by_gmv,
    review_and_rank_columns,
    sales_by,
    share_of_gmv,
)
from orderscope.sources.scratch import materialize


def category_performance(market: Marketplace) -> DataFrame:
    """Return sales, SKU and review metrics by category, merging those that share a translation."""
    category_sales = sales_by(
        market.sold_items("product", "reviews"),
        ["category"],
        {"sku_count": "product_id", "active_sellers": "seller_id"},
    )
    return category_sales.select(
        "category",
        "orders",
        "items_sold",
        "sku_count",
        "active_sellers",
        "product_gmv",
        percent_of_total("product_gmv").alias("gmv_share"),
        "aiv",
        ratio("items_sold", "orders").alias("avg_category_items_per_order"),
        *review_and_rank_columns(),
    ).orderBy("gmv_rank", "category")


def aggregate_product_sales(items: DataFrame) -> DataFrame:
    """Aggregate item sales and review metrics by product."""
    return sales_by(items, ["product_id", "category"], {"active_sellers": "seller_id"})


def top_products(market: Marketplace, count: int = TOP_ROWS) -> DataFrame:
    """Return the top products by GMV, breaking ties at the cutoff by lowest product ID."""
    product_gmv = gmv_by(market.sold_items(), "product_id")
    gmv_totals = materialize(
        product_gmv.join(market.tables["products"], "product_id", "left_semi")
    )
    items = market.sold_items("product", "reviews").filter(
        is_in_top_by_gmv(gmv_totals, "product_id", count)
    )
    report = aggregate_product_sales(items).select(
        "product_id",
        "category",
        "orders",
        "items_sold",
        "active_sellers",
        "product_gmv",
        share_of_gmv(gmv_totals, places=4).alias("gmv_share"),
        "aiv",
        *review_and_rank_columns(),
    )
    return report.orderBy("gmv_rank", "product_id")
