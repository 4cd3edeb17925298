"""Geographic reports on delivered orders: customer location, seller location and distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, desc, lit

from orderscope.facts import PARTY_TABLES, join_on_zip_prefix
from orderscope.functions.numbers import (
    money_sum,
    percent,
    ratio,
    round_half_up,
    percent_of_total,
)
from orderscope.marketplace import Marketplace
from orderscope.operators.percentiles import Percentile, median, summarize
from orderscope.operators.reshape import aggregate
from orderscope.reports.item_sales import TOP_ROWS, top_by_gmv, sales_by, share_of_gmv
from orderscope.sources.scratch import materialize


def sales_by_destination(market: Marketplace, *levels: str) -> DataFrame:
    """Aggregate sales by "state", or "state" and "city". Customers count once per destination."""
    return aggregate(
        market.delivered_orders("customer", "items"),
        *(col(f"customer_{level}").alias(level) for level in levels),
        customers=count_distinct("customer_unique_id"),
        orders=F.count("*"),
        items_sold=F.sum("items_count"),
        product_gmv=money_sum("product_value"),
    )


def customer_states(market: Marketplace) -> DataFrame:
    """Return customer counts, order counts and GMV by destination state."""
    derived_columns = {
        "gmv_share": percent_of_total("product_gmv"),
        "aov": ratio("product_gmv", "orders"),
        "orders_per_customer": ratio("orders", "customers"),
        "avg_items_per_order": ratio("items_sold", "orders"),
    }
    report = sales_by_destination(market, "state").withColumns(derived_columns)
    return report.orderBy(desc("product_gmv"), "state")


def top_cities(market: Marketplace, count: int = TOP_ROWS) -> DataFrame:
    """Return the top cities by GMV. Same-named cities in different states are kept separate."""
    cities = materialize(sales_by_destination(market, "state", "city"))
    derived_columns = {
        "gmv_share": share_of_gmv(cities),
        "aov": ratio("product_gmv", "orders"),
    }
    return top_by_gmv(cities, count, "state", "city").withColumns(derived_columns)


def seller_states(market: Marketplace) -> DataFrame:
    """Return active seller counts, SKU counts and GMV by seller state."""
    state_sales = sales_by(
        market.sold_items("seller"),
        ["seller_state"],
        {"sellers": "seller_id", "sku_count": "product_id"},
    )
    return state_sales.select(
        col("seller_state").alias("state"),
        "sellers",
        "orders",
        "items_sold",
        "sku_count",
        "product_gmv",
        percent_of_total("product_gmv").alias("gmv_share"),
        "aiv",
        ratio("product_gmv", "sellers").alias("avg_gmv_per_seller"),
    ).orderBy(desc("product_gmv"), "state")


def geolocation_coverage(market: Marketplace) -> DataFrame:
    """Return the share of order-seller pairs with both ZIP prefixes geocoded."""
    geocoded = market.tables["geolocation"].select("geolocation_zip_code_prefix")
    # Materialize so Spark knows the lookup is small before it shuffles the pairs by prefix.
    prefixes = materialize(geocoded.distinct())
    pairs = market.delivered_shipments()
    for party in PARTY_TABLES:
        lookup = prefixes.toDF(f"{party}_zip_code_prefix").withColumn(
            f"{party}_found", lit(True)
        )
        pairs = join_on_zip_prefix(market.tables, pairs, party, lookup)
    counts = aggregate(
        pairs,
        delivered_order_seller_pairs=F.count("*"),
        pairs_with_geolocation=count_if(col("customer_found") & col("seller_found")),
    )
    coverage = percent("pairs_with_geolocation", "delivered_order_seller_pairs")
    return counts.withColumn("geolocation_coverage", coverage)


def distance_summary(market: Marketplace) -> DataFrame:
    """Summarize seller-to-customer shipping distances.

    Includes every order-seller pair with coordinates. The marts and statistical tests also filter
    out implausible coordinates, so their results differ.
    """
    distances = (
        market.delivered_shipments("location").select("geocoded_distance_km").toDF("km")
    )
    statistics = {
        "avg_distance_km": avg("km"),
        "median_distance_km": median("km"),
        "p90_distance_km": Percentile("km", 0.9),
        "max_distance_km": F.max("km"),
    }
    report = summarize(
        materialize(distances), pairs_with_distance=F.count("km"), **statistics
    )
    return report.withColumns({name: round_half_up(name) for name in statistics})
