"""SQL access to the curated tables and the marts."""

from pyspark.sql import DataFrame, SparkSession

from orderscope.curation.tables import curate_lazily
from orderscope.frames import Frames, register_views
from orderscope.marketplace import Marketplace
from orderscope.marts import all_marts
from orderscope.sources.folder import read_raw_tables_allow_missing

CURATED_PREFIX = "analytics_"

# Source categories may share a display name, so they are aggregated per order before the join.
SALES_BY_MONTH_STATE_AND_CATEGORY = """
    WITH baskets AS (
        SELECT order_id, category_name, sum(items_count) AS units, sum(product_value) AS amount
        FROM dashboard_order_categories
        GROUP BY order_id, category_name
    )
    SELECT
        order_month,
        customer_state,
        category_name,
        count(*) AS orders,
        count(DISTINCT customer_unique_id) AS buyers,
        sum(units) AS items_sold,
        CAST(sum(amount) AS DECIMAL(18, 2)) AS product_value,
        count_if(is_late) AS late_orders,
        avg(avg_review_score) AS avg_review_score
    FROM baskets JOIN dashboard_orders USING (order_id)
    WHERE is_delivered
    GROUP BY order_month, customer_state, category_name
"""

SHIPMENTS_BY_ROUTE = """
    SELECT
        seller_state,
        customer_state,
        count(*) AS shipments,
        count(distance_km) AS located_shipments,
        avg(distance_km) AS avg_distance_km,
        CAST(sum(freight_value) AS DECIMAL(18, 2)) AS freight_value,
        count_if(is_late) AS late_shipments
    FROM dashboard_order_sellers
    JOIN (SELECT order_id, is_late FROM dashboard_orders WHERE is_delivered) USING (order_id)
    GROUP BY seller_state, customer_state
"""


def register_folder_views(spark: SparkSession, data_dir: str) -> None:
    """Register the nine curated tables and six marts as SQL views over the raw data in `data_dir`.

    The views are not materialized. Registering them runs no job, and a query reads only the tables
    and columns it needs, so the others may be missing. Hot keys cannot be detected up front, so
    counts are always salted and skewed joins are left to adaptive query execution (AQE).
    """
    market = Marketplace(
        spark, curate_lazily(read_raw_tables_allow_missing(spark, data_dir))
    )
    register_curated_views(market.tables)
    register_mart_views(all_marts(market))


def register_curated_views(tables: Frames) -> None:
    """Register each curated table as a SQL view named `analytics_<table>`."""
    register_views(tables, CURATED_PREFIX)


def register_mart_views(marts: Frames) -> None:
    """Register each mart as a SQL view of the same name."""
    register_views(marts)


def sales_by_month_state_and_category(spark: SparkSession) -> DataFrame:
    """Query the registered mart views for delivered sales by month, state and category."""
    return spark.sql(SALES_BY_MONTH_STATE_AND_CATEGORY)


def shipments_by_route(spark: SparkSession) -> DataFrame:
    """Return distance, freight and late counts for delivered shipments by state-to-state route."""
    return spark.sql(SHIPMENTS_BY_ROUTE)
