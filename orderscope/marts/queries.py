"""Entry points that build each mart from a folder of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from orderscope.marketplace import Marketplace
from orderscope.marts import dashboard, views


def dashboard_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with buyer history, totals and delivery timing."""
    return dashboard.dashboard_orders(Marketplace.from_folder(spark, data_dir))


def dashboard_order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and category."""
    return dashboard.dashboard_order_categories(
        Marketplace.from_folder(spark, data_dir)
    )


def dashboard_order_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and seller, with locations and distance."""
    return dashboard.dashboard_order_sellers(Marketplace.from_folder(spark, data_dir))


def dashboard_order_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with seller distance metrics."""
    return dashboard.dashboard_order_geography(Marketplace.from_folder(spark, data_dir))


def dashboard_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment record."""
    return dashboard.dashboard_payments(Marketplace.from_folder(spark, data_dir))


def dashboard_installment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered order paid with a single card payment."""
    return dashboard.dashboard_installment_orders(
        Marketplace.from_folder(spark, data_dir)
    )


def dashboard_sql_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the mart views for sales, late orders and reviews by month, state and category.

    All curated tables and marts remain available to `spark.sql` as lazily evaluated views.
    """
    views.register_folder_views(spark, data_dir)
    return views.sales_by_month_state_and_category(spark)


def shipping_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the mart views for distance, freight and late shipments by state-to-state route."""
    views.register_folder_views(spark, data_dir)
    return views.shipments_by_route(spark)
