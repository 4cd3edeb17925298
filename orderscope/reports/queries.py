"""Entry points that run each report on a directory of raw Parquet tables."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from orderscope.curation.tables import compute_zip_coordinates
from orderscope.marketplace import Marketplace
from orderscope.reports import (
    customers,
    delivery,
    estimates,
    geography,
    operations,
    payments,
    products,
    reviews,
    sales,
    sellers,
)
from orderscope.sources.folder import read_raw_tables


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, repeat rate, assortment, GMV and order value in one row."""
    return sales.business_kpis(Marketplace.from_folder(spark, data_dir))


def monthly_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, customers and GMV with month-over-month growth."""
    return sales.monthly_dynamics(Marketplace.from_folder(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and review scores by category, ranked by GMV."""
    return products.category_performance(Marketplace.from_folder(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products by GMV."""
    return products.top_products(Marketplace.from_folder(spark, data_dir))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of customers by order count."""
    return customers.purchase_frequency(Marketplace.from_folder(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and spend per customer."""
    return customers.customer_value(Marketplace.from_folder(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and returning customer counts by month."""
    return customers.new_vs_returning(Marketplace.from_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention of each monthly cohort in each subsequent month."""
    return customers.cohort_retention(Marketplace.from_folder(spark, data_dir))


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) for each customer."""
    return customers.buyer_rfm(Marketplace.from_folder(spark, data_dir))


def customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by destination state."""
    return geography.customer_states(Marketplace.from_folder(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top destination cities by GMV."""
    return geography.top_cities(Marketplace.from_folder(spark, data_dir))


def seller_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by seller state."""
    return geography.seller_states(Marketplace.from_folder(spark, data_dir))


def geolocation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of geocoded shipments. Uses raw tables, as no coordinates are needed."""
    return geography.geolocation_coverage(
        Marketplace(spark, read_raw_tables(spark, data_dir))
    )


def distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping distances. Needs ZIP prefix coordinates, but not city or state."""
    raw_tables = read_raw_tables(spark, data_dir)
    tables = ChainMap(
        {"geolocation": compute_zip_coordinates(raw_tables["geolocation"])}, raw_tables
    )
    return geography.distance_summary(Marketplace(spark, tables))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top sellers by GMV."""
    return sellers.top_sellers(Marketplace.from_folder(spark, data_dir))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top sellers' share of total GMV."""
    return sellers.seller_concentration(Marketplace.from_folder(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV rank, delivery time, late delivery rate and review score for each seller."""
    return sellers.seller_scorecard(Marketplace.from_folder(spark, data_dir))


def payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and value by payment method."""
    return payments.payment_methods(Marketplace.from_folder(spark, data_dir))


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of card payments by installment count."""
    return payments.installment_distribution(Marketplace.from_folder(spark, data_dir))


def installment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare installment and non-installment card orders."""
    return payments.installment_usage(Marketplace.from_folder(spark, data_dir))


def multiple_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders with multiple payment records or methods."""
    return payments.multiple_payments(Marketplace.from_folder(spark, data_dir))


def primary_payment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value by primary payment method."""
    return payments.primary_payment_value(Marketplace.from_folder(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall delivery time and late delivery metrics."""
    return delivery.delivery_performance(Marketplace.from_folder(spark, data_dir))


def fulfillment_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approval, handling and transit durations."""
    return delivery.fulfillment_stages(Marketplace.from_folder(spark, data_dir))


def monthly_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time and late delivery metrics by month."""
    return delivery.monthly_delivery(Marketplace.from_folder(spark, data_dir))


def state_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time and late delivery metrics by state."""
    return delivery.state_delivery(Marketplace.from_folder(spark, data_dir))


def freight_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall freight cost metrics."""
    return delivery.freight_metrics(Marketplace.from_folder(spark, data_dir))


def state_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight cost metrics by state."""
    return delivery.state_freight(Marketplace.from_folder(spark, data_dir))


def review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall review coverage, score and comment metrics."""
    return reviews.review_metrics(Marketplace.from_folder(spark, data_dir))


def satisfaction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders across positive, mixed and negative reviews."""
    return reviews.satisfaction_distribution(Marketplace.from_folder(spark, data_dir))


def monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review metrics by purchase month."""
    return reviews.monthly_reviews(Marketplace.from_folder(spark, data_dir))


def reviews_by_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review metrics by delivery timeliness."""
    return reviews.reviews_by_timeliness(Marketplace.from_folder(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail delivery times by state."""
    return estimates.approx_delivery_percentiles(
        Marketplace.from_folder(spark, data_dir)
    )


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of customers, products and sellers by month."""
    return estimates.approx_monthly_reach(Marketplace.from_folder(spark, data_dir))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and value of open orders in each fulfillment stage."""
    return operations.daily_order_backlog(Marketplace.from_folder(spark, data_dir))


def seller_handover_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping deadline, handover delay and outcome per delivered order and seller."""
    return operations.seller_handover_deadlines(
        Marketplace.from_folder(spark, data_dir)
    )
