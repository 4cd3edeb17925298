"""Entry points that run each validation suite on a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from orderscope.marketplace import Marketplace
from orderscope.marts import all_marts
from orderscope.operators.checks import run_checks
from orderscope.sources.folder import read_raw_tables
from orderscope.validation import known_issues
from orderscope.validation.control_totals import control_totals, headline_totals
from orderscope.validation.customer_checks import customer_checks, geography_checks
from orderscope.validation.evidence import Evidence
from orderscope.validation.excerpt_checks import excerpt_checks
from orderscope.validation.mart_checks import mart_checks
from orderscope.validation.order_checks import (
    delivery_checks,
    payment_checks,
    review_checks,
)
from orderscope.validation.order_payments import reconcile_payments
from orderscope.validation.sales_checks import sales_checks, seller_checks


def delivered_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered order, buyer, item, GMV and payment totals from the source tables."""
    return headline_totals(
        control_totals(Marketplace.from_folder(spark, data_dir).tables)
    )


def known_data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anomalies in delivered orders with the recorded known issues."""
    return known_issues.known_data_issues(Marketplace.from_folder(spark, data_dir))


def check_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly, category and product reports."""
    market = Marketplace.from_folder(spark, data_dir).sharing(
        sold_items=["product", "reviews"]
    )
    return run_checks(sales_checks(Evidence.computed_from(market)))


def check_customer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the frequency, buyer value, new and returning, cohort and RFM reports."""
    market = Marketplace.from_folder(spark, data_dir).sharing(
        buyers=["items", "payments"]
    )
    return run_checks(customer_checks(Evidence.computed_from(market)))


def check_geography_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the state, city and distance reports."""
    market = Marketplace.from_folder(spark, data_dir).sharing(
        orders=["customer", "items"], sold_items=["seller"], shipments=["location"]
    )
    return run_checks(geography_checks(Evidence.computed_from(market)))


def check_seller_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile seller totals, ranks and concentration."""
    market = Marketplace.from_folder(spark, data_dir).sharing(sold_items=["reviews"])
    return run_checks(seller_checks(Evidence.computed_from(market)))


def check_payment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reports on payment methods and installments."""
    market = Marketplace.from_folder(spark, data_dir).sharing(
        orders=["items", "payments"], delivered_payments=[]
    )
    return run_checks(payment_checks(Evidence.computed_from(market)))


def check_delivery_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivery and freight reports."""
    market = Marketplace.from_folder(spark, data_dir).sharing(
        orders=["customer", "items"]
    )
    return run_checks(delivery_checks(Evidence.computed_from(market)))


def check_review_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the review reports."""
    market = Marketplace.from_folder(spark, data_dir).sharing(orders=["reviews"])
    return run_checks(review_checks(Evidence.computed_from(market)))


def check_excerpt_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate top products, cities and sellers, and installment usage, against source tables."""
    market = Marketplace.from_folder(spark, data_dir)
    return run_checks(excerpt_checks(Evidence.computed_from(market)))


def validate_dashboard_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the grain, totals and flags of all marts."""
    market = Marketplace.from_folder(spark, data_dir).sharing()
    return run_checks(
        mart_checks(market.tables, all_marts(market), control_totals(market.tables))
    )


def reconcile_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's payments with its item prices and freight."""
    return reconcile_payments(read_raw_tables(spark, data_dir))
