"""Entry points that run each job on a directory of raw Parquet tables and return its report.

Jobs write their tables to `output_dir`. If it is omitted, the job is a dry run: tables are written
to the shared scratch directory and only exist for the lifetime of the application.
"""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from orderscope.marketplace import DETAILS, Marketplace
from orderscope.operators.profiling import row_counts
from orderscope.plans import (
    analytics_layer,
    csv_batches,
    exploration,
    mart_updates,
    order_updates,
    publishing,
    quarantine,
)
from orderscope.plans.order_history import merge_history_updates, initialize_history
from orderscope.reports import all_reports
from orderscope.sources.folder import read_raw_tables, read_source
from orderscope.sources.scratch import new_scratch_path
from orderscope.sources.snapshots import Store
from orderscope.validation.control_totals import materialize_control_totals
from orderscope.validation.evidence import Evidence
from orderscope.validation.suites import summarize_suites

# Order table columns that are not used by any report or check.
_UNREPORTED_COLUMNS = (
    "shipping_limit_date",
    "review_id",
    "review_comment_title",
    "review_creation_date",
    "review_answer_timestamp",
)


def _open_store(spark: SparkSession, output_dir: str | None) -> Store:
    return Store(spark, output_dir or new_scratch_path(spark))


def _market_for_analysis(
    spark: SparkSession, data_dir: str, by_order: bool = False
) -> Marketplace:
    """Build a `Marketplace` that shares all facts except "variety", which only the marts use.

    If `by_order` is set, orders and their child tables are first bucketed by order. This benefits
    jobs that repeatedly join these tables outside the shared facts, as the control totals do.
    """
    market = Marketplace.from_folder(spark, data_dir)
    if by_order:
        tables = market.tables
        pruned = {
            name: tables[name].drop(*_UNREPORTED_COLUMNS)
            for name in analytics_layer.ORDER_TABLES
        }
        bucketed = analytics_layer.publish_bucketed_by_order(
            pruned, Store(spark, new_scratch_path(spark))
        )
        market = Marketplace(spark, ChainMap(dict(bucketed), tables))
    details = {
        kind: set(available) - {"variety"} for kind, available in DETAILS.items()
    }
    return market.sharing(**details)


def load_csv_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each batch of CSV records atomically and return one row per batch."""
    records = read_source(spark, data_dir, "csv_records")
    return csv_batches.batch_report(
        csv_batches.load_batches(records, _open_store(spark, output_dir))
    )


def quarantine_broken_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid CSV records to stored copies of the raw tables; return each record's outcome."""
    store = _open_store(spark, output_dir)
    if not store.latest():
        store.publish(read_raw_tables(spark, data_dir))
    records = read_source(spark, data_dir, "csv_records")
    return quarantine.record_outcomes(quarantine.ingest_records(records, store))


def build_analytics_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the curated tables if all constraints pass, and return one row per table."""
    raw = read_raw_tables(spark, data_dir)
    return analytics_layer.build_analytics_layer(
        raw, _open_store(spark, output_dir)
    ).table_report(raw)


def bucketed_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders and their child tables bucketed by order, and return per-order totals.

    Once the bucketed tables are written, computing the totals requires no shuffle.
    """
    raw = read_raw_tables(spark, data_dir)
    store = _open_store(spark, output_dir)
    market = Marketplace(spark, analytics_layer.publish_bucketed_by_order(raw, store))
    return market.orders("items", "payments", "reviews", "variety").select(
        "order_id",
        "order_status",
        "items_count",
        "unique_products_count",
        "sellers_count",
        "product_value",
        "freight_value",
        "payment_records_count",
        "payment_methods_count",
        "total_payment_value",
        "review_records_count",
        "avg_review_score",
    )


def publish_business_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all business reports and return the row count of each."""
    market = _market_for_analysis(spark, data_dir)
    published = publishing.publish_reports(market, _open_store(spark, output_dir))
    return row_counts(published).toDF("report", "row_count")


def validate_business_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all report checks, publish the results and return one summary row per suite."""
    market = _market_for_analysis(spark, data_dir, by_order=True)
    evidence = Evidence(
        market, all_reports(market), materialize_control_totals(market.tables)
    )
    published = publishing.validate_reports(evidence, _open_store(spark, output_dir))
    return summarize_suites(published["checks"])


def publish_dashboard_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all marts, expose them to SQL and return each mart's row count and total."""
    market = Marketplace.from_folder(spark, data_dir).sharing()
    return publishing.mart_summary(
        publishing.publish_marts(market, _open_store(spark, output_dir))
    )


def exploratory_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the source table of each exploratory chart and return one row per metric value."""
    market = _market_for_analysis(spark, data_dir)
    return exploration.flatten_chart_metrics(
        exploration.explore(market, _open_store(spark, output_dir))
    )


def merge_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates into the stored orders, seeded from the export; return one row per order."""
    raw = read_raw_tables(spark, data_dir)
    store = _open_store(spark, output_dir)
    if not store.latest():
        order_updates.initialize_orders(raw["orders"], store)
    updates = read_source(spark, data_dir, "order_updates")
    return order_updates.merge_updates(updates, raw["customers"], store)["orders"]


def refresh_changed_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, recompute the affected summary months and return one row per month."""
    raw = read_raw_tables(spark, data_dir)
    root = output_dir or new_scratch_path(spark)
    orders_store = Store(spark, f"{root}/orders")
    summary_store = Store(spark, f"{root}/summary")
    if not summary_store.latest():
        initial_snapshot = order_updates.initialize_orders(raw["orders"], orders_store)
        order_updates.refresh_monthly_sales(
            initial_snapshot, raw["order_items"], summary_store
        )
    updates = read_source(spark, data_dir, "order_updates")
    merged_snapshot = order_updates.merge_updates(
        updates, raw["customers"], orders_store
    )
    return order_updates.refresh_monthly_sales(
        merged_snapshot, raw["order_items"], summary_store
    )


def propagate_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, apply them to the stored marts; return one row per mart and changed order."""
    market = Marketplace.from_folder(spark, data_dir).sharing()
    store = _open_store(spark, output_dir)
    if not store.latest():
        mart_updates.initialize_marts(market, store)
    updates = read_source(spark, data_dir, "order_updates")
    return mart_updates.propagate_updates(updates, store)["mart_changes"]


def order_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates into the stored order history and return one row per order version."""
    raw = read_raw_tables(spark, data_dir)
    store = _open_store(spark, output_dir)
    if not store.latest():
        initialize_history(raw["orders"], store)
    updates = read_source(spark, data_dir, "order_updates")
    return merge_history_updates(updates, raw["customers"], store)["order_history"]
