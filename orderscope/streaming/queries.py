"""Entry points that run a stream over a folder's available files and return the output table.

Calling one again with the same `output_dir` resumes from the checkpoint and reads only new files.
Without an `output_dir`, it performs a one-off run in the shared scratch folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderscope.sources.folder import read_raw_tables, stream_source
from orderscope.sources.scratch import new_scratch_path
from orderscope.sources.snapshots import Store
from orderscope.streaming.category_sales import start_category_sales
from orderscope.streaming.order_updates import start_daily_status, start_order_state
from orderscope.streaming.reviews import start_reviews_by_timeliness


def _await_termination(queries: Sequence[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def stream_order_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current status and late flag of each order with at least one update."""
    store = Store(spark, output_dir or new_scratch_path(spark))
    _await_termination(
        start_order_state(stream_source(spark, data_dir, "order_updates"), store)
    )
    return store.read()["order_state"]


def stream_daily_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return counts of order updates and late deliveries per day and status."""
    store = Store(spark, output_dir or new_scratch_path(spark))
    _await_termination(
        start_daily_status(stream_source(spark, data_dir, "order_updates"), store)
    )
    return store.read()["daily_status"]


def stream_category_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running totals of delivered items per month and category."""
    store = Store(spark, output_dir or new_scratch_path(spark))
    items = stream_source(spark, data_dir, "raw_order_items")
    _await_termination(
        start_category_sales(items, read_raw_tables(spark, data_dir), store)
    )
    return store.read()["category_sales"]


def stream_reviews_by_timeliness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return review scores per month and timeliness group, updated as new reviews arrive."""
    store = Store(spark, output_dir or new_scratch_path(spark))
    orders = stream_source(spark, data_dir, "raw_orders")
    reviews = stream_source(spark, data_dir, "raw_reviews")
    _await_termination(start_reviews_by_timeliness(orders, reviews, store))
    return store.read()["reviews_by_timeliness"]
