"""Entry points that run each model on a directory of raw Parquet tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from orderscope.marketplace import Marketplace
from orderscope.models import delivery_time, review_odds, segments
from orderscope.reports.customers import rfm_values
from orderscope.sources.scratch import new_scratch_path
from orderscope.sources.snapshots import Store

log = logging.getLogger(__name__)


def negative_review_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how lateness, delivery time and order size affect the odds of a negative review."""
    return review_odds.negative_review_odds(Marketplace.from_folder(spark, data_dir))


def delivery_time_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the backtest's predictions and evaluation, and return the per-order predictions."""
    market = Marketplace.from_folder(spark, data_dir).sharing(shipments=["location"])
    published = Store(spark, output_dir or new_scratch_path(spark)).publish(
        delivery_time.backtest(market)
    )
    log.info("Delivery time model: %s", published["evaluation"].first().asDict())
    return published["predictions"]


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) values and k-means segment."""
    return segments.rfm_segments(rfm_values(Marketplace.from_folder(spark, data_dir)))
