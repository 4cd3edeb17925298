"""Entry points that run the exploratory analyses on a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from orderscope.exploration import distances, orders
from orderscope.marketplace import Marketplace
from orderscope.sources.scratch import new_scratch_path
from orderscope.sources.snapshots import Store


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value, freight, review score and delivery timing for each delivered order."""
    return orders.order_features(Marketplace.from_folder(spark, data_dir))


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for order size, value and freight."""
    return orders.feature_distributions(Marketplace.from_folder(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full and trimmed histograms of order value, freight and delivery timing."""
    return orders.feature_histograms(Marketplace.from_folder(spark, data_dir))


def trim_order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out orders that are outliers in GMV or freight-to-GMV ratio."""
    return orders.trim_order_outliers(Marketplace.from_folder(spark, data_dir))


def extreme_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top orders by value, size, freight and delay."""
    return orders.extreme_orders(Marketplace.from_folder(spark, data_dir))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for order value and delivery timing."""
    return orders.box_statistics(Marketplace.from_folder(spark, data_dir))


def gmv_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose GMV falls outside the box plot whiskers."""
    return orders.gmv_outliers(Marketplace.from_folder(spark, data_dir))


def comments_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of reviews with a comment, by score."""
    return orders.comments_by_score(Marketplace.from_folder(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of orders for plotting freight vs. GMV."""
    return orders.scatter_sample(Marketplace.from_folder(spark, data_dir))


def installment_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median order value by number of installments."""
    return orders.installment_value_summary(Marketplace.from_folder(spark, data_dir))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman rank correlations between six order features."""
    return orders.spearman_matrix(Marketplace.from_folder(spark, data_dir))


def geo_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return shipments with valid geolocation, and write `farthest_pairs` to `output_dir`."""
    market = Marketplace.from_folder(spark, data_dir).sharing(shipments=["location"])
    side_output = {"farthest_pairs": distances.farthest_pairs(market)}
    Store(spark, output_dir or new_scratch_path(spark)).publish(side_output)
    return distances.geo_pairs(market)


def farthest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest-distance shipments with their coordinates."""
    return distances.farthest_pairs(Marketplace.from_folder(spark, data_dir))


def geo_sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments and orders with valid geolocation."""
    return distances.geo_sample_coverage(Marketplace.from_folder(spark, data_dir))


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance summary statistics for shipments with valid geolocation."""
    return distances.distance_distribution(Marketplace.from_folder(spark, data_dir))


def distance_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance and delivery timing for each fully geolocated order."""
    return distances.distance_delivery(Marketplace.from_folder(spark, data_dir))


def correlation_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations with distance, both including and excluding the farthest shipments."""
    market = Marketplace.from_folder(spark, data_dir).sharing(shipments=["location"])
    return distances.correlation_sensitivity(market)
