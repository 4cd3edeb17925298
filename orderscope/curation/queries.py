"""Entry points that build the derived dimensions from a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from orderscope.curation import tables
from orderscope.operators.geometric_median import geometric_medians
from orderscope.sources.folder import read_raw_tables


def complete_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all categories that are translated or in use, with English names where available."""
    raw_tables = read_raw_tables(spark, data_dir)
    return tables.complete_categories(raw_tables["categories"], raw_tables["products"])


def collapse_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geocodes to one location, city and state per ZIP prefix."""
    return tables.collapse_geolocation(read_raw_tables(spark, data_dir)["geolocation"])


def zip_geometric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each ZIP prefix's geocodes, treating coordinates as planar.

    Separate latitude and longitude medians can fall far from any geocode. The geometric median
    stays within the convex hull of the geocodes and is equally robust to outliers.
    """
    geocodes = read_raw_tables(spark, data_dir)["geolocation"]
    centers = geometric_medians(
        geocodes, tables.ZIP_PREFIX, "geolocation_lat", "geolocation_lng"
    )
    return centers.withColumnsRenamed(
        {"center_x": "center_lat", "center_y": "center_lng"}
    )
