"""Entry points that run each data quality profile on a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from orderscope.curation.tables import curate
from orderscope.frames import Frames, LazyFrames
from orderscope.frames import run_concurrently
from orderscope.marketplace import Marketplace
from orderscope.operators.heavy_hitters import find_heavy_hitters
from orderscope.operators.reshape import union_labelled
from orderscope.quality import raw_profile
from orderscope.quality.audit import audit
from orderscope.sources import csv_records
from orderscope.sources.folder import read_raw_tables, read_source
from orderscope.sources.schemas import TABLES


def _raw_tables_and_updates(spark: SparkSession, data_dir: str) -> Frames:
    raw = read_raw_tables(spark, data_dir)
    return LazyFrames(
        [*raw, "order_updates"],
        lambda name: raw[name] if name in raw else read_source(spark, data_dir, name),
    )


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first CSV records received for each table, one row per field, without casting."""
    return csv_records.preview_records(read_source(spark, data_dir, "csv_records"))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, nulls, duplicates, keys and orphans for raw tables and order updates."""
    return raw_profile.quality_report(spark, _raw_tables_and_updates(spark, data_dir))


def audit_analytics_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the curated tables against the raw tables, whether or not they would be published."""
    raw = read_raw_tables(spark, data_dir)
    return audit(raw, curate(raw))


def relationship_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched keys on both sides of each foreign key relationship."""
    return raw_profile.foreign_key_profiles(_raw_tables_and_updates(spark, data_dir))


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List untranslated categories and ungeocoded ZIP prefixes with their affected row counts."""
    return raw_profile.lookup_gaps(read_raw_tables(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequencies of statuses, payment types, review scores and items per delivered order."""
    market = Marketplace.from_folder(spark, data_dir)
    sources = {
        column: market.tables[table]
        for column, table in raw_profile.CATEGORICAL_COLUMNS.items()
    }
    return raw_profile.column_value_counts(
        {**sources, "items_count": market.delivered_orders("items")}
    )


def fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fan-out of non-unique join keys."""
    return raw_profile.fanout_profiles(read_raw_tables(spark, data_dir))


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of installments, scores and coordinates, and the number of categories."""
    return raw_profile.value_ranges(read_raw_tables(spark, data_dir))


def product_field_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products for which an entire group of fields is null."""
    return raw_profile.product_field_gaps(read_raw_tables(spark, data_dir))


def zip_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ZIP prefixes that map to more than one city or state."""
    return raw_profile.ambiguous_zip_prefixes(read_raw_tables(spark, data_dir))


def dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyer, seller, product, order and location keys with at least 1% of a table's rows."""
    raw = read_raw_tables(spark, data_dir)
    join_keys = {
        table: spec.join_keys for table, spec in TABLES.items() if spec.join_keys
    }
    heavy_hitters = run_concurrently(
        spark, join_keys, lambda table: find_heavy_hitters(raw[table], join_keys[table])
    )
    return union_labelled(heavy_hitters, "table_name")
