"""Ingest the nine CSV exports into the raw layer."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from orderscope.frames import LazyFrames, run_concurrently
from orderscope.functions.csv_text import split_record
from orderscope.operators.profiling import content_profile, table_overview
from orderscope.operators.reshape import union_labelled
from orderscope.sources.csv_files import (
    MALFORMED_CSV_MESSAGE,
    resolve_export_paths,
    read_head_records,
    read_csv,
    read_inferred,
)
from orderscope.sources.csv_records import PREVIEW_RECORDS, explode_fields
from orderscope.sources.schemas import TABLES
from orderscope.sources.snapshots import Snapshot, Store


class MalformedExportError(ValueError):
    """Raised when an exported record does not match its table's schema. Nothing is loaded."""


def preview_exports(
    spark: SparkSession, csv_dir: str, file_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the sizes, null counts and inferred types of the exports without assuming a schema."""
    paths = resolve_export_paths(csv_dir, file_names)
    tables = run_concurrently(
        spark, paths, lambda table: read_inferred(spark, paths[table])
    )
    return table_overview(tables).withColumnRenamed("data_type", "inferred_type")


def preview_export_records(
    spark: SparkSession,
    csv_dir: str,
    file_names: Mapping[str, str] | None = None,
    count: int = PREVIEW_RECORDS,
) -> DataFrame:
    """Run `preview_file_records` on each export and union the results."""
    paths = resolve_export_paths(csv_dir, file_names)
    previews = run_concurrently(
        spark, paths, lambda table: preview_file_records(spark, paths[table], count)
    )
    return union_labelled(previews, "table_name")


def preview_file_records(
    spark: SparkSession, path: str, count: int = PREVIEW_RECORDS
) -> DataFrame:
    """Return the first CSV records as one row per field, taking field names from the header."""
    header, *record_texts = read_head_records(spark, path, count) or [""]
    exploded = posexplode(lit(record_texts).cast("array<string>")).alias(
        "index", "record_text"
    )
    records = spark.range(1).select(exploded).withColumn("position", col("index") + 1)
    return explode_fields(records, split_record(lit(header)), "position")


def load_raw_layer(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    file_names: Mapping[str, str] | None = None,
) -> Snapshot:
    """Atomically replace all nine raw tables in `output_dir`, or none if the load is aborted."""
    paths = resolve_export_paths(csv_dir, file_names)
    tables = LazyFrames(
        paths, lambda table: read_csv(spark, paths[table], TABLES[table].columns)
    )
    try:
        return Store(spark, output_dir).publish(tables)
    except Exception as error:
        if match := re.search(
            f"{MALFORMED_CSV_MESSAGE}.*?(?= SQLSTATE|$)", str(error), re.MULTILINE
        ):
            raise MalformedExportError(match.group()) from error
        raise


def build_load_report(snapshot: Snapshot) -> DataFrame:
    """Profile each table and column of a snapshot for reconciliation with the source system."""
    return union_labelled(
        {table: content_profile(snapshot[table]) for table in snapshot}, "table_name"
    )
