"""Test helpers for building small source folders and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderscope.definitions import build_definition_sql
from orderscope.sources.schemas import (
    CSV_RECORDS,
    MONEY,
    ORDER_UPDATES,
    TABLES,
    TIMESTAMP,
)

TABLE_SPECS = {**TABLES, "order_updates": ORDER_UPDATES, "csv_records": CSV_RECORDS}


class CapturedWrite(NamedTuple):
    """The output path, query plan and input files of a table write."""

    path: str
    plan: str
    inputs: list[str]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def source_name(table: str) -> str:
    return f"raw_{table}" if table in TABLES else table


def create_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in schema order; money and timestamps may be strings."""

    def cast_value(value, data_type):
        if value is not None and data_type == MONEY:
            return Decimal(str(value))
        if isinstance(value, str) and data_type == TIMESTAMP:
            return datetime.fromisoformat(value)
        return value

    columns = TABLE_SPECS[table].columns
    records = [
        {
            name: cast_value(value, columns[name])
            for name, value in zip(columns, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SPECS[table].schema))


def create_source_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table, rows), TABLE_SPECS[table].schema
    )


def create_df(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with multiple partitions. `columns` is a DDL schema string."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_sources(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all source tables as Parquet; those missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SPECS:
        path = output_dir / f"{source_name(table)}.parquet"
        pq.write_table(create_arrow_table(table, tables.get(table, ())), path)
    return str(output_dir)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a source folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in map(source_name, TABLE_SPECS):
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL definition and return the result as a pandas DataFrame."""
    columns, records = run_sql(build_definition_sql(name), data_dir)
    return pd.DataFrame(records, columns=columns)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def _row_sort_key(row: Sequence) -> list:
    return [
        (value is None, round(value, 6) if type(value) is float else value)
        for value in row
    ]


def _values_match(left, right) -> bool:
    if type(left) is not type(right):
        return False
    if isinstance(left, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual, expected = (
        sorted(map(tuple, records), key=_row_sort_key) for records in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the block's shuffle write record count per stage."""
    sc, record_counts = spark.sparkContext, []
    with started_jobs(spark) as job_ids:
        yield record_counts
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    status_store = sc._jsc.sc().statusStore()
    record_counts += (
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
