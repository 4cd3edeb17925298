"""Validate, cast and preview raw CSV records, each tagged with its target table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    row_number,
    size,
    when,
)

from orderscope.functions.csv_text import (
    CANONICAL_PATTERNS,
    is_valid_record,
    parse_value,
    split_record,
)
from orderscope.sources.schemas import TABLES, TEXT, TableSpec

BAD_RECORD_TARGET = "bad"
PREVIEW_RECORDS = 5


def validate_records(records_df: DataFrame) -> DataFrame:
    """Add each record's parsed `fields`, first validation error (`problem`) and `target` table.

    Invalid records are routed to `BAD_RECORD_TARGET`.
    """
    error = when(isnull("fields"), "misplaced quote or line break")
    for table, spec in TABLES.items():
        error = error.when(col("table_name") == table, _first_validation_error(spec))
    target = when(isnull("problem"), col("table_name")).otherwise(BAD_RECORD_TARGET)
    return (
        records_df.withColumn("fields", _parse_fields())
        .withColumn("problem", error.otherwise("unknown table"))
        .withColumn("target", target)
    )


def cast_fields(spec: TableSpec) -> list[Column]:
    """Cast `fields` to the table's column types, for records that passed `validate_records`."""
    return [
        get("fields", position).cast(dtype).alias(name)
        for position, (name, dtype) in enumerate(spec.columns.items())
    ]


def preview_records(records_df: DataFrame, count: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the first `count` records of each table by `record_id`, with one row per field."""
    # Spark applies this window limit before the shuffle, so no table is sent whole to one task.
    position = row_number().over(Window.partitionBy("table_name").orderBy("record_id"))
    head_df = records_df.withColumn("position", position).filter(
        col("position") <= count
    )
    column_names = (
        when(col("table_name") == t, lit(list(TABLES[t].columns))) for t in TABLES
    )
    return explode_fields(
        head_df, coalesce(*column_names), "table_name", "position", "record_id"
    )


def explode_fields(
    records_df: DataFrame, column_names: Column, *id_columns: str
) -> DataFrame:
    """Explode `record_text` into one row per field, with its number, column name and raw value.

    Empty fields become null. A record with invalid quoting is returned unsplit, as field 0.
    """
    is_valid = is_valid_record(col("record_text"))
    values = coalesce(_parse_fields(), array("record_text"))
    fields_df = records_df.select(
        *id_columns,
        when(is_valid, column_names).alias("names"),
        is_valid.alias("sound"),
        posexplode(values),
    )
    return fields_df.select(
        *id_columns,
        when(col("sound"), col("pos") + 1).otherwise(0).alias("field_number"),
        get("names", "pos").alias("column_name"),
        nullif("col", lit("")).alias("value"),
    )


def _parse_fields() -> Column:
    text = col("record_text")
    return when(is_valid_record(text), split_record(text))


def _first_validation_error(spec: TableSpec) -> Column:
    error = when(size("fields") != len(spec.columns), "wrong number of fields")
    for position, (name, dtype) in enumerate(spec.columns.items()):
        if dtype != TEXT:
            text = get("fields", position)
            is_invalid = (
                text.isNotNull() & parse_value(text, dtype, CANONICAL_PATTERNS).isNull()
            )
            error = error.when(is_invalid, f"invalid {name}")
    return error
