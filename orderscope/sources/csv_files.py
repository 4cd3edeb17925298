"""Lossless reading and writing of UTF-8 CSV files with headers.

Fields are comma-separated, and quotes inside quoted fields are escaped by doubling. An unquoted
empty field is null and `""` is an empty string. A path may be a single file or a directory of
files, each with a header.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_and,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from orderscope.frames import Frames, run_concurrently
from orderscope.functions.csv_text import (
    LENIENT_PATTERNS,
    is_valid_record,
    parse_value,
    split_record,
)
from orderscope.operators.reshape import aggregate
from orderscope.sources import csv_lines
from orderscope.sources.schemas import (
    BIGINT,
    DOUBLE,
    HUGE_INTEGER,
    TABLES,
    TEXT,
    TIMESTAMP,
)
from orderscope.sources.scratch import materialize, materialize_partitions

MALFORMED_CSV_MESSAGE = "Malformed CSV"

# Gzip is not splittable, so cap the number of records that a single task has to read.
RECORDS_PER_GZIPPED_FILE = 250_000

# Bitmask of the types each type is compatible with, e.g. an integer is also a valid double.
_INFERRED_TYPES = {
    BIGINT: 0b0111,
    HUGE_INTEGER: 0b0110,
    DOUBLE: 0b0100,
    TIMESTAMP: 0b1000,
}

# Pickle `csv_lines` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_lines)


def resolve_export_paths(
    csv_dir: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return each table's export path: `<table>.csv`, unless overridden in `file_names`."""
    names = {table: f"{table}.csv" for table in TABLES} | dict(file_names or {})
    if unknown := names.keys() - TABLES.keys():
        raise ValueError(f"File names given for unknown tables: {sorted(unknown)}")
    return {table: f"{csv_dir}/{names[table]}" for table in TABLES}


def write_csv(df: DataFrame, path: str, gzipped: bool = False) -> None:
    """Write a new directory of CSV files that round-trips exactly through `read_csv`."""
    writer = df.write.options(timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
    if gzipped:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=RECORDS_PER_GZIPPED_FILE
        )
    writer.csv(
        path,
        header=True,
        escape='"',
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def export_tables(
    spark: SparkSession, tables: Frames, csv_dir: str, gzipped: bool = False
) -> None:
    """Export the nine source tables as CSV in the layout that the load step expects."""
    paths = resolve_export_paths(csv_dir)
    run_concurrently(
        spark, paths, lambda table: write_csv(tables[table], paths[table], gzipped)
    )


def read_csv(
    spark: SparkSession, path: str, columns: Mapping[str, DataType]
) -> DataFrame:
    """Read fields by position into the declared columns. A malformed record fails the job."""

    def parse_column(name: str, dtype: DataType) -> Column:
        error = _malformed_csv_error(
            lit(f"{path}: {name} is not {dtype.simpleString()}: "), col(name)
        )
        value = parse_value(col(name), dtype, LENIENT_PATTERNS)
        return coalesce(value, when(isnotnull(name), error)).alias(name)

    raw_df = read_csv_as_strings(spark, path, list(columns))
    return raw_df.select(
        *(parse_column(name, dtype) for name, dtype in columns.items())
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV using its header names, inferring the narrowest type that fits each column.

    For exploration only: empty strings become null, and ZIP prefixes lose their leading zeros.
    """
    header = spark.read.csv(path, header=True, escape='"').columns
    # Header names may contain any character, so use placeholders until the final rename.
    names = [f"field_{position}" for position in range(len(header))]
    raw_df = materialize(read_csv_as_strings(spark, path, names).replace("", None))

    def aggregate_type_mask(name: str) -> Column:
        """Return the bitmask of the types compatible with every non-null value in a column."""
        mask = when(isnull(name), None)
        for dtype, type_mask in _INFERRED_TYPES.items():
            mask = mask.when(
                parse_value(col(name), dtype, LENIENT_PATTERNS).isNotNull(), type_mask
            )
        return bit_and(mask.otherwise(0))

    type_by_mask = {mask: dtype for dtype, mask in _INFERRED_TYPES.items()}
    column_masks = raw_df.agg(*map(aggregate_type_mask, names)).first()
    dtypes = {
        name: type_by_mask.get(mask, TEXT) for name, mask in zip(names, column_masks)
    }
    return raw_df.select(
        *(col(name).cast(dtype) for name, dtype in dtypes.items())
    ).toDF(*header)


def read_csv_as_strings(
    spark: SparkSession, path: str, names: Sequence[str]
) -> DataFrame:
    """Read every field as a string, splitting files across tasks even with multiline fields.

    Each file is scanned twice. The first pass computes each block's quote parity and whether every
    line is a plain single-line record. Spark's built-in reader is lossless only if all lines are.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("text"),
    )
    block_stats = _collect_block_stats(lines_df, len(names))
    if all(stats.is_plain for stats in block_stats):
        schema = StructType([StructField(name, TEXT) for name in names])
        # No field can equal this `nullValue`, so empty strings are not read as null.
        return spark.read.csv(path, schema, header=True, escape='"', nullValue="\n")

    record = _strip_carriage_return(col("text"))
    fields = when(
        is_valid_record(record, len(names)) & is_valid_utf8("text"),
        split_record(record),
    )
    error = _malformed_record_error(f"not {len(names)} UTF-8 fields")
    # Header names are ignored, but bad quoting could have merged data records into the header.
    is_data = when(~col("is_header"), True).when(is_valid_record(record), False)
    records_df = _assemble_records(lines_df, block_stats).filter(
        is_data.otherwise(_malformed_record_error("a broken header"))
    )
    fields_df = records_df.select(fields.otherwise(error).alias("fields"))
    return fields_df.select(
        *(get("fields", position).alias(name) for position, name in enumerate(names))
    )


def read_head_records(spark: SparkSession, path: str, count: int) -> list[str]:
    """Return the raw header and first `count` records, in file order, for a preview.

    Fetches as many lines as are needed to complete those records. A line whose quote is never
    properly closed is treated as its own record, so malformed files can still be previewed. The
    search for the closing quote runs on the executors, without collecting the lines in between.
    """
    head_records: list[str] = []
    for file in sorted(spark.read.text(path).inputFiles()):
        lines_df = spark.read.text(unquote(file), lineSep="\n")
        quote_lines_df = lines_df.filter(replace("value", lit('""')).contains('"'))
        line_iters = _iter_lines(lines_df, first_fetch=8 * count + 1), _iter_lines(
            quote_lines_df, first_fetch=2
        )
        records = csv_lines.iter_records_permissive(*line_iters)
        # Only the first file's header is kept.
        offset = 1 if head_records else 0
        head_records += islice(records, offset, offset + 1 + count - len(head_records))
        if len(head_records) > count:
            break
    return head_records


def _iter_lines(lines_df: DataFrame, first_fetch: int) -> Iterator[str]:
    """Lazily yield lines in file order, growing the fetch size exponentially."""
    offset, limit = 0, first_fetch
    while len(rows := lines_df.take(limit)) == limit:
        yield from (row.value for row in rows[offset:])
        offset, limit = limit, 4 * limit
    yield from (row.value for row in rows[offset:])


def _collect_block_stats(lines_df: DataFrame, num_fields: int) -> list[Row]:
    """Collect one summary row per block, in order. The result is no larger than Spark's split list."""
    line = _strip_carriage_return(col("text"))
    is_plain = (
        is_valid_record(line, num_fields)
        & ~line.rlike(r"[\r\x00]")
        & is_valid_utf8("text")
    )
    quote_count = octet_length("text") - octet_length(replace("text", lit('"')))
    aggregations = {
        "is_odd": F.sum(quote_count) % 2 == 1,
        "is_plain": bool_and(is_plain),
    }
    return sorted(aggregate(lines_df, "file", "block", **aggregations).collect())


def _assemble_records(lines_df: DataFrame, block_stats: Sequence[Row]) -> DataFrame:
    """Assemble lines into CSV records, each with its `text` and an `is_header` flag.

    Spark's `multiLine` option reads a whole file in one task. However, a line ends a record exactly
    when the file's cumulative quote count is even. Given each block's quote parity, every task can
    assemble its own lines, and only fragments of records that span blocks are shuffled. Invalid
    quoting fails the job before any of those fragments are merged.
    """
    quote_states_df = lines_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(_iter_block_quote_states(block_stats)))
    )
    joined_df = lines_df.join(broadcast(quote_states_df), ["file", "block"], "left")
    splits_changed_error = raise_error(
        "Splits changed during the read; set spark.sql.files.minPartitionNum"
    )
    checked_df = joined_df.withColumn(
        "opens_quoted", coalesce("opens_quoted", splits_changed_error)
    )
    fragments_df = checked_df.mapInArrow(
        csv_lines.join_lines, csv_lines.FRAGMENT_SCHEMA
    ).withColumn("is_header", (col("block") == 0) & (col("place") == 0))

    continues = col("continues")
    unfinished = col("unfinished")
    # Materialize so that complete and partial records come from a single pass over the lines.
    flagged_df = fragments_df.withColumn(
        "crosses", (continues | unfinished).cast("int")
    )
    complete_df, partial_df = materialize_partitions(flagged_df, "crosses", 2)
    balanced_text = concat_ws("", when(continues, '"'), "text", when(unfinished, '"'))
    is_valid = is_valid_record(_strip_carriage_return(balanced_text))
    validated_df = partial_df.withColumn(
        "text",
        when(is_valid, col("text")).otherwise(
            _malformed_record_error("a misplaced quote")
        ),
    )
    record_number = count_if(~continues).over(
        Window.partitionBy("file").orderBy("block", "place")
    )
    sorted_fragments = sort_array(collect_list(struct("block", "place", "text")))
    merged_df = aggregate(
        validated_df.withColumn("record", record_number).repartition("file", "record"),
        "file",
        "record",
        text=array_join(sorted_fragments["text"], "\n"),
        is_header=bool_or("is_header"),
    ).drop("record")
    return complete_df.select(*merged_df.columns).unionByName(merged_df)


def _iter_block_quote_states(block_stats: Sequence[Row]) -> Iterator[dict]:
    """Yield whether each block starts inside a quoted field. Raise if a file ends inside one."""
    for file, file_stats in groupby(block_stats, lambda stats: stats.file):
        in_quotes = False
        for stats in file_stats:
            yield {"file": file, "block": stats.block, "opens_quoted": in_quotes}
            in_quotes ^= stats.is_odd
        if in_quotes:
            raise ValueError(
                f"{MALFORMED_CSV_MESSAGE} in {file}: a quote is never closed"
            )


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _malformed_csv_error(*details: Column) -> Column:
    return raise_error(concat(lit(f"{MALFORMED_CSV_MESSAGE} in "), *details))


def _malformed_record_error(reason: str) -> Column:
    return _malformed_csv_error(
        col("file"), lit(f": {reason} in "), left("text", lit(80))
    )
