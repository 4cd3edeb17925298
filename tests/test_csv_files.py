"""Test that CSV exports load losslessly or fail, using synthetic data with many edge cases."""

import gzip
import itertools
from datetime import datetime
from decimal import Decimal
from functools import partial
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderscope.cli import main
from orderscope.operators.profiling import null_profile
from orderscope.plans.raw_layer import (
    MalformedExportError,
    preview_file_records,
    load_raw_layer,
    build_load_report,
    preview_exports,
)
from orderscope.sources import csv_files
from orderscope.sources.csv_files import (
    export_tables,
    read_csv,
    read_inferred,
    write_csv,
)
from orderscope.sources.csv_lines import join_lines
from orderscope.sources.folder import read_raw_tables
from orderscope.sources.schemas import DOUBLE, INTEGER, MONEY, TABLES, TEXT, TIMESTAMP
from tests.support import create_df, get_physical_plan, rows, settings

TINY_BLOCK_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.files.openCostInBytes": "1",
}
TWO_TEXT_COLUMNS = {"id": INTEGER, "a": TEXT, "b": TEXT}
ALL_TYPE_COLUMNS = {
    "text": TEXT,
    "count": INTEGER,
    "money": MONEY,
    "lat": DOUBLE,
    "at": TIMESTAMP,
}


def generate_strings(alphabet: str) -> list:
    combinations = (itertools.product(alphabet, repeat=length) for length in range(4))
    return [None, "NULL", "\\N", *map("".join, itertools.chain(*combinations))]


@pytest.fixture
def file_of(tmp_path):
    def write_file(content: str | bytes, name: str = "table.csv") -> str:
        path = tmp_path / name
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        return str(path)

    return write_file


@pytest.mark.parametrize("alphabet", ['a", \\\t#\U0001f600', 'a",\n\r\\\x00'])
def test_csv_round_trip_preserves_strings(spark, tmp_path, alphabet):
    records = [(i, text, text) for i, text in enumerate(generate_strings(alphabet))]
    path = str(tmp_path / "table.csv")
    write_csv(create_df(spark, "id int, a string, b string", records).coalesce(2), path)
    with settings(spark, TINY_BLOCK_CONFIG):
        assert rows(read_csv(spark, path, TWO_TEXT_COLUMNS)) == records


def test_reads_record_spanning_multiple_partitions(spark, file_of):
    long_text = 'said "no",\r\n\n' * 600
    escaped = long_text.replace('"', '""')
    path = file_of(f'id,a,b\n1,x,y\n2,"{escaped}","{escaped}"\n3,,""\n3,,""')
    with settings(spark, TINY_BLOCK_CONFIG):
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        actual = rows(read_csv(spark, path, TWO_TEXT_COLUMNS))
    assert actual == [
        (1, "x", "y"),
        (2, long_text, long_text),
        (3, None, ""),
        (3, None, ""),
    ]


@pytest.mark.parametrize("text", ["x", "x\r\ny"])
def test_read_handles_crlf_bom_and_gzip(spark, file_of, text):
    content = f'\ufeff"a",b\r\n"{text}",z\r\na,b\r\n'.encode()
    for path in (file_of(content), file_of(gzip.compress(content), "table.csv.gz")):
        assert rows(read_csv(spark, path, {"a": TEXT, "b": TEXT})) == [
            ("a", "b"),
            (text, "z"),
        ]


def test_schema_is_applied_by_column_position(spark, file_of):
    path = file_of(
        "v,w,x,y,z\n007, +12 ,1.005,-1.5E-4,2023-03-12 02:30:00.25\n,,.5,,2023-01-02\n"
    )
    assert rows(read_csv(spark, path, ALL_TYPE_COLUMNS)) == [
        (
            "007",
            12,
            Decimal("1.01"),
            -0.00015,
            datetime(2023, 3, 12, 2, 30, 0, 250_000),
        ),
        (None, None, Decimal("0.50"), None, datetime(2023, 1, 2)),
    ]


@pytest.mark.parametrize(
    "record",
    [
        b"a,1,1,1",
        b"a,1,1,1,,",
        b"",
        b'a,1,"12,50",1,',
        b"a,1,100000000,1,",
        b"a,2147483648,1,1,",
        b'a,"",1,1,',
        b"a,1,1,NaN,",
        b"a,1,1,1,2023-02-30 00:00:00",
        b'a"b,1,1,1,',
        b'a,1,1,1,"',
        b"\xff,1,1,1,",
    ],
)
def test_malformed_record_raises(spark, file_of, record):
    path = file_of(b"v,w,x,y,z\na,1,1,1,\n" + record + b"\na,1,1,1,\n")
    with pytest.raises(Exception, match=csv_files.MALFORMED_CSV_MESSAGE):
        read_csv(spark, path, ALL_TYPE_COLUMNS).collect()


@pytest.mark.parametrize("content", ['"id,a,b\n1,x,y\n', "id,a,b\r1,x,y\r2,x,y"])
def test_unterminated_header_raises(spark, file_of, content):
    with pytest.raises(Exception, match="never closed|a broken header"):
        read_csv(spark, file_of(content), TWO_TEXT_COLUMNS).collect()


@pytest.mark.parametrize("split", ["8m", "17m", "128m"])
def test_reads_large_record_regardless_of_split_size(spark, file_of, split):
    long_text = ("x" * 999 + "\n") * 34_000
    path = file_of(f'id,a,b\n1,"{long_text}",y\n2,x,y\n')
    config = {
        "spark.sql.files.maxPartitionBytes": split,
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(spark, config):
        checksum_df = read_csv(spark, path, TWO_TEXT_COLUMNS).withColumn(
            "a", F.crc32("a")
        )
        assert rows(checksum_df) == [
            (1, crc32(long_text.encode()), "y"),
            (2, crc32(b"x"), "y"),
        ]


@pytest.mark.parametrize("splits", [TINY_BLOCK_CONFIG, {}])
@pytest.mark.parametrize(
    "first, last, fault",
    [('1,"x,y', "3,x,y", "never closed"), ('1,x"x,y', '3,x"x,y', "a misplaced quote")],
)
def test_invalid_quotes_raise_before_lines_are_merged(
    spark, file_of, splits, first, last, fault
):
    path = file_of("\n".join(["id,a,b", first, *["2,x,y"] * 1000, last]))
    arrow_config = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    with settings(spark, splits | arrow_config), pytest.raises(Exception, match=fault):
        read_csv(spark, path, TWO_TEXT_COLUMNS).collect()


@pytest.mark.parametrize("block_lines", [1, 3, 7, 500])
@pytest.mark.parametrize("batch_lines", [1, 2, 5])
def test_fragments_reassemble_across_block_and_batch_boundaries(
    block_lines, batch_lines
):
    records = [
        '1,"' + text.replace('"', '""') + '"' for text in generate_strings('a"\n')[1:]
    ]
    lines = "\n".join(records).split("\n")
    block_starts = [i - i % block_lines for i in range(len(lines))]
    starts_in_quotes = [
        "".join(lines[:start]).count('"') % 2 == 1 for start in block_starts
    ]
    columns = {
        "file": ["f"] * len(lines),
        "block": block_starts,
        "opens_quoted": starts_in_quotes,
    }
    batches = pa.table({**columns, "text": lines}).to_batches(batch_lines)

    reassembled, is_incomplete = [], False
    for fragment in pa.Table.from_batches(join_lines(batches)).to_pylist():
        assert fragment["continues"] == is_incomplete
        reassembled.append(
            f"{reassembled.pop()}\n{fragment['text']}"
            if is_incomplete
            else fragment["text"]
        )
        is_incomplete = fragment["unfinished"]
    assert reassembled == records


def test_schema_inference_preserves_special_column_names_and_large_integers(
    spark, file_of
):
    ids = [10**22 + 1, 10**22 + 2]
    df = read_inferred(spark, file_of(f"order.id,a `b`\n{ids[0]},\n{ids[1]},x\n7,y\n"))
    assert rows(df) == [(7, "y"), (ids[0], None), (ids[1], "x")]
    assert rows(null_profile(df), "column_name", "missing_count", "data_type") == [
        ("a `b`", 1, "string"),
        ("order.id", 0, "decimal(38,0)"),
    ]


def test_file_preview_shows_raw_values_of_first_records(spark, file_of, tmp_path):
    file_of('zip,"a,b"\r\n007,"x\r\n""y"""\r\n"",NULL,more\r\n', "part 1.csv")
    file_of('zip,b\n1,x"y\n2,"open\n3\n4,unseen\n', "part 2.csv")
    assert rows(preview_file_records(spark, str(tmp_path))) == [
        (1, 1, "zip", "007"),
        (1, 2, "a,b", 'x\r\n"y"'),
        (2, 1, "zip", None),
        (2, 2, "a,b", "NULL"),
        (2, 3, None, "more"),
        (3, 0, None, '1,x"y'),
        (4, 0, None, '2,"open'),
        (5, 1, "zip", "3"),
    ]
    assert rows(preview_file_records(spark, file_of("only,header\n"))) == []


@pytest.mark.parametrize(
    "lines, splits", [(10_001, {}), (200_000, {}), (3000, TINY_BLOCK_CONFIG)]
)
def test_preview_does_not_truncate_multiline_records(spark, file_of, lines, splits):
    long_text = 'x "y"\n' * lines
    escaped = long_text.replace('"', '""')
    path = file_of(f'"a\nb",c\n"{escaped}","\n,"\r\n2,"\n"\n3,unseen')
    with settings(spark, splits):
        preview = rows(preview_file_records(spark, path, count=2))
    assert preview[:2] == [(1, 1, "a\nb", long_text), (1, 2, "c", "\n,")]
    assert preview[2:] == [(2, 1, "a\nb", "2"), (2, 2, "c", "\n")]


@pytest.mark.parametrize("ending", ["", '3,"sound"', '3,stray"quote'])
def test_preview_of_unclosed_quote_does_not_collect_rest_of_file(
    spark, file_of, monkeypatch, ending
):
    df_class, take_sizes = type(spark.range(1)), []
    original_take = df_class.take
    monkeypatch.setattr(
        df_class, "take", lambda df, n: take_sizes.append(n) or original_take(df, n)
    )
    path = file_of('a,b\n1,"open\n' + '2,""\n' * 50_000 + ending)
    assert csv_files.read_head_records(spark, path, 2) == ["a,b", '1,"open', '2,""']
    assert sum(take_sizes) < 50


@pytest.mark.parametrize("field, python_stages", [("plain", 0), ('"two\nlines"', 1)])
def test_read_scans_file_twice_with_at_most_one_python_stage(
    spark, file_of, writes, field, python_stages
):
    def get_bytes_read() -> int:
        filesystem_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in filesystem_stats)

    content = "id,a,b\n" + f"1,{field},{'x' * 1000}\n" * 8000
    path = file_of(content)
    for reader in (partial(read_csv, columns=TWO_TEXT_COLUMNS), read_inferred):
        writes.clear()
        bytes_before = get_bytes_read()
        df = reader(spark, path)
        assert len(df.distinct().collect()) == 1
        assert 2 <= (get_bytes_read() - bytes_before) / len(content) < 2.3
        plans = get_physical_plan(df) + "".join(write.plan for write in writes)
        assert plans.count("MapInArrow") == python_stages


def test_types_are_inferred_from_all_values(spark, file_of):
    lines = ["zip,price,at,late_text,blank", *["01000,1,2023-01-02 03:04:05,1,"] * 300]
    df = read_inferred(spark, file_of("\n".join([*lines, '"",2.5,," \n",""'])))
    assert dict(df.dtypes) == {
        "zip": "bigint",
        "price": "double",
        "at": "timestamp_ntz",
        "late_text": "string",
        "blank": "string",
    }
    assert rows(df)[-1] == (None, 2.5, None, " \n", None)


@pytest.fixture(scope="module")
def exports(spark, rough_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    export_tables(spark, read_raw_tables(spark, rough_dir), str(export_dir))
    return export_dir


def test_raw_layer_overwrite_is_lossless_and_atomic(spark, rough_dir, exports, store):
    source = {name: rows(df) for name, df in read_raw_tables(spark, rough_dir).items()}
    load_raw_layer(spark, str(exports), store.location)
    load_raw_layer(spark, str(exports), store.location)

    (exports / "no_sellers.csv").write_text("id,zip,city,state\n")
    (exports / "faulty.csv").write_text("a,b,c,d,e\no1,1,voucher,one,1.00\n")
    with pytest.raises(
        MalformedExportError, match="payment_installments is not int: one$"
    ):
        file_names = {"sellers": "no_sellers.csv", "payments": "faulty.csv"}
        load_raw_layer(spark, str(exports), store.location, file_names)

    raw_layer = store.read()
    assert {name: rows(raw_layer[name]) for name in raw_layer} == source
    report = build_load_report(raw_layer).collect()
    assert len(report) == sum(len(spec.columns) for spec in TABLES.values())
    for table, column, *metrics in report:
        values = [
            row[list(TABLES[table].columns).index(column)] for row in source[table]
        ]
        non_null = [value for value in values if value is not None]
        char_count = (
            sum(map(len, non_null)) if TABLES[table].columns[column] == TEXT else None
        )
        assert metrics == [
            len(values),
            values.count(None),
            len(set(non_null)),
            char_count,
        ]


def test_preview_counts_empty_strings_as_missing(spark, rough_dir, exports):
    source = {
        name: df.collect() for name, df in read_raw_tables(spark, rough_dir).items()
    }
    preview = {row[:2]: row for row in preview_exports(spark, str(exports)).collect()}
    for (table, column), row in preview.items():
        missing_count = sum(record[column] in (None, "") for record in source[table])
        shape = len(source[table]), len(TABLES[table].columns)
        assert row[2:6] == (*shape, shape[0] - missing_count, missing_count)
        assert row.missing_percent == pytest.approx(
            100 * missing_count / shape[0], abs=0.005001
        )
    assert preview["sellers", "seller_zip_code_prefix"].inferred_type == "bigint"
    assert preview["order_items", "price"].inferred_type == "double"
    assert preview["reviews", "review_comment_message"].inferred_type == "string"


def test_head_command_shows_every_export(spark, exports, capsys):
    assert main(["--rows", "1000", "head", str(exports)]) == 0
    output = capsys.readouterr().out
    assert all(column in output for spec in TABLES.values() for column in spec.columns)
