"""Test CSV batch loading. Inline records are synthetic, and many are deliberately malformed."""

import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from orderscope.operators import joins
from orderscope.plans import queries
from orderscope.plans.csv_batches import (
    BATCH_CHANGED_REASON,
    batch_report,
    load_batches,
)
from orderscope.sources.csv_records import preview_records
from orderscope.sources.schemas import INTEGER, MONEY, TABLES, TEXT, TIMESTAMP
from tests.support import rows, run_sql, create_source_df


def parse_fields(text: str) -> list:
    """Parse a CSV record into fields, one character at a time."""
    fields, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character

    def unquote_field(field: str):
        if len(field) > 1 and field[0] == field[-1] == '"':
            if '"' not in field[1:-1].replace('""', ""):
                return field[1:-1].replace('""', '"')
        if set(field) & set('"\r\n'):
            raise ValueError(field)
        return field or None

    return [unquote_field(field) for field in fields]


def parse_value(text, data_type):
    if text is None or data_type == TEXT:
        return text
    if data_type == TIMESTAMP and len(text) == 19:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if data_type != TIMESTAMP and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        if data_type == INTEGER and -(2**31) <= int(text) < 2**31:
            return int(text)
        if data_type == MONEY and abs(Decimal(text)) < Decimal("99999999.995"):
            return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if data_type not in (INTEGER, MONEY):
            return float(text)
    raise ValueError(text)


def parse_record(table: str, text: str) -> list | None:
    try:
        data_types = TABLES[table].columns.values()
        return [
            parse_value(*pair)
            for pair in zip(parse_fields(text), data_types, strict=True)
        ]
    except (KeyError, ValueError):
        return None


def test_batch_report_matches_reference_parser(spark, sample_dir):
    batches = defaultdict(list)
    for _, batch_id, table, text in run_sql("FROM csv_records", sample_dir)[1]:
        batches[batch_id].append(parse_record(table, text))
    expected = []
    for batch_id, records in sorted(batches.items()):
        invalid_count = records.count(None)
        values = (
            [] if invalid_count else [value for record in records for value in record]
        )
        char_count = sum(len(value) for value in values if isinstance(value, str))
        total_amount = sum(value for value in values if isinstance(value, Decimal))
        totals = values.count(None), char_count, total_amount
        expected.append(
            (batch_id, len(records), invalid_count, not invalid_count, *totals)
        )
    assert {row[3] for row in expected} == {True, False}
    assert rows(queries.load_csv_batches(spark, sample_dir)) == expected


def test_records_are_validated_against_table_schema(spark, store):
    long_text = 'line "",\r\n' * 30_000
    valid_cases = [
        ("payments", 'o,-2147483648,"a""b",007,-0.005'),
        ("payments", '"",,,"1","99999999.994"'),
        ("payments", ",,,,"),
        ("categories", f' a ,"{long_text}"'),
    ]
    invalid_cases = [
        ("payments", "o,1,card,1", "wrong number of fields"),
        ("payments", "o,1,card,1,1,5", "wrong number of fields"),
        ("payments", 'o,1,"card,1,1', "misplaced quote or line break"),
        ("payments", 'o,1,"card"s,1,1', "misplaced quote or line break"),
        ("payments", "o,1,card,1,1\n", "misplaced quote or line break"),
        ("payments", "o,2147483648,card,1,1", "invalid payment_sequential"),
        ("payments", "o, 1,card,1,1", "invalid payment_sequential"),
        ("payments", 'o,"1\n",card,1,1', "invalid payment_sequential"),
        ("payments", "o,\u0661,card,1,1", "invalid payment_sequential"),
        ("payments", "o,1,card,3.0,1", "invalid payment_installments"),
        ("payments", 'o,1,card,1,""', "invalid payment_value"),
        ("payments", "o,1,card,1,1.", "invalid payment_value"),
        ("payments", "o,1,card,1,99999999.995", "invalid payment_value"),
        ("geolocation", "z,1e3,1,c,s", "invalid geolocation_lat"),
        ("geolocation", f"z,1,{'9' * 400},c,s", "invalid geolocation_lng"),
        (
            "order_items",
            "o,1,p,s,2023-02-29 00:00:00,1,1",
            "invalid shipping_limit_date",
        ),
        (
            "order_items",
            "o,1,p,s,2023-01-01 24:00:00,1,1",
            "invalid shipping_limit_date",
        ),
        ("order_items", "o,1,p,s,2023-01-01,1,1", "invalid shipping_limit_date"),
        ("Payments", "o,1,card,1,1", "unknown table"),
        ("bad", "", "unknown table"),
    ]
    records = [
        (i, i, *case[:2]) for i, case in enumerate([*invalid_cases, *valid_cases])
    ]
    tables = load_batches(create_source_df(spark, "csv_records", records), store)
    expected_errors = [(i, case[2]) for i, case in enumerate(invalid_cases)]
    assert rows(tables["bad_records"], "record_id", "problem") == expected_errors
    assert rows(tables["payments"], *TABLES["payments"].columns) == [
        ("", None, None, 1, Decimal("99999999.99")),
        ("o", -(2**31), 'a"b', 7, Decimal("-0.01")),
        (None,) * 5,
    ]
    assert tables["categories"].first()[:2] == (" a ", long_text.replace('""', '"'))


def test_batch_load_is_atomic_and_idempotent(spark, store):
    valid = [
        (1, 1, "categories", "a,b"),
        (2, 1, "categories", "a,b"),
        (3, 2, "categories", "c,"),
    ]
    df = create_source_df(
        spark, "csv_records", [*valid, (4, 2, "payments", "o,1,card,1,free")]
    )
    load_batches(df, store)
    reloaded = load_batches(df, store)
    assert rows(reloaded["categories"], "record_id") == [(1,), (2,)]
    assert rows(batch_report(reloaded)) == [
        (1, 2, 0, True, 0, 4, 0),
        (2, 2, 1, False, 0, 0, 0),
    ]

    corrected_df = create_source_df(
        spark, "csv_records", [valid[2], (4, 2, "payments", "o,1,card,1,2.5")]
    )
    final_tables = load_batches(corrected_df, store)
    assert rows(final_tables["categories"], "record_id") == [(1,), (2,), (3,)]
    assert rows(batch_report(final_tables))[1] == (2, 2, 0, True, 1, 6, Decimal("2.50"))
    assert final_tables["bad_records"].isEmpty()


def test_batch_modified_after_load_is_rejected(spark, store):
    original = [(i, i, "categories", "a,b") for i in (1, 2, 3)]
    load_batches(create_source_df(spark, "csv_records", original), store)
    modified = [
        *original[:2],
        (3, 3, "categories", "a,other"),
        (4, 2, "categories", "one,more"),
    ]
    reloaded = load_batches(create_source_df(spark, "csv_records", modified), store)
    report = rows(
        batch_report(reloaded), "batch_id", "records", "bad_records", "accepted"
    )
    assert report == [(1, 1, 0, True), (2, 2, 2, False), (3, 1, 1, False)]
    assert rows(reloaded["bad_records"], "record_id", "problem") == [
        (n, BATCH_CHANGED_REASON) for n in (2, 3, 4)
    ]
    assert rows(reloaded["categories"], "product_category_name_english") == [("b",)] * 3


def test_skewed_batch_is_salted(spark, store, writes, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    records = [
        (n, min(n, 9), "categories", "a,b" if n else "short") for n in range(900)
    ]
    tables = load_batches(create_source_df(spark, "csv_records", records), store)
    assert tables["categories"].count() == 899
    assert [
        "_salt" in write.plan for write in writes if "/categories/" in write.path
    ] == [True]


def test_preview_lists_fields_of_first_records_per_table(spark):
    texts = ['007,"a\n""b"""', '"",NULL,more', 'a"b', "", "a", "unseen"]
    records = [(10 * n, 9 - n, "categories", text) for n, text in enumerate(texts)]
    df = create_source_df(
        spark, "csv_records", [(99, 1, "Categories", "x"), *reversed(records)]
    )
    name_col, english_name_col = TABLES["categories"].columns
    assert rows(preview_records(df)) == [
        ("Categories", 1, 99, 1, None, "x"),
        ("categories", 1, 0, 1, name_col, "007"),
        ("categories", 1, 0, 2, english_name_col, 'a\n"b"'),
        ("categories", 2, 10, 1, name_col, None),
        ("categories", 2, 10, 2, english_name_col, "NULL"),
        ("categories", 2, 10, 3, None, "more"),
        ("categories", 3, 20, 0, None, 'a"b'),
        ("categories", 4, 30, 1, name_col, None),
        ("categories", 5, 40, 1, name_col, "a"),
    ]
