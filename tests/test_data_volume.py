"""Test that shared pipeline steps minimize shuffle and write volume. All rows are synthetic."""

import re
from decimal import Decimal
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, zeroifnull

from orderscope.curation.tables import collapse_geolocation
from orderscope.marts import MARTS
from orderscope.operators import joins, profiling
from orderscope.operators.checks import run_checks, unique
from orderscope.sources import csv_files
from orderscope.sources.schemas import TABLES
from orderscope.sources.scratch import materialize
from tests.builders import geocode, item, order, product, review
from tests.support import create_df, get_physical_plan, rows, create_source_df


def count_executed_shuffles(df) -> int:
    df.collect()
    final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
    return len(re.findall(r"- Exchange hashpartitioning", final_plan))


def test_published_and_intermediate_tables_use_zstd(spark, store):
    df = spark.range(10, numPartitions=1)
    for stored_df in (materialize(df), store.publish({"table": df})["table"]):
        (file_uri,) = stored_df.inputFiles()
        metadata = pq.read_metadata(unquote(urlparse(file_uri).path))
        assert metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("message", ["plain", 'two\n"lines"'])
def test_gzip_exports_limit_records_per_file_and_round_trip(
    spark, tmp_path, monkeypatch, message
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_GZIPPED_FILE", 2)
    df = create_source_df(
        spark, "reviews", (review(name, 5, message=message) for name in "abcde")
    )
    export_dir = tmp_path / "reviews.csv"
    csv_files.write_csv(df.coalesce(1), str(export_dir), gzipped=True)
    assert len(list(export_dir.glob("part-*.gz"))) == 3
    assert rows(
        csv_files.read_csv(spark, str(export_dir), TABLES["reviews"].columns)
    ) == rows(df)


def test_geocodes_are_shuffled_once_unless_zip_prefix_is_skewed(
    spark, monkeypatch, writes
):
    points = [geocode("crowded", float(i), 1.0) for i in range(1000)]
    points += [geocode("a", lat, None, "beta") for lat in (1.0, 1.0, 1.0, 2.0)]
    points += [geocode("b", None, None), geocode(None, 3.0, 4.0)]
    geocodes_df = materialize(create_source_df(spark, "geolocation", points))
    expected = [
        ("a", 1.5, None, "beta", "QA"),
        ("b", None, None, "alfa", "QA"),
        ("crowded", 499.5, 1.0, "alfa", "QA"),
        (None, None, None, "alfa", "QA"),
    ]
    writes.clear()
    locations_df = collapse_geolocation(geocodes_df)
    assert rows(locations_df) == expected and not writes
    assert (
        get_physical_plan(locations_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )

    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    assert rows(collapse_geolocation(geocodes_df)) == expected
    assert spark.read.parquet(writes[0].path).count() == 1000


def test_distinct_counts_per_order_add_no_extra_shuffle(market_of):
    market = market_of(
        orders=[order("a")],
        order_items=[item("a", 1), item("a", 2), item("a", 3, product_id="q")],
        products=[product("p"), product("q")],
    )
    count_columns = ("items_count", "unique_products_count", "sellers_count")
    totals_df = market.orders("items", "variety")
    assert count_executed_shuffles(totals_df) == 1
    for df in (totals_df, MARTS["dashboard_order_categories"](market)):
        assert "Expand" not in get_physical_plan(df) and rows(df, *count_columns) == [
            (3, 2, 1)
        ]


def test_unique_keys_are_shuffled_only_as_hashes(spark, writes):
    df = materialize(create_df(spark, "name string", [("a",), ("b",), (None,)]))
    profile_df = profiling.key_profile(df, ["name"])
    checks_df = run_checks({"grain": unique(df, "name")})
    plans = get_physical_plan(checks_df) + "".join(write.plan for write in writes)
    assert "hashpartitioning(name" not in plans and "count(distinct" not in plans
    assert rows(profile_df, "distinct_keys") == [(2,)] and rows(
        checks_df, "status"
    ) == [("PASS",)]


def test_hash_collisions_are_not_counted_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: zeroifnull(length(column)))
    df = create_df(
        spark, "name string", [("a",), ("a",), ("b",), ("cc",), (None,), (None,)]
    )
    profile_df = profiling.key_profile(df, ["name"])
    assert rows(
        profile_df, "distinct_keys", "duplicate_key_rows", "duplicate_rows"
    ) == [(3, 1, 2)]
    checks_df = run_checks({"grain": unique(df, "name")})
    assert rows(checks_df, "expected_value", "actual_value") == [
        (Decimal(6), Decimal(4))
    ]
