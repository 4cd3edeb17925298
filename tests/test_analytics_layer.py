"""Tests that the published analytics layer avoids order_id shuffles, hot key sampling and extra scans."""

import re
from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from orderscope import Marketplace
from orderscope.definitions import build_definition_sql
from orderscope.frames import run_concurrently
from orderscope.marts import MARTS
from orderscope.operators import constraints, joins
from orderscope.operators.constraints import (
    Violations,
    count_violations,
    find_violating_keys,
)
from orderscope.operators.heavy_hitters import common_values
from orderscope.operators.traits import get_table_metadata
from orderscope.plans.analytics_layer import (
    ORDER_TABLES,
    build_analytics_layer,
    rebuild_table,
)
from orderscope.reports import REPORTS
from orderscope.sources import bucketing
from orderscope.sources.folder import read_raw_tables
from orderscope.sources.schemas import TABLES
from orderscope.sources.snapshots import Store
from orderscope.validation.control_totals import materialize_control_totals
from tests.builders import customer, order, payment
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows,
    run_sql,
    settings,
    create_source_df,
)

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def location(spark, small_dir, tmp_path_factory) -> str:
    layer_dir = str(tmp_path_factory.mktemp("layer") / "the team's tables")
    assert build_analytics_layer(
        read_raw_tables(spark, small_dir), Store(spark, layer_dir)
    ).published
    return layer_dir


@pytest.fixture
def market(spark, location) -> Marketplace:
    return Marketplace(spark, Store(spark, location).read())


def test_order_aggregations_and_joins_avoid_shuffle(spark, market, small_dir):
    def build_fact_dfs(marketplace: Marketplace):
        yield marketplace.orders("items", "payments", "reviews", "variety")
        yield marketplace.sold_items("reviews")
        yield marketplace.delivered_payments()
        yield MARTS["dashboard_payments"](marketplace)

    with settings(spark, NO_BROADCAST_CONFIG):
        for bucketed_df, unbucketed_df in zip(
            build_fact_dfs(market),
            build_fact_dfs(Marketplace.from_folder(spark, small_dir)),
        ):
            assert_same_rows(bucketed_df.collect(), unbucketed_df.collect())
            assert "Exchange" in get_physical_plan(
                unbucketed_df
            ) and "Exchange" not in get_physical_plan(bucketed_df)


def test_key_checks_and_sql_joins_use_bucketing(spark, market):
    with settings(spark, NO_BROADCAST_CONFIG):
        key_checks = find_violating_keys(
            market.tables["reviews"], TABLES["reviews"], market.tables
        )
        joined_df = spark.sql(
            "FROM {orders} JOIN {payments} USING (order_id)", **market.tables
        )
        assert not any(
            "Exchange" in get_physical_plan(df)
            for df in (*key_checks.values(), joined_df)
        )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_each_bucket_is_one_sorted_file(market):
    for table in ORDER_TABLES:
        files = [
            unquote(urlparse(file).path) for file in market.tables[table].inputFiles()
        ]
        assert (
            len(files) == len({re.search(r"_(\d+)\.c", file)[1] for file in files}) > 1
        )
        for ids in (pq.read_table(file)["order_id"].to_pylist() for file in files):
            assert ids == sorted(ids)


def test_bucket_count_scales_with_largest_table(spark, market, monkeypatch):
    monkeypatch.setattr(bucketing, "BUCKET_BYTES", 100)
    tables = [market.tables[name] for name in ORDER_TABLES]
    bucket_spec = bucketing.Bucketing.fitting(spark, "order_id", tables)
    assert bucket_spec.buckets == pytest.approx(
        max(map(joins.estimated_bytes, tables)) / 100, abs=1
    )


def test_reports_marts_and_control_totals_skip_hot_key_sampling(
    spark, market, small_dir, monkeypatch
):
    def fail_on_sampling(df, key):
        raise AssertionError(f"{key} was searched")

    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 25)
    monkeypatch.setattr(joins, "_sample_hot_keys", fail_on_sampling)
    assert joins.find_hot_keys(market.tables["order_items"], "seller_id")
    builders = REPORTS | MARTS
    control_totals = materialize_control_totals(market.tables)
    with settings(spark, NO_BROADCAST_CONFIG):
        output_dfs = run_concurrently(
            spark, builders, lambda name: builders[name](market)
        )
        run_concurrently(spark, control_totals, control_totals.get)
    assert "_salt#" in get_physical_plan(output_dfs["seller_states"])
    expected = run_sql(build_definition_sql("seller_states"), small_dir)[1]
    assert_same_rows(output_dfs["seller_states"].collect(), expected)


def test_sketches_find_all_heavy_hitters_without_overcounting(spark):
    id_col = col("id")
    key_col = (
        when(id_col % 3 == 0, -1)
        .when(id_col % 100 == 1, -2)
        .otherwise(id_col)
        .cast("string")
    )
    df = spark.range(120_000, numPartitions=5).select(
        key_col.alias("key"), id_col.cast("string")
    )
    heavy_hitters = common_values(df, ["key", "id"])
    exact_counts = Counter(row.key for row in df.collect())
    assert [value for value, _ in heavy_hitters["key"]] == [
        "-1",
        "-2",
    ] and heavy_hitters["id"] == []
    assert all(
        exact_counts[value] - 140 <= lower_bound <= exact_counts[value]
        for value, lower_bound in heavy_hitters["key"]
    )
    assert common_values(df.limit(0), ["key"]) == {"key": []}


@pytest.fixture
def offer(spark, store):
    """Seed the layer with one customer and return a function that rebuilds a table from rows."""
    store.publish({"customers": create_source_df(spark, "customers", [customer("c")])})
    return lambda table, records: rebuild_table(
        table, create_source_df(spark, table, records), store
    )


def test_table_with_skewed_order_id_skips_bucketed_read(
    spark, store, offer, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)
    offer("orders", [order(str(i), "c") for i in range(3000)])
    offer("payments", [payment(str(i if i % 3 else 0), i) for i in range(3000)])
    layer = store.read()
    assert (
        get_table_metadata(layer["orders"]).bucketed_by
        and not get_table_metadata(layer["payments"]).bucketed_by
    )
    payments_df = Marketplace(spark, layer).delivered_payments()
    assert "_salt#" in get_physical_plan(payments_df) and payments_df.count() == 3000


def test_append_invalidates_bucketing_and_sketch_metadata(spark, store, offer):
    offer("orders", [order("a", "c")])
    draft = store.draft()
    assert (
        get_table_metadata(draft["orders"]).bucketed_by
        and get_table_metadata(draft["orders"]).common_values
    )
    draft.append("orders", create_source_df(spark, "orders", [order("b", "c")]))
    assert get_table_metadata(draft["orders"]) == get_table_metadata(spark.range(1))
    assert rows(draft.commit()["orders"], "order_id") == [("a",), ("b",)]


def test_null_violations_are_counted_during_write_and_block_publishing(
    spark, store, offer, monkeypatch
):
    dirty_rows = [
        order("a", "c"),
        order("b", "c", status=None, promised=None),
        order(None, "c"),
    ]
    orders_df = create_source_df(spark, "orders", dirty_rows)
    scanned_violations = count_violations(orders_df, TABLES["orders"], store.read())
    # Remove violation_flags so the violations cannot be counted by a separate scan.
    monkeypatch.delattr(constraints, "violation_flags")
    build = offer("orders", dirty_rows)
    assert (
        build.violations["orders"]
        == scanned_violations
        == Violations(3, 2, scanned_violations.by_constraint)
    )
    assert len(build.broken_constraints()) == 3 and list(store.read()) == ["customers"]
    assert offer("orders", dirty_rows[:1]).published and offer("orders", []).published
