import re
from datetime import date

import pytest

from orderscope.definitions import build_definition_sql
from orderscope.plans.order_updates import (
    merge_updates,
    refresh_monthly_sales,
    initialize_orders,
)
from orderscope.sources import upserts
from orderscope.sources.folder import read_raw_tables, read_source
from orderscope.sources.snapshots import Draft, Store
from tests.builders import customer, item, order, update
from tests.support import assert_same_rows, rows, run_sql, create_source_df


def test_merge_is_idempotent_and_handles_out_of_order_batches(spark, rough_dir, store):
    raw = read_raw_tables(spark, rough_dir)
    updates = read_source(spark, rough_dir, "order_updates")
    initialize_orders(raw["orders"], store)
    for batch_filter in ("changed_at >= '2023-12-25'", "update_id < 120", "true"):
        merged = merge_updates(updates.filter(batch_filter), raw["customers"], store)
    expected = run_sql(build_definition_sql("merge_order_updates"), rough_dir)[1]
    assert_same_rows(merged["orders"].collect(), expected)

    replayed = merge_updates(updates, raw["customers"], store)
    assert replayed.parts("orders") == merged.parts("orders")
    rejected = rows(replayed["rejected_updates"], "update_id")
    assert len(rejected) == len(set(rejected)) > 0


def test_rejected_updates_are_recorded_with_reasons(spark, store):
    initialize_orders(create_source_df(spark, "orders", [order("a")]), store)
    updates = [
        update(1, "2024-01-01", order("a", status="canceled")),
        update(2, "2024-01-02", order("a", "stranger", promised=None)),
        update(3, "2024-01-03", order(None, "a")),
    ]
    customers = create_source_df(spark, "customers", [customer("a")])
    merged = merge_updates(
        create_source_df(spark, "order_updates", updates), customers, store
    )
    assert rows(merged["orders"], "order_status", "last_update_id") == [("canceled", 1)]
    assert rows(merged["rejected_updates"], "update_id", "reason") == [
        (2, "missing order_estimated_delivery_date, unknown customer"),
        (3, "missing order_id"),
    ]


def test_refreshes_only_affected_months_even_after_failed_commit(
    spark, store, tmp_path, monkeypatch
):
    sales_store = Store(spark, str(tmp_path / "summary"))
    dates = {"a": "2023-01-05", "b": "2023-02-05", "c": "2023-03-05"}
    orders = create_source_df(
        spark, "orders", [order(key, bought=day) for key, day in dates.items()]
    )
    items = create_source_df(spark, "order_items", [item(key) for key in dates])
    customers = create_source_df(spark, "customers", [customer("b")])
    update_records = [update(1, "2024-01-01", order("b", bought="2023-03-09"))]
    updates = create_source_df(spark, "order_updates", update_records)
    refresh_monthly_sales(initialize_orders(orders, store), items, sales_store)
    january_path = sales_store.read().parts("monthly_sales")["2023-01-01"]

    def fail_commit(txn, **metadata):
        raise OSError("power cut")

    def run_with_commit_failure(job) -> None:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(Draft, "commit", fail_commit)
            job()

    run_with_commit_failure(lambda: merge_updates(updates, customers, store))
    assert rows(store.read()["orders"], *orders.columns) == rows(orders)
    merged = merge_updates(updates, customers, store)
    run_with_commit_failure(lambda: refresh_monthly_sales(merged, items, sales_store))
    assert sales_store.read()["monthly_sales"].count() == 3

    for _ in range(2):
        result = refresh_monthly_sales(
            merge_updates(updates, customers, store), items, sales_store
        )
        assert rows(result, "month", "total_orders", "product_gmv", "refreshed") == [
            (date(2023, 1, 1), 1, 10, False),
            (date(2023, 3, 1), 2, 20, True),
        ]
    assert sales_store.read().parts("monthly_sales")["2023-01-01"] == january_path


def test_single_update_reads_and_rewrites_only_its_bucket(
    spark, store, tmp_path, monkeypatch, writes
):
    monkeypatch.setattr(upserts, "ROWS_PER_PART", 25)
    sales_store = Store(spark, str(tmp_path / "summary"))
    keys = list(map(str, range(210)))
    orders = (order(key, bought=f"2023-0{1 + int(key) % 3}-05") for key in keys)
    initial = initialize_orders(create_source_df(spark, "orders", orders), store)
    refresh_monthly_sales(
        initial, create_source_df(spark, "order_items", map(item, keys)), sales_store
    )
    assert len(initial.parts("orders")) == 3 * 4

    writes.clear()
    updates = [update(1, "2024-01-01", order("0", bought="2023-02-09"))]
    customers = create_source_df(spark, "customers", [customer("0")])
    merged = merge_updates(
        create_source_df(spark, "order_updates", updates), customers, store
    )
    # Pass None for the items to verify that an incremental refresh does not read them.
    result = refresh_monthly_sales(merged, None, sales_store)
    assert rows(result, "product_gmv", "refreshed") == [
        (690, True),
        (700, False),
        (710, True),
    ]

    rewritten = upserts.get_changed_parts(
        initial.parts("orders"), merged.parts("orders")
    )
    (bucket,) = {part.split("_")[1] for part in rewritten}
    inputs = " ".join(file for write in writes for file in write.inputs)
    assert sorted(map(upserts.month_of_part, rewritten)) == ["2023-01-01", "2023-02-01"]
    assert set(re.findall(r"/orders/[^/]+/part=[^_]+_(\d+)", inputs)) == {bucket}
    assert len(set(re.findall(r"/order_values/[^/]+/part=(\w+)", inputs))) == 16 / 4
