"""Tests for SCD Type 2 order history: late updates, point-in-time queries, reruns and skew."""

from datetime import datetime, timedelta

import pytest

from orderscope.definitions import build_definition_sql
from orderscope.plans.order_history import (
    orders_as_of,
    merge_history_updates,
    initialize_history,
)
from orderscope.plans.queries import order_history
from orderscope.sources.folder import read_raw_tables, read_source
from orderscope.sources.snapshots import Draft
from tests.builders import customer, order, update
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    settings,
    create_source_df,
    write_sources,
)


def test_late_update_inserts_version_and_turns_noop_update_into_change(spark, store):
    def merge(*updates):
        customers = create_source_df(spark, "customers", [customer("a")])
        return merge_history_updates(
            create_source_df(spark, "order_updates", updates), customers, store
        )

    canceled_at = datetime(2024, 3, 10, 2, 30)
    shipped_at = datetime(2024, 3, 20)
    columns = ("version_number", "order_status", "valid_from", "valid_to", "is_current")
    initialize_history(
        create_source_df(spark, "orders", [order("a", status="shipped")]), store
    )
    unchanged = merge(
        update(1, shipped_at, order("a", status="shipped")),
        update(2, shipped_at, order("x")),
    )
    assert rows(unchanged["order_history"], *columns) == [
        (1, "shipped", None, None, True)
    ]
    assert rows(unchanged["rejected_updates"], "update_id", "reason") == [
        (2, "unknown customer")
    ]

    history = merge(update(3, canceled_at, order("a", status="canceled")))[
        "order_history"
    ]
    assert rows(history, *columns) == [
        (1, "shipped", None, canceled_at, False),
        (2, "canceled", canceled_at, shipped_at, False),
        (3, "shipped", shipped_at, None, True),
    ]
    for as_of, status in [
        ("2000-01-01", "shipped"),
        (canceled_at, "canceled"),
        (shipped_at, "shipped"),
    ]:
        assert rows(orders_as_of(history, as_of), "order_status") == [(status,)]


def test_merge_handles_out_of_order_batches_replays_and_failed_commit(
    spark, rough_dir, store, monkeypatch
):
    def fail_commit(txn):
        raise OSError("power cut")

    raw = read_raw_tables(spark, rough_dir)
    updates = read_source(spark, rough_dir, "order_updates")
    initialize_history(raw["orders"], store)
    partial_snapshot = merge_history_updates(
        updates.filter("update_id % 2 = 0"), raw["customers"], store
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Draft, "commit", fail_commit)
        merge_history_updates(updates, raw["customers"], store)
    assert store.read().layout == partial_snapshot.layout

    history = merge_history_updates(updates, raw["customers"], store)["order_history"]
    assert_same_rows(
        history.collect(), run_sql(build_definition_sql("order_history"), rough_dir)[1]
    )
    merged = run_sql(build_definition_sql("merge_order_updates"), rough_dir)[1]
    assert_same_rows(
        orders_as_of(history, "2100-01-01").collect(), (row[:8] for row in merged)
    )


def test_hot_key_updates_are_distributed_across_tasks(spark, tmp_path, writes):
    def make_update(i: int):
        # Generate runs of identical statuses, one of them longer than two range partitions.
        status = "stuck" if 500 < i < 2000 else f"step {i // 3 % 2}"
        changed_at = datetime(2024, 1, 1) + timedelta(microseconds=i)
        return update(i, changed_at, order("hot" if i % 10 else str(i), "c", status))

    tables = {"orders": [order("hot", "c")], "customers": [customer("c")]}
    data_dir = write_sources(
        tmp_path, tables | {"order_updates": map(make_update, range(4000))}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        history = order_history(spark, data_dir).collect()
    assert_same_rows(
        history, run_sql(build_definition_sql("order_history"), data_dir)[1]
    )
    row_number_write = next(write for write in writes if "row_number()" in write.plan)
    hot_key_df = spark.read.parquet(row_number_write.path).filter("order_id = 'hot'")
    assert hot_key_df.select("_metadata.file_name").distinct().count() > 2
