"""Tests for atomic publishing: readers see a complete snapshot even if the writer fails."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from orderscope.plans.analytics_layer import build_analytics_layer, rebuild_table
from orderscope.sources import scratch, snapshots, upserts
from orderscope.sources.folder import read_raw_tables
from orderscope.sources.snapshots import NothingPublishedError
from tests.builders import customer, order, payment
from tests.support import create_df, rows, create_source_df


def test_failed_publish_keeps_previous_snapshot(spark, store):
    with pytest.raises(NothingPublishedError):
        store.read()
    store.publish({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(2).filter(raise_error("out of order").isNull())
    with pytest.raises(Exception, match="out of order"):
        store.publish({"a": spark.range(5), "b": failing_df})
    assert {name: df.count() for name, df in store.read().items()} == {"a": 1, "b": 2}


def test_readers_have_snapshot_isolation(spark, store):
    old_snapshot = store.publish({"a": spark.range(1), "b": spark.range(1)})
    store.publish({"a": spark.range(3)})
    assert (old_snapshot["a"].count(), store.read()["a"].count()) == (1, 3)
    assert list(store.read()) == ["a"]
    superseded = [
        f"{store.location}/{old_snapshot.parts(name)['all']}" for name in "ab"
    ]
    assert store.superseded_directories() == superseded


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    slow_txn, fast_txn = store.draft(), store.draft()
    fast_txn.replace("a", spark.range(1))
    fast_txn.commit()
    with pytest.raises(FileExistsError):
        slow_txn.commit()
    assert "a" in store.read()


def test_appended_partitions_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(snapshots, "PARTS_PER_MERGE", 3)
    history = []
    for i in range(11):
        txn = store.draft()
        assert rows(txn.append("log", spark.range(i, i + 1))) == [(i,)]
        history.append(txn.commit())
    assert [len(snapshot.parts("log")) for snapshot in history] == [
        1,
        2,
        3,
        2,
        3,
        4,
        3,
        4,
        5,
        2,
        3,
    ]
    for append_count, snapshot in enumerate(history, start=1):
        assert rows(snapshot["log"]) == [(i,) for i in range(append_count)]


STOCK = upserts.KeyedTable("stock", ("id",), "counted")


def restock(store, *key_month_pairs: tuple[int, int]):
    records = [(key, date(2023, month, 9)) for key, month in key_month_pairs]
    txn = store.draft()
    rewritten = STOCK.upsert(
        txn, create_df(store.spark, "id int, counted date", records)
    )
    return rewritten, txn.commit()


def test_upsert_rewrites_only_affected_partitions(spark, store):
    january, february, march, april = (f"2023-0{month}-01_0_1" for month in range(1, 5))
    _, before = restock(store, (1, 1), (2, 2), (3, 3))
    rewritten, after = restock(store, (2, 3), (4, 4))
    assert rewritten == {february, march, april}
    assert after.parts("stock").keys() == {january, march, april}
    assert after.parts("stock")[january] == before.parts("stock")[january]
    key_month_pairs = [(key, day.month) for key, day in rows(after["stock"])]
    assert key_month_pairs == [(1, 1), (2, 3), (3, 3), (4, 4)]

    store.draft().replace("stock", spark.range(1))
    superseded = [
        f"{store.location}/{before.parts('stock')[part]}" for part in (february, march)
    ]
    assert store.superseded_directories() == superseded


def test_bucket_count_grows_with_table_size(store, monkeypatch):
    monkeypatch.setattr(upserts, "ROWS_PER_PART", 10)
    monkeypatch.setattr(upserts, "BROADCAST_KEYS", 10)
    restock(store, *((key, 1) for key in range(8)))
    _, rebucketed = restock(store, *((key, 1) for key in range(5, 35)))
    assert len(rebucketed.parts("stock")) == 4
    rewritten, final = restock(store, (3, 1))
    assert len(rewritten) == 1 and rows(final["stock"], "id") == [
        (key,) for key in range(35)
    ]


def test_rejected_build_keeps_published_layer(spark, small_dir, rough_dir, store):
    assert build_analytics_layer(read_raw_tables(spark, small_dir), store).published
    rejected = build_analytics_layer(read_raw_tables(spark, rough_dir), store)
    assert not rejected.published
    assert {"orders.foreign_key", "geolocation.not_null_geolocation_lat"}.issubset(
        rejected.broken_constraints()
    )
    assert (
        store.read()["orders"].count() == spark.table("analytics_orders").count() == 300
    )
    assert "product_name_length" in spark.table("analytics_products").columns


def test_rebuild_publishes_only_if_table_and_child_tables_are_valid(spark, store):
    def rebuild(*orders):
        return rebuild_table("orders", create_source_df(spark, "orders", orders), store)

    tables = {
        "customers": [customer("a")],
        "orders": [order("a")],
        "payments": [payment("a")],
    }
    store.publish(
        {
            name: create_source_df(spark, name, records)
            for name, records in tables.items()
        }
    )

    rejected = rebuild(
        order("a"), order("a"), order(None, "a"), order(None, "stranger", status="")
    )
    assert rows(rejected.constraint_report("orders").filter("violating_rows > 0")) == [
        ("foreign_key", 1, False, 1),
        ("not_null_order_id", 2, False, 1),
        ("primary_key", 2, False, 1),
    ]
    assert rebuild(order("b", "a")).broken_constraints() == {"payments.foreign_key": 1}

    valid_report = rebuild(order("a"), order("b", "a")).constraint_report("orders")
    assert (
        rows(valid_report, "violating_rows", "published", "visible_rows")
        == [(0, True, 2)] * 7
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(
        session.conf, "get", {scratch.CHECKPOINT_DIR_KEY: str(tmp_path)}.get
    )
    files = scratch.materialize(session.range(1)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_cluster_without_checkpoint_dir_raises():
    class FakeClusterSession:
        conf = {}
        sparkContext = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(FakeClusterSession())
