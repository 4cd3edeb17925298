"""Tests that incrementally updated marts match a full rebuild."""

import re
from collections import defaultdict

import pytest

from orderscope import Marketplace
from orderscope.definitions import build_definition_sql
from orderscope.marts import MARTS
from orderscope.plans.mart_updates import propagate_updates, initialize_marts
from orderscope.plans.queries import propagate_order_changes
from orderscope.sources import upserts
from orderscope.sources.folder import read_source
from orderscope.sources.snapshots import Draft
from tests.builders import (
    customer,
    geocode,
    item,
    order,
    payment,
    product,
    review,
    seller,
    update,
)
from tests.rough_data import generate_dirty_tables
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    create_source_df,
    write_sources,
)


@pytest.fixture(scope="module")
def merged_dir(rough_dir, tmp_path_factory):
    orders = [
        row[:8]
        for row in run_sql(build_definition_sql("merge_order_updates"), rough_dir)[1]
    ]
    return write_sources(
        tmp_path_factory.mktemp("merged"), generate_dirty_tables() | {"orders": orders}
    )


def rows_by_order(mart: str, data_dir: str) -> dict[str, list[dict]]:
    # Sort by three columns to cover the category mart's composite key and pair rows reliably.
    columns, records = run_sql(
        f"FROM ({build_definition_sql(mart)}) ORDER BY 1, 2, 3", data_dir
    )
    grouped = defaultdict(list)
    for record in records:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in record
        )
        grouped[record[0]].append(dict(zip(columns, rounded)))
    return grouped


def diff_marts(before_dir: str, after_dir: str):
    for mart in MARTS:
        before, after = rows_by_order(mart, before_dir), rows_by_order(mart, after_dir)
        yield from (
            (mart, key, "inserted", None) for key in after.keys() - before.keys()
        )
        yield from (
            (mart, key, "deleted", None) for key in before.keys() - after.keys()
        )
        for key in before.keys() & after.keys():
            pairs = zip(before[key], after[key], strict=True)
            if changed_columns := {
                col for old, new in pairs for col in old if old[col] != new[col]
            }:
                yield mart, key, "updated", ",".join(sorted(changed_columns))


def assert_views_match(spark, data_dir: str) -> None:
    for mart in MARTS:
        assert_same_rows(
            spark.table(mart).collect(),
            run_sql(build_definition_sql(mart), data_dir)[1],
        )


def test_propagated_changes_match_diff_of_full_builds(
    spark, rough_dir, merged_dir, store
):
    expected = list(diff_marts(rough_dir, merged_dir))
    assert {change for _, _, change, _ in expected} == {
        "inserted",
        "deleted",
        "updated",
    }
    assert "customer_delivered_orders" in {columns for *_, columns in expected}
    for _ in range(2):
        assert_same_rows(
            rows(propagate_order_changes(spark, rough_dir, store.location)), expected
        )
    assert_views_match(spark, merged_dir)


def test_propagation_handles_out_of_order_updates_and_failed_commit(
    spark, rough_dir, merged_dir, store, monkeypatch
):
    def fail_commit(txn):
        raise OSError("power cut")

    market = Marketplace.from_folder(spark, rough_dir).sharing()
    updates = read_source(spark, rough_dir, "order_updates")
    initialize_marts(market, store)
    partial_snapshot = propagate_updates(
        updates.filter("changed_at >= '2023-12-25'"), store
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Draft, "commit", fail_commit)
        propagate_updates(updates, store)
    assert store.read().layout == partial_snapshot.layout
    final_snapshot = propagate_updates(updates, store)
    assert_views_match(spark, merged_dir)
    index_df = final_snapshot["buyer_orders"]
    assert rows(index_df) == rows(final_snapshot["dashboard_orders"], *index_df.columns)


def test_single_update_reads_only_affected_buckets_of_each_table(
    spark, store, tmp_path, monkeypatch, writes
):
    keys = list(map(str, range(120)))
    # Orders n and n + 60 share a buyer. Each order's seller and customer share a ZIP prefix.
    tables = {
        "orders": [order(key, bought=f"2023-0{1 + int(key) // 60}-05") for key in keys],
        "customers": [customer(key, str(int(key) % 60), key) for key in keys],
        "order_items": [item(key, seller_id=key) for key in keys],
        "payments": list(map(payment, keys)),
        "reviews": [review(key, 5) for key in keys],
        "sellers": [seller(key, key) for key in keys],
        "geolocation": [geocode(key, -10.0, -50.0) for key in keys],
        "products": [product("p")],
    }
    monkeypatch.setattr(upserts, "ROWS_PER_PART", 15)
    market = Marketplace.from_folder(
        spark, write_sources(tmp_path / "before", tables)
    ).sharing()
    snapshot = initialize_marts(market, store)

    writes.clear()
    canceled = order("0", status="canceled", bought="2023-01-05")
    updates = create_source_df(
        spark, "order_updates", [update(1, "2024-01-01", canceled)]
    )
    changes = propagate_updates(updates, store)["mart_changes"]
    assert rows(changes, "mart", "order_id", "change") == [
        ("dashboard_installment_orders", "0", "deleted"),
        ("dashboard_orders", "0", "updated"),
        ("dashboard_orders", "60", "updated"),
    ]
    merged = tables | {"orders": [canceled, *tables["orders"][1:]]}
    assert_views_match(spark, write_sources(tmp_path / "after", merged))

    inputs = " ".join(file for write in writes for file in write.inputs)
    scanned = {
        name: set(re.findall(rf"/{name}/[^/]+/part=[^_]+_(\d+)", inputs))
        for name in snapshot
    }
    assert "raw_" not in inputs and all(
        len(snapshot.parts(name)) >= 4 for name in snapshot
    )
    assert len(scanned.pop("dashboard_orders")) <= 2
    assert (
        scanned.pop("dashboard_payments")
        == scanned.pop("dashboard_order_categories")
        == set()
    )
    assert {name: len(buckets) for name, buckets in scanned.items()} == dict.fromkeys(
        scanned, 1
    )
