"""Tests for record-level validation and quarantine. Many synthetic records are invalid by design."""

import pytest

from orderscope.plans.quarantine import ingest_records, record_outcomes
from orderscope.sources.schemas import TABLES
from orderscope.sources.snapshots import Draft
from tests.builders import DEFAULT_TIMESTAMP, customer, order, payment, product, seller
from tests.support import rows, create_source_df

EXISTING_TABLES = {
    "customers": [customer("old")],
    "orders": [order("old"), order("orphan", "nobody")],
    "payments": [payment("old", 1)],
    "products": [product("p")],
    "sellers": [seller("s")],
}


def order_csv_record(order_id: str, customer_id: str) -> str:
    return (
        f"{order_id},{customer_id},delivered,{DEFAULT_TIMESTAMP},,,,{DEFAULT_TIMESTAMP}"
    )


CASES = [
    ("order_items", f"new,1,p,s,{DEFAULT_TIMESTAMP},1,1", "admitted"),
    ("orders", order_csv_record("new", "later"), "admitted"),
    ("customers", "later,u,01000,,QA", "null_required"),
    ("customers", 'later,u,01000,"",QA', "admitted"),
    ("customers", '"later",u,01000,alfa,QA', "repeated_key"),
    ("customers", "Later,u,01000,alfa,QA", "admitted"),
    ("customers", "broken,u,01000", "malformed"),
    ("orders", order_csv_record("lost", "broken"), "missing_parent"),
    ("orders", order_csv_record("lost", "old"), "repeated_key"),
    (
        "reviews",
        f"r,lost,5,,,{DEFAULT_TIMESTAMP},{DEFAULT_TIMESTAMP}",
        "missing_parent",
    ),
    ("order_items", f"new,2,p,nobody,{DEFAULT_TIMESTAMP},1,1", "missing_parent"),
    ("payments", "old,01,voucher,1,1", "repeated_key"),
    ("payments", "old,,voucher,1,1", "null_required"),
    ("payments", "old,2,voucher,1,1", "admitted"),
    ("payments", "orphan,1,voucher,1,1", "admitted"),
    ("products", "q,unlisted,,,,,,,", "admitted"),
    ("geolocation", "01000,,,,", "admitted"),
    ("geolocation", "01000,,,,", "admitted"),
    ("geolocation", ",1,1,alfa,QA", "null_required"),
    ("unknown", "a", "malformed"),
]


def test_ingest_handles_cascading_rejections_failed_commit_and_late_parent(
    spark, store, monkeypatch
):
    def ingest(*indexed_cases):
        records = [
            (record_id, 1, table, text) for record_id, (table, text, _) in indexed_cases
        ]
        return ingest_records(create_source_df(spark, "csv_records", records), store)

    def fail_commit(txn):
        raise OSError("power cut")

    tables = {
        name: create_source_df(spark, name, EXISTING_TABLES.get(name, []))
        for name in TABLES
    }
    initial_snapshot = store.publish(tables)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Draft, "commit", fail_commit)
        ingest(*enumerate(CASES))
    assert store.read().layout == initial_snapshot.layout

    for _ in range(2):
        snapshot = ingest(*enumerate(CASES))
        assert rows(record_outcomes(snapshot)) == [
            (n, c[0], c[2]) for n, c in enumerate(CASES)
        ]
    rejected = [(n, *case) for n, case in enumerate(CASES) if case[2] != "admitted"]
    assert rows(snapshot["quarantine"]) == rejected
    for name in TABLES:
        accepted_count = sum(
            (table, outcome) == (name, "admitted") for table, _, outcome in CASES
        )
        before = rows(initial_snapshot[name])
        after = rows(snapshot[name])
        assert len(after) == len(before) + accepted_count and set(before) <= set(after)

    corrected_snapshot = ingest((6, ("customers", "broken,u,01000,alfa,QA", None)))
    outcomes = dict(rows(record_outcomes(corrected_snapshot), "record_id", "outcome"))
    assert [outcomes[n] for n in range(6, 10)] == ["admitted"] * 2 + [
        "repeated_key",
        "admitted",
    ]
