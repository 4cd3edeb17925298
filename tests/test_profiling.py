"""Tests for profiling and constraint checks on tables that violate raw-layer constraints."""

from orderscope.curation.tables import curate
from orderscope.operators import profiling
from orderscope.operators.constraints import count_violations
from orderscope.quality.audit import audit
from orderscope.sources.folder import read_raw_tables
from orderscope.sources.schemas import TABLES
from tests.builders import geocode, item, order, product, seller
from tests.support import create_df, rows, create_source_df


def test_key_profile_distinguishes_duplicate_keys_from_duplicate_rows(spark):
    records = [
        (1, 1, None),
        (1, 1, None),
        (1, 1, "x"),
        (1, 2, "x"),
        *[(None, 1, "x")] * 2,
    ]
    profile = profiling.key_profile(
        create_df(spark, "a int, b int, c string", records), ["a", "b"]
    )
    assert profile.first().asDict() == {
        "total_rows": 6,
        "null_key_rows": 2,
        "distinct_keys": 2,
        "duplicate_key_rows": 2,
        "duplicate_rows": 2,
    }


def test_counting_null_as_foreign_key_is_opt_in(spark):
    child = create_df(spark, "id int", [(1,), (2,), (2,), (None,), (None,)])
    parent = create_df(spark, "id int", [(1,), (3,), (3,)])
    assert rows(profiling.relationship_profile(child, parent, "id")) == [
        (5, 2, 1, 1, 4)
    ]
    profile_with_null = profiling.relationship_profile(
        child, parent, "id", null_is_a_key=True
    )
    assert rows(profile_with_null) == [(5, 3, 2, 1, 4)]
    assert rows(profiling.orphan_keys(child, parent, "id")) == [(2,)]


def test_row_with_multiple_violations_is_counted_once(spark):
    parents = {
        "orders": create_source_df(spark, "orders", [order("o"), order("o")]),
        "products": create_source_df(spark, "products", [product("p")]),
        "sellers": create_source_df(spark, "sellers", [seller("s")]),
    }
    items = [
        item("o", 1),
        item("o", 2),
        item("o", 2, product_id="gone", seller_id="gone"),
        item(None, 3, price=None),
        item(None, 3),
    ]
    items_df = create_source_df(spark, "order_items", items)
    violations = count_violations(items_df, TABLES["order_items"], parents)
    assert (violations.rows, violations.violating_rows) == (5, 4)
    assert {
        name: count for name, count in violations.by_constraint.items() if count
    } == {
        "primary_key": 2,
        "foreign_key_product_id": 1,
        "foreign_key_seller_id": 1,
        "not_null_order_id": 2,
        "not_null_price": 1,
    }


def test_audit_computes_metrics_from_curated_tables(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    invalid_tables = {
        **curate({**raw, "products": raw["products"].limit(0)}),
        "products": create_source_df(
            spark, "products", [product("p", "unlisted"), product("q")]
        ),
        "orders": create_source_df(spark, "orders", [order("o", status=None)]),
        "geolocation": create_source_df(
            spark, "geolocation", [geocode("00100", 0.0, 0.0)] * 3
        ),
    }
    metrics = dict(audit(raw, invalid_tables).collect())
    assert (metrics["orders_raw_rows"], metrics["orders_analytics_rows"]) == (300, 1)
    assert metrics["unmatched_order_items"] == metrics["order_items_raw_rows"]
    for name in (
        "orders_invalid",
        "products_with_missing_category",
        "duplicated_zip_prefixes",
    ):
        assert metrics[name] == 1
