"""Test that report validation buckets rows by order once and reuses the buckets for all checks."""

import re

from orderscope.plans.analytics_layer import ORDER_TABLES
from orderscope.plans.queries import validate_business_reports
from tests.builders import (
    customer,
    geocode,
    item,
    order,
    payment,
    product,
    review,
    seller,
)
from tests.support import rows, settings, write_sources


def test_facts_and_control_totals_reuse_order_buckets(spark, store, tmp_path, writes):
    tables = {
        "orders": map(order, "ab"),
        "customers": map(customer, "ab"),
        "order_items": map(item, "ab"),
        "payments": map(payment, "ab"),
        "reviews": [review("a", 5)],
        "products": [product("p")],
        "sellers": [seller("s")],
        "geolocation": [geocode("01000", -10.0, -50.0)],
    }
    data_dir = write_sources(tmp_path / "sources", tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        suites_df = validate_business_reports(spark, data_dir, store.location)
    assert sum(num_checks for (num_checks,) in rows(suites_df, "checks")) == 109
    assert rows(store.read()["control_totals"]) == [(2, 2, 0, 2, 20, 20)]

    input_paths = " ".join(file for write in writes for file in write.inputs)
    assert not any(f"raw_{table}." in input_paths for table in ORDER_TABLES)
    semi_join_plans = [
        write.plan
        for write in writes
        if re.search(r"Join \[order_id.*LeftSemi", write.plan)
    ]
    child_table_plans = [plan for plan in semi_join_plans if "customer_id" not in plan]
    assert child_table_plans and not any(
        "hashpartitioning(order_id" in plan for plan in child_table_plans
    )
