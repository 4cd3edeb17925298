"""Test that validation checks detect synthetic faults injected into reports and marts."""

from collections import ChainMap
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc, expr

from orderscope import Marketplace, facts
from orderscope.marts import all_marts
from orderscope.operators.checks import Check, KnownIssue, count, run_checks, total
from orderscope.reports.products import top_products
from orderscope.validation.evidence import Evidence
from orderscope.validation.excerpt_checks import excerpt_checks
from orderscope.validation.known_issues import known_data_issues
from orderscope.validation.mart_checks import mart_checks
from orderscope.validation.sales_checks import seller_checks
from orderscope.validation.suites import REPORT_SUITES
from tests.builders import item, order, payment
from tests.support import rows


@pytest.fixture(scope="module")
def evidence(spark, small_dir) -> Evidence:
    return Evidence.computed_from(Marketplace.from_folder(spark, small_dir).sharing())


def get_failed_checks(checks) -> set[str]:
    return {
        row.check_name for row in run_checks(checks).filter("status = 'FAIL'").collect()
    }


def damaged(dfs, faults: dict[str, dict[str, str]]) -> ChainMap:
    corrupted_dfs = {
        name: dfs[name].withColumns(
            {column: expr(sql) for column, sql in overrides.items()}
        )
        for name, overrides in faults.items()
    }
    return ChainMap(corrupted_dfs, dfs)


def test_check_fails_when_expected_or_actual_is_null(spark):
    empty_df = spark.range(0)
    result_df = run_checks(
        {
            "counts": Check(count(empty_df), count(empty_df)),
            "gap": Check(count(spark.range(2)), count(spark.range(5)), as_gap=True),
            "sums": Check(total(empty_df, "id"), total(empty_df, "id")),
        }
    )
    assert rows(result_df) == [
        ("counts", 0, 0, 0, "PASS"),
        ("gap", 0, 3, 3, "FAIL"),
        ("sums", None, None, None, "FAIL"),
    ]


def test_any_check_can_have_a_known_issue(spark):
    off_by_two = Check(count(spark.range(1)), count(spark.range(3)))
    result_df = run_checks(
        {"a": off_by_two, "b": off_by_two}, {"a": KnownIssue(2), "b": KnownIssue(3)}
    )
    assert rows(result_df, "check_name", "status") == [
        ("a", "KNOWN_DATA_ISSUE"),
        ("b", "FAIL"),
    ]


def test_detects_incorrect_missing_and_duplicate_top_n_rows(evidence):
    faults = {
        "top_sellers": {"product_gmv": "product_gmv + 0.01"},
        "installment_usage": {"installment_orders": "installment_orders - 1"},
    }
    reports = damaged(evidence.reports, faults)
    reports["top_products"] = top_products(evidence.market, 21).filter("gmv_rank > 1")
    top_ten_df = evidence.reports["top_cities"].orderBy(desc("product_gmv")).limit(10)
    reports["top_cities"] = top_ten_df.union(top_ten_df)
    assert get_failed_checks(excerpt_checks(replace(evidence, reports=reports))) == {
        "top_sellers_gmv_differs_from_tables",
        "top_products_leaves_out_higher_gmv",
        "top_cities_names_fill_the_list",
        "installment_usage_installment_orders_match",
    }


INJECTED_FAULTS = {
    "check_sales_reports": (
        {
            "monthly_dynamics": {"product_gmv": "product_gmv + 0.01"},
            "category_performance": {"orders_with_review": "orders + 1"},
        },
        {
            "monthly_product_gmv_matches_overall",
            "category_review_coverage_exceeds_orders",
        },
    ),
    "check_customer_reports": (
        {
            "new_vs_returning": {"new_buyers": "monthly_active_buyers"},
            "customer_value": {"customers": "customers - 1"},
            "buyer_rfm": {"recency_days": "recency_days - 1"},
        },
        {
            "customer_count_matches_overall",
            "each_customer_is_new_exactly_once",
            "monthly_active_equals_new_plus_returning",
            "rfm_recency_less_than_one",
        },
    ),
    "check_geography_reports": (
        {
            "seller_states": {"items_sold": "orders"},
            "distance_summary": {"pairs_with_distance": "0"},
        },
        {"seller_state_items_match_overall", "geolocation_pairs_match_distance_pairs"},
    ),
    "check_seller_reports": (
        {"seller_concentration": {"top_10_sellers_gmv_share": "101"}},
        {
            "seller_concentration_shares_not_monotonic",
            "seller_concentration_share_above_100",
        },
    ),
    "check_payment_reports": (
        {
            "installment_distribution": {"credit_card_payment_records": "1"},
            "primary_payment_value": {"orders": "orders * 2"},
        },
        {
            "credit_card_installment_records_reconcile",
            "primary_method_orders_match_payment_orders",
        },
    ),
    "check_delivery_reports": (
        {
            "delivery_performance": {"late_orders": "0"},
            "state_freight": {"product_gmv": "0"},
        },
        {"delivery_classification_reconciles", "state_freight_gmv_matches"},
    ),
    "check_review_reports": (
        {
            "reviews_by_timeliness": {
                "delivery_group": "nullif(delivery_group, 'early')"
            },
            "satisfaction_distribution": {"reviewed_orders": "reviewed_orders + 1"},
        },
        {
            "null_delivery_review_group",
            "review_satisfaction_groups_do_not_reconcile",
            "satisfaction_group_orders_match",
        },
    ),
}


@pytest.mark.parametrize("suite", REPORT_SUITES)
def test_corrupted_report_fails_only_related_checks(evidence, suite):
    faults, expected = INJECTED_FAULTS[suite]
    failed_checks = get_failed_checks(
        REPORT_SUITES[suite](
            replace(evidence, reports=damaged(evidence.reports, faults))
        )
    )
    # Ignore rfm_null_monetary: some delivered orders in the test data have no items.
    assert failed_checks - {"rfm_null_monetary"} == expected


@pytest.mark.parametrize(
    "join, suite, check",
    [
        (
            "shipment_facts",
            "check_geography_reports",
            "geolocation_pairs_match_distance_pairs",
        ),
        ("order_facts", "check_sales_reports", "monthly_product_gmv_matches_overall"),
        ("item_facts", "check_seller_reports", "seller_items_match_overall"),
        ("buyer_facts", "check_customer_reports", "rfm_customer_count_matches"),
    ],
)
def test_lossy_join_does_not_change_expected_value(
    spark, evidence, monkeypatch, join, suite, check
):
    def run_check(suite_evidence: Evidence):
        return run_checks({check: REPORT_SUITES[suite](suite_evidence)[check]}).first()

    baseline = run_check(evidence)
    build_facts = getattr(facts, join)
    monkeypatch.setattr(
        facts, join, lambda *args: build_facts(*args).sample(0.5, seed=1)
    )
    lossy = run_check(
        Evidence.computed_from(Marketplace(spark, evidence.market.tables))
    )
    assert (baseline.status, lossy.status) == ("PASS", "FAIL")
    assert lossy.expected_value == baseline.expected_value


def test_corrupted_marts_fail_only_related_checks(evidence):
    faults = {
        "dashboard_orders": {"is_canceled": "true"},
        "dashboard_order_categories": {"product_category_name": "'same'"},
        "dashboard_order_sellers": {"distance_km": "-1"},
        "dashboard_order_geography": {"max_seller_distance_km": "double(null)"},
        "dashboard_payments": {"payment_value": "floor(payment_value)"},
        "dashboard_installment_orders": {"order_id": "'same'"},
    }
    marts = damaged(all_marts(evidence.market), faults)
    assert get_failed_checks(
        mart_checks(evidence.market.tables, marts, evidence.totals)
    ) == {
        "dashboard_orders_canceled_count_matches",
        "dashboard_categories_grain_unique",
        "seller_geo_flag_distance_consistent",
        "negative_distance",
        "dashboard_order_geography_complete_flag_consistent",
        "dashboard_payments_value_matches",
        "dashboard_installments_order_id_unique",
    }


@pytest.mark.parametrize(
    "recorded, status",
    [
        (KnownIssue(2), "KNOWN_DATA_ISSUE"),
        (KnownIssue(2, Decimal("20.00")), "KNOWN_DATA_ISSUE"),
        (KnownIssue(2, Decimal("20.01")), "FAIL"),
        (KnownIssue(1), "FAIL"),
        (KnownIssue(3), "FAIL"),
    ],
)
def test_known_issue_must_match_exactly(market_of, recorded, status):
    market = market_of(
        orders=[order("o")], payments=[payment("o", n, installments=0) for n in (1, 2)]
    )
    known_issues = {
        "credit_card_nonpositive_installments": recorded,
        "carrier_before_approval": recorded,
    }
    statuses = dict(
        rows(known_data_issues(market, known_issues), "check_name", "status")
    )
    assert statuses["credit_card_nonpositive_installments"] == status
    assert statuses["carrier_before_approval"] == "PASS"
    assert statuses["missing_approval_timestamp"] == "FAIL"


def test_sellers_with_zero_gmv_are_ranked_but_have_null_shares(market_of):
    market = market_of(orders=[order("a")], order_items=[item("a", price=0)])
    failed_df = run_checks(seller_checks(Evidence.computed_from(market))).filter(
        "status = 'FAIL'"
    )
    assert rows(failed_df, "check_name", "actual_value") == [
        ("seller_concentration_share_above_100", 1),
        ("seller_concentration_shares_not_monotonic", 1),
        ("seller_gmv_shares_sum_to_100", None),
    ]
