"""Test the business rules behind reports and marts using small, hand-calculated cases."""

from datetime import date, datetime, timedelta

import pytest

from orderscope import Marketplace
from orderscope.functions.geo import BoundingBox
from orderscope.marts import dashboard
from orderscope.reports import (
    customers,
    delivery,
    geography,
    payments,
    products,
    reviews,
    sales,
)
from orderscope.reports.sellers import seller_concentration, top_sellers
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
from tests.support import collect_by_key, rows


def test_item_payment_and_review_joins_do_not_fan_out(market_of):
    market = market_of(
        orders=[order("full"), order("bare")],
        customers=[customer("full", "buyer"), customer("bare", "buyer")],
        order_items=[item("full", 1, 10), item("full", 2, 20)],
        payments=[payment("full", 1, value=5), payment("full", 2, value=27)],
        reviews=[review("full", 2, "r1"), review("full", 3, "r2")],
    )
    columns = (
        "order_id",
        "items_count",
        "product_value",
        "total_payment_value",
        "avg_review_score",
    )
    assert rows(dashboard.dashboard_orders(market), *columns, "is_repeat_customer") == [
        ("bare", 0, None, None, None, True),
        ("full", 2, 30, 32, 2.5, True),
    ]
    assert rows(sales.business_kpis(market), "aov", "repeat_customers") == [(15.0, 1)]
    assert rows(delivery.freight_metrics(market), "orders_with_items") == [(1,)]
    assert rows(
        customers.new_vs_returning(market), "new_buyers", "returning_buyers"
    ) == [(1, 0)]
    assert reviews.satisfaction_distribution(market).first()[:2] == ("neutral/mixed", 1)


def test_monthly_reports_include_months_without_orders(market_of):
    purchase_times = {"a": "2023-01-31 23:59:59", "b": "2023-03-01", "c": "2023-04-15"}
    market = market_of(
        orders=[order(order_id, bought=ts) for order_id, ts in purchase_times.items()],
        customers=[customer("a", "loyal"), customer("b", "loyal"), customer("c")],
    )
    monthly_rows = sales.monthly_dynamics(market).collect()
    assert [row.delivered_rate for row in monthly_rows] == [100.0, None, 100.0, 100.0]
    assert [row.delivered_orders_mom_growth for row in monthly_rows] == [
        None,
        -100.0,
        None,
        0.0,
    ]
    january = date(2023, 1, 1)
    april = date(2023, 4, 1)
    retention_df = customers.cohort_retention(market)
    assert rows(retention_df, "cohort_month", "month_number", "retention_rate") == [
        *(
            (january, offset, rate)
            for offset, rate in enumerate([100.0, 0.0, 100.0, 0.0])
        ),
        (april, 0, 100.0),
    ]


def test_customer_is_counted_in_each_delivery_state(market_of):
    market = market_of(
        orders=[order("a"), order("b")],
        customers=[
            customer("a", "buyer", state="QA"),
            customer("b", "buyer", state="QB"),
        ],
    )
    assert rows(geography.customer_states(market), "state", "customers") == [
        ("QA", 1),
        ("QB", 1),
    ]
    assert rows(customers.purchase_frequency(market)) == [("2 orders", 1, 100.0)]


def test_delivery_delay_uses_calendar_days(market_of):
    estimated_day_end = datetime(2023, 1, 20, 23, 59)
    delays = [-1, 0, 1, 3, 4, 7, 8]
    market = market_of(
        orders=[
            order(str(days), arrived=estimated_day_end + timedelta(days))
            for days in delays
        ],
        reviews=[review(str(days), 5) for days in delays],
    )
    assert [row[:3] for row in reviews.reviews_by_timeliness(market).collect()] == [
        ("early", 1, -1.0),
        ("on estimated date", 1, 0.0),
        ("1-3 days late", 2, 2.0),
        ("4-7 days late", 2, 5.5),
        ("8+ days late", 1, 8.0),
    ]


def test_negative_duration_is_excluded_only_from_affected_stage(market_of):
    timestamps = {
        "bought": "2023-01-01",
        "approved": "2023-01-03",
        "arrived": "2023-01-02",
    }
    market = market_of(orders=[order("o", shipped="2023-01-02", **timestamps)])
    assert rows(delivery.fulfillment_stages(market)) == [
        (48.0, 48.0, None, None, 0.0, 0.0)
    ]


def test_comment_count_excludes_null_empty_and_space_only_messages(market_of):
    messages = {"null": None, "empty": "", "spaces": "  ", "newline": "\n"}
    market = market_of(
        orders=[order(name) for name in messages],
        reviews=[
            review(name, 5, message=text, title="title")
            for name, text in messages.items()
        ],
    )
    metrics_df = reviews.review_metrics(market)
    assert rows(metrics_df, "orders_with_comment", "review_comment_rate") == [(1, 25.0)]


def test_categories_use_fallback_labels_and_one_score_per_order(market_of):
    market = market_of(
        orders=[order("big"), order("small")],
        categories=[("livros", "books")],
        products=[product("book", "livros"), product("odd", "avulso"), product("bare")],
        order_items=[
            *(
                item("big", n, product_id=p)
                for n, p in enumerate(["book", "book", "odd", "bare"])
            ),
            item("small", product_id="book"),
        ],
        reviews=[review("big", 1), review("small", 5)],
    )
    report_df = products.category_performance(market)
    assert rows(report_df, "category", "gmv_rank", "avg_order_review_score") == [
        ("avulso", 2, 1.0),
        ("books", 1, 3.0),
        ("unknown", 2, 1.0),
    ]
    mart_df = dashboard.dashboard_order_categories(market)
    assert ("unknown", "Unknown") in rows(
        mart_df, "product_category_name", "category_name"
    )


def test_top_sellers_compute_shares_before_limit_and_break_ties(market_of):
    prices = {"a": "10.01", "c": 40, "b": 40, "d": "9.99"}
    market = market_of(
        orders=[order("o")],
        order_items=[
            item("o", n, prices[s], seller_id=s) for n, s in enumerate(prices)
        ],
    )
    assert rows(top_sellers(market, count=1), "seller_id", "gmv_share") == [("b", 40.0)]
    assert rows(seller_concentration(market, sizes=(1, 9))) == [
        (4, 100, 25.01, 25.0, 40.0, 100.0)
    ]


def test_payment_methods_and_installments(market_of):
    order_ids = ["mixed", "tied", "single", "zero"]
    market = market_of(
        orders=[order(order_id) for order_id in [*order_ids, "unpaid"]],
        customers=[customer(order_id) for order_id in order_ids],
        order_items=[item(order_id) for order_id in order_ids],
        payments=[
            payment("mixed", 1, "voucher", value=30),
            payment("mixed", 2, "voucher", value=30),
            payment("mixed", 3, installments=4, value=50),
            payment("tied", 1, "voucher"),
            payment("tied", 2, "boleto"),
            payment("single", 2),
            payment("zero", installments=0),
        ],
    )
    primary_counts = rows(
        payments.primary_payment_value(market), "primary_payment_type", "orders"
    )
    assert primary_counts == [("boleto", 1), ("credit_card", 2), ("voucher", 1)]
    assert (
        collect_by_key(payments.payment_methods(market))[
            "credit_card"
        ].order_usage_share
        == 75.0
    )
    assert payments.installment_usage(market).first()[:3] == (2, 1, 50.0)
    assert rows(dashboard.dashboard_installment_orders(market), "order_id") == [
        ("single",)
    ]
    invalid_df = dashboard.dashboard_payments(market).filter("has_invalid_installments")
    assert rows(invalid_df, "order_id") == [("zero",)]


def test_geocodes_are_deduplicated_before_aggregation(market_of):
    market = market_of(
        geolocation=[
            *[geocode("00100", -10.0, -40.0, "beta")] * 5,
            geocode("00100", -12.0, None, "alfa"),
            geocode("00100", None, -44.0, None),
        ]
    )
    assert rows(market.tables["geolocation"]) == [("00100", -11.0, -42.0, "alfa", "QA")]


def test_marts_compute_distance_only_for_valid_locations(spark, market_of):
    zip_prefixes = ["01000", "missing", "other_state", "abroad"]
    market = market_of(
        orders=[order("o")],
        customers=[customer("o")],
        sellers=[seller(prefix, prefix) for prefix in zip_prefixes],
        order_items=[
            item("o", n, seller_id=prefix) for n, prefix in enumerate(zip_prefixes)
        ],
        geolocation=[
            geocode("01000", -34.0, -28.0),
            geocode("other_state", -10.0, -50.0, state="QB"),
            geocode("abroad", 6.01, -50.0),
        ],
    )
    distances = dict(
        rows(dashboard.dashboard_order_sellers(market), "seller_id", "distance_km")
    )
    assert distances == {
        "01000": 0.0,
        "missing": None,
        "other_state": None,
        "abroad": None,
    }
    assert rows(dashboard.dashboard_order_geography(market)) == [
        ("o", 4, 1, False, None, None)
    ]
    assert geography.distance_summary(market).first().pairs_with_distance == 3

    global_market = Marketplace(spark, market.tables, BoundingBox(-90, 90, -180, 180))
    assert (
        dashboard.dashboard_order_geography(global_market).first().valid_geo_pairs_count
        == 2
    )


def test_unknown_order_detail_raises(market_of):
    with pytest.raises(ValueError, match="Unknown details of orders"):
        market_of().orders("customers")
