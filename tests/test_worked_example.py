"""Test query results against hand-calculated values for a six-order marketplace dataset.

Orders a to e are delivered and f is canceled. All locations share a longitude: seller s is at the
equator, and the customers of a, b and c are one, two and three degrees south of it. Seller t has
the same coordinates as the customer of a. Seller u and the customer of e have no coordinates, and
order d has no items.
"""

import math
from datetime import date
from decimal import Decimal

import pytest

from orderscope.catalog import get_all_queries
from orderscope.exploration.orders import gmv_outliers
from orderscope.inference.guards import SAMPLES, build_sample_validation_report
from orderscope.reports import customers, delivery, geography, products, sellers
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
from tests.support import assert_same_rows, rows, write_sources

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
KM_PER_DEGREE = 6371 * math.pi / 180
LATER_ORDER_TIMESTAMPS = {
    "bought": "2023-02-10 12:00:00",
    "promised": "2023-02-20 00:00:00",
}

TABLES = {
    # Deliveries take 2, 10, 14 and 4 days, and deviate from the estimate by -8, 0, 4 and -6 days.
    "orders": [
        order("a", arrived="2023-01-12 12:00:00"),
        order("b", arrived="2023-01-20 12:00:00"),
        order("c", arrived="2023-01-24 12:00:00"),
        order("d", arrived="2023-02-14 12:00:00", **LATER_ORDER_TIMESTAMPS),
        order("e", **LATER_ORDER_TIMESTAMPS),
        order("f", status="canceled"),
    ],
    "customers": [
        customer("a", "ann", "00001"),
        customer("b", "bo", "00002"),
        customer("c", "cy", "00003", state="QB"),
        customer("d", "ann", "00001"),
        customer("e", "eve", "99999", state="QB"),
        customer("f", "bo", "00002"),
    ],
    "sellers": [
        seller("s", "00000"),
        seller("t", "00001"),
        seller("u", "88888", state="QC"),
    ],
    "geolocation": [
        geocode("00000", 0.0, -50.0),
        geocode("00001", -1.0, -50.0),
        geocode("00001", -1.0, -50.0, city="Alfa"),
        geocode("00002", -2.0, -50.0),
        geocode("00003", -3.0, -50.0, state="QB"),
    ],
    "categories": [("livros", "books")],
    "products": [product("p", "livros"), product("q", "jogos"), ("r", *[None] * 7, 0)],
    "order_items": [
        item("a", 1, 10, 1),
        item("a", 2, 10, 1),
        item("b", 1, 30, 4, "q"),
        item("c", 1, 40, 6),
        item("c", 2, 5, 3, "q", "t"),
        item("e", 1, 5, 5, "q", "u"),
        item("f", 1, 999, 99),
    ],
    "payments": [
        payment("a", 1, installments=1, value=22),
        payment("b", 1, installments=3, value="34.01"),
        payment("c", 1, installments=3, value=20),
        payment("c", 2, "voucher", value=30),
        payment("d", 1, installments=0, value=1),
        payment("d", 2, installments=0, value=1),
    ],
    # The average review scores for orders a, b and c are 4.5, 3 and 1.
    "reviews": [
        review("a", 5, "r1", "good"),
        review("a", 4, "r2", "  "),
        review("b", 3, "r3"),
        review("c", 1, "r4", "\t"),
        review("c", 1, "r5", title="late"),
        review("f", 1, "r6", "never came"),
    ],
}

EXPECTED = {
    "top_products": [
        ("p", "books", 2, 3, 1, 60, 60, 20, 2, 100, 2.75, 1),
        ("q", "jogos", 3, 3, 3, 40, 40, 13.33, 2, 66.67, 2, 2),
    ],
    "top_cities": [
        ("QA", "alfa", 2, 3, 3, 50, 50, 16.67),
        ("QB", "alfa", 2, 2, 3, 50, 50, 25),
    ],
    "customer_value": [(4, 1, 1.5, 25, 25, 36)],
    "buyer_rfm": [
        ("ann", 1, 2, 20),
        ("bo", 32, 1, 30),
        ("cy", 32, 1, 45),
        ("eve", 1, 1, 5),
    ],
    "seller_states": [
        ("QA", 2, 3, 5, 2, 95, 95, 19, 47.5),
        ("QC", 1, 1, 1, 1, 5, 5, 5, 5),
    ],
    "seller_scorecard": [
        ("s", 3, 4, 90, 1, 10, 100 / 3, 8.5 / 3),
        ("t", 1, 1, 5, 2, 14, 100, 1),
        ("u", 1, 1, 5, 2, None, None, None),
    ],
    "geolocation_coverage": [(5, 4, 80)],
    "installment_distribution": [(1, 1, 33.33, 22, 22), (3, 2, 66.67, 54.01, 27.01)],
    "multiple_payments": [(4, 2, 50, 1, 25, 1.5, 2, 2)],
    "delivery_performance": [(5, 4, 80, 7.5, 7, 12.8, 4, 1, 25, -2.5, 4)],
    "monthly_delivery": [
        (JANUARY, 3, 8.67, 10, 13.2, 1, 33.33, -1.33),
        (FEBRUARY, 2, 4, 4, 4, 0, 0, -6),
    ],
    "state_delivery": [
        ("QA", 3, 5.33, 4, 8.8, 0, 0, -4.67),
        ("QB", 2, 14, 14, 14, 1, 100, 4),
    ],
    "state_freight": [("QA", 2, 50, 6, 3, 3, 12), ("QB", 2, 50, 14, 7, 7, 28)],
    "monthly_reviews": [
        (JANUARY, 3, 3, 100, 2.83, 33.33, 33.33),
        (FEBRUARY, 2, 0, 0, None, None, None),
    ],
    "dashboard_sql_slice": [
        (JANUARY, "QA", "books", 1, 1, 2, 20, 0, 4.5),
        (JANUARY, "QA", "jogos", 1, 1, 1, 30, 0, 3),
        (JANUARY, "QB", "books", 1, 1, 1, 40, 1, 1),
        (JANUARY, "QB", "jogos", 1, 1, 1, 5, 1, 1),
        (FEBRUARY, "QB", "jogos", 1, 1, 1, 5, 0, None),
    ],
    "comments_by_score": [(1, 2, 1, 50), (3, 1, 0, 0), (4, 1, 0, 0), (5, 1, 1, 100)],
    "geo_sample_coverage": [(5, 4, 1, 80, 4, 3, 1, 75)],
    "pairs_per_order": [(1, 2), (2, 1)],
    "lookup_gaps": [
        ("customers", "customer_zip_code_prefix", "99999", 1),
        ("products", "product_category_name", "jogos", 1),
        ("sellers", "seller_zip_code_prefix", "88888", 1),
    ],
    "column_ranges": [
        ("geolocation_lat", -3, 0, 4),
        ("geolocation_lng", -50, -50, 1),
        ("payment_installments", 0, 3, 3),
        ("product_category_name", None, None, 2),
        ("review_score", 1, 5, 4),
    ],
    "product_field_gaps": [("descriptive", 3, 1), ("physical", 3, 0)],
    "zip_dependency_violations": [
        ("geolocation_city", 4, 1),
        ("geolocation_state", 4, 0),
    ],
    "reconcile_order_payments": [
        ("a", "delivered", 20, 2, 22, 0, "matched"),
        ("b", "delivered", 30, 4, 34.01, 0.01, "overpaid"),
        ("c", "delivered", 45, 9, 50, -4, "underpaid"),
        ("d", "delivered", None, None, 2, None, "no_items"),
        ("e", "delivered", 5, 5, None, None, "no_payment"),
        ("f", "canceled", 999, 99, None, None, "no_payment"),
    ],
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    source_dir = write_sources(tmp_path_factory.mktemp("worked"), TABLES)
    return lambda name: get_all_queries()[name](spark, source_dir)


def assert_metrics_match(actual: list[tuple], expected: list[tuple]) -> None:
    def cast_to_floats(table: list[tuple]) -> list[list]:
        return [
            [float(v) if isinstance(v, Decimal | int) else v for v in row]
            for row in table
        ]

    assert_same_rows(cast_to_floats(actual), cast_to_floats(expected))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(result_of, name):
    assert_metrics_match(rows(result_of(name)), EXPECTED[name])


def test_extreme_orders_break_ties_by_id_and_skip_nulls(result_of):
    actual = rows(result_of("extreme_orders"), "feature", "position", "order_id")
    features = {feature for feature, _, _ in actual}
    assert {
        f: "".join(id_ for feature, _, id_ in actual if feature == f) for f in features
    } == {
        "items_count": "acbe",
        "product_gmv": "cbae",
        "freight_value": "ceba",
        "freight_to_gmv_ratio": "ecba",
        "delivery_time_days": "cbda",
        "delivery_deviation_days": "cbda",
    }


def test_farthest_pairs(result_of):
    actual = rows(
        result_of("farthest_pairs"), "position", "order_id", "seller_id", "distance_km"
    )
    assert [km / KM_PER_DEGREE for *_, km in actual] == pytest.approx([3, 2, 2, 1])
    assert (actual[0][:3], actual[3][:3]) == ((1, "c", "s"), (4, "a", "s"))


def test_distance_correlates_with_delivery_metrics_with_and_without_outliers(result_of):
    corr_df = result_of("correlation_sensitivity").filter(
        "relationship <> 'distance_freight'"
    )
    assert rows(corr_df) == [
        ("distance_delivery_deviation", 1, 1),
        ("distance_delivery_time", 1, 1),
    ]


def test_sample_summary(result_of):
    actual = {row[1]: row[2:] for row in rows(result_of("sample_summary"))}
    expected = {
        "delivery_deviation_days": (
            3,
            3,
            0,
            -4 / 3,
            math.sqrt(112 / 3),
            -8,
            -4,
            0,
            2,
            4,
        ),
        "pair_freight_value": (
            4,
            3,
            1,
            3.75,
            math.sqrt(8.75 / 3),
            2,
            2.75,
            3.5,
            4.5,
            6,
        ),
        "delivery_time_days": (3, 3, 0, 26 / 3, math.sqrt(112 / 3), 2, 6, 10, 12, 14),
        "installments": (2, 2, 0, 2, math.sqrt(2), 1, 1.5, 2, 2.5, 3),
    }
    assert_metrics_match(
        [actual[metric] for metric in expected], list(expected.values())
    )


def test_top_n_breaks_ties_by_name_and_computes_share_of_total_gmv(market_of):
    prices = {"z": 20, "b": 10, "B": 10, "a": 10}
    market = market_of(
        orders=map(order, prices),
        customers=(customer(key, city=key) for key in prices),
        products=map(product, prices),
        order_items=(
            item(key, price=price, product_id=key) for key, price in prices.items()
        ),
    )
    top_rows = rows(
        products.top_products(market, 3), "product_id", "gmv_share", "gmv_rank"
    )
    assert top_rows == [("B", 20, 2), ("a", 20, 2), ("z", 40, 1)]
    assert rows(geography.top_cities(market, 2), "city", "gmv_share") == [
        ("B", 20),
        ("z", 40),
    ]


@pytest.mark.parametrize(
    "low, high, median",
    [
        ("1.00", "1.01", 1.01),
        ("-1.01", "-1.00", -1.01),
        ("10000000.00", "10000000.01", 10_000_000.01),
    ],
)
def test_median_rounds_half_cent_away_from_zero(market_of, low, high, median):
    market = market_of(
        orders=map(order, "ab"),
        customers=map(customer, "ab"),
        order_items=[item("a", 1, low, low), item("b", 1, high, high, seller_id="t")],
    )
    assert customers.customer_value(market).first().median_customer_gmv == median
    assert sellers.seller_concentration(market).first().median_seller_gmv == median
    for report in (delivery.freight_metrics, delivery.state_freight):
        assert report(market).first().median_freight_value_per_order == median


def test_gmv_outliers_exclude_values_equal_to_iqr_bounds(market_of):
    # Q1 is 0.20 and Q3 is 0.40, so the 1.5 * IQR bounds are -0.10 and 0.70.
    prices = ["-0.11", "-0.10", "0.20", "0.30", "0.30", "0.30", "0.40", "0.70", "0.71"]
    market = market_of(
        orders=map(order, "abcdefghi"),
        customers=map(customer, "abcdefghi"),
        order_items=(
            item(order_id, price=price) for order_id, price in zip("abcdefghi", prices)
        ),
    )
    expected = [("a", -0.11, "low", -0.1, 0.7), ("i", 0.71, "high", -0.1, 0.7)]
    assert rows(gmv_outliers(market)) == expected


def test_sample_validation_reports_and_rejects_duplicate_keys_and_missing_values(
    market_of,
):
    market = market_of(
        orders=[order("a"), order("b"), order("b")],
        customers=map(customer, "ab"),
        payments=[payment("a")],
    )
    failed = [
        row for row in rows(build_sample_validation_report(market)) if not row[-1]
    ]
    assert failed == [("card_orders", 1, 0, 1, False), ("orders", 3, 1, 0, False)]
    for name, error in (
        ("card_orders", "Missing value: product_gmv"),
        ("orders", "Repeated key"),
    ):
        with pytest.raises(Exception, match=error):
            SAMPLES[name].checked(market).count()
