"""Test that approximate results match exact results within their stated error bounds."""

import math

import numpy as np
import pytest

from orderscope import Marketplace
from orderscope.curation.queries import zip_geometric_median
from orderscope.definitions import build_definition_sql
from orderscope.operators import geometric_median
from orderscope.reports import estimates, queries
from orderscope.sources.folder import read_raw_tables
from tests.builders import customer, order
from tests.support import collect_by_key, create_df, rows, run_sql


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_delivery_percentiles_are_within_rank_error(spark, data_dir):
    query = (
        f"SELECT customer_state, list(days) FROM ({build_definition_sql('purchases')})"
    )
    days_by_state = dict(
        run_sql(f"{query} WHERE days IS NOT NULL GROUP BY ALL", data_dir)[1]
    )
    result = collect_by_key(queries.approx_delivery_percentiles(spark, data_dir))
    assert result.keys() == days_by_state.keys()
    for state, values in days_by_state.items():
        days, n = sorted(values), len(values)
        assert result[state].orders == n
        for quantile, estimate in zip((0.5, 0.9, 0.99), result[state][2:]):
            low = math.floor((quantile - 0.001) * n)
            high = math.ceil((quantile + 0.001) * n)
            assert days[max(low - 1, 0)] <= estimate <= days[min(high, n - 1)]


def test_monthly_reach_approximates_exact_distinct_counts(spark, data_dir):
    exact_query = f"""
        WITH bought AS ({build_definition_sql("purchases")})
        SELECT
            month, count(DISTINCT order_id), count(DISTINCT customer_unique_id),
            count(DISTINCT product_id), count(DISTINCT seller_id),
            (SELECT count(DISTINCT customer_unique_id) FROM bought WHERE month <= b.month)
        FROM bought b LEFT JOIN raw_order_items USING (order_id) GROUP BY month ORDER BY month
    """
    result = rows(queries.approx_monthly_reach(spark, data_dir))
    for approx_row, exact_row in zip(
        result, run_sql(exact_query, data_dir)[1], strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)


def test_high_cardinality_reach_is_independent_of_row_order(spark, market_of):
    ids = [str(i) for i in range(30_000)]
    market = market_of(orders=map(order, ids), customers=map(customer, ids))
    shuffled = {
        name: market.tables[name].repartition(5) for name in ("orders", "customers")
    }
    reordered = Marketplace(
        spark, {**shuffled, "order_items": market.tables["order_items"]}
    )
    reach = estimates.approx_monthly_reach(market).first()
    assert reach == estimates.approx_monthly_reach(reordered).first()
    assert (
        reach.monthly_active_buyers
        == reach.buyers_to_date
        == pytest.approx(30_000, rel=0.03)
    )


def total_distance(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.abs(points - np.reshape(centers, (-1, 1))).sum(axis=1)


def grid_search_min_total_distance(points: np.ndarray) -> float:
    """Minimize total distance by iterative grid refinement, relying on its convexity."""
    axis = np.linspace(-1, 1, 15)
    grid = (axis + 1j * axis[:, None]).ravel()
    center = points.mean()
    radius = np.abs(points - points.mean()).max()
    for _ in range(45):
        candidates = center + radius * grid
        center = candidates[total_distance(points, candidates).argmin()]
        radius = radius * 0.6
    return total_distance(points, center)[0]


def assert_near_optimal(result: dict, groups: dict) -> None:
    assert result.keys() == groups.keys()
    for name, points in groups.items():
        _, point_count, x, y, distance_sum = result[name]
        assert point_count == len(points)
        assert distance_sum == pytest.approx(
            total_distance(points, x + 1j * y)[0], rel=1e-9, abs=0
        )
        assert distance_sum <= 1.0005 * grid_search_min_total_distance(points)


@pytest.mark.parametrize("shard_points", [20_000, 100])
def test_geometric_medians_are_near_optimal_for_edge_cases(
    spark, monkeypatch, shard_points
):
    monkeypatch.setattr(geometric_median, "SHARD_POINTS", shard_points)
    rng = np.random.default_rng(5)

    def generate_cluster(center: complex, size: int) -> np.ndarray:
        return center + rng.normal(0, 0.003, size) + 1j * rng.normal(0, 0.003, size)

    groups = {
        "one": np.array([0.1 + 0.7j]),
        "two": np.array([0, 3 + 4j]),
        "at_a_point": np.array([0, 1, -0.5 + 0.866j]),
        "mean_on_a_point": np.array([0j, 1, 1.1, 1.2, -3.3]),
        "line": np.arange(301) ** 2 * (1 + 1j),
        "last_digits": -23.5 + np.array([1, 2, 8, 37, 120]) * np.spacing(23.5) - 46.6j,
        "tiny": np.append(generate_cluster(0, 303), generate_cluster(5 + 5j, 200))
        * 1e-20,
        "strays": np.append(generate_cluster(-16 - 47j, 600), [50 + 70j, -40 - 100j]),
        "two_towns": np.append(generate_cluster(0, 303), generate_cluster(5 + 5j, 300)),
    }
    records = [
        (name, p.real, p.imag)
        for name, points in groups.items()
        for p in points.tolist()
    ]
    duplicate_and_null_records = [
        records[0],
        ("one", None, 1.0),
        ("nowhere", 1.0, None),
    ]
    df = create_df(
        spark, "name string, a double, b double", records + duplicate_and_null_records
    )
    assert_near_optimal(
        collect_by_key(geometric_median.geometric_medians(df, "name", "a", "b")), groups
    )


def test_zip_geometric_medians_are_near_optimal(spark, small_dir):
    groups = {}
    for prefix, lat, lng, *_ in read_raw_tables(spark, small_dir)[
        "geolocation"
    ].collect():
        if lat is not None and lng is not None:
            groups.setdefault(prefix, set()).add(complex(lat, lng))
    points = {
        prefix: np.array(list(coordinates)) for prefix, coordinates in groups.items()
    }
    assert_near_optimal(collect_by_key(zip_geometric_median(spark, small_dir)), points)
