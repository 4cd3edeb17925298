"""Compare rank correlations and significance tests with single-node reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from orderscope.inference import hypotheses, queries
from orderscope.operators import correlation
from orderscope.operators.correlation import (
    clustered_spearman_test,
    spearman_matrix,
    spearman_test,
    with_holm_correction,
)
from tests.builders import customer, geocode, item, order, review, seller
from tests.support import (
    collect_by_key,
    create_df,
    rows,
    run_sql_definition,
    write_sources,
)


def two_tailed_p_value(t: float, dof: int) -> float:
    """Compute the two-tailed Student's t p-value by quadrature with a trigonometric substitution."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    width = math.pi / 2 - math.atan(abs(t) / math.sqrt(dof))
    area = weights @ np.sin(width * (nodes + 1) / 2) ** (dof - 1) * width / 2
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    return 2 * scale * area / math.sqrt(math.pi)


def reference_correlation_test(sample: pd.DataFrame) -> list:
    n = len(sample)
    rho = sample.x.rank().corr(sample.y.rank())
    return [n, rho, two_tailed_p_value(rho * math.sqrt((n - 2) / (1 - rho**2)), n - 2)]


def reference_clustered_test(sample: pd.DataFrame) -> list:
    """Fit OLS with an intercept on standardized ranks, using cluster-robust (sandwich) errors."""
    x, y = ((r - r.mean()) / r.std(ddof=0) for r in (sample.x.rank(), sample.y.rank()))
    design = np.column_stack([np.ones(len(x)), x])
    xtx_inv = np.linalg.inv(design.T @ design)
    beta = xtx_inv @ design.T @ y
    scores = design * (y - design @ beta).to_numpy()[:, None]
    score_sums = (
        pd.DataFrame(scores).groupby(sample.order_id.to_numpy()).sum().to_numpy()
    )
    n, num_clusters = len(x), len(score_sums)
    covariance = (
        xtx_inv
        @ score_sums.T
        @ score_sums
        @ xtx_inv
        * num_clusters
        / (num_clusters - 1)
        * (n - 1)
        / (n - 2)
    )
    std_error = math.sqrt(covariance[1, 1])
    return [
        n,
        num_clusters,
        beta[1],
        std_error,
        two_tailed_p_value(beta[1] / std_error, num_clusters - 1),
    ]


def approx_relative(values: list):
    return pytest.approx(values, rel=1e-7, abs=0)


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_hypothesis_report(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    samples = dict(
        list(run_sql_definition("hypothesis_samples", data_dir).groupby("name"))
    )
    n, _, rho, _, p_value = reference_clustered_test(samples["geo_pairs"])
    expected = {
        "delivery_review": reference_correlation_test(samples["delivery_review"]),
        "distance_freight": [n, rho, p_value],
        "distance_delivery": reference_correlation_test(samples["distance_delivery"]),
        "installment_gmv": reference_correlation_test(samples["installment_orders"]),
    }
    report = collect_by_key(queries.hypothesis_report(spark, data_dir))
    adjusted_p = 0.0
    for rank, (test_id, stats) in enumerate(
        sorted(expected.items(), key=lambda e: e[1][2])
    ):
        adjusted_p = max(adjusted_p, min(1.0, (4 - rank) * stats[2]))
        assert list(report[test_id][2:6]) == approx_relative([*stats, adjusted_p])
        assert report[test_id].reject_h0_holm == (adjusted_p <= 0.05)


@pytest.mark.parametrize(
    "query, name",
    [
        (queries.lateness_review_test, "delivery_review"),
        (queries.distance_delivery_test, "distance_delivery"),
        (queries.installment_gmv_test, "installment_orders"),
    ],
)
def test_hypothesis_query_matches_reference(spark, small_dir, query, name):
    samples = run_sql_definition("hypothesis_samples", small_dir)
    expected = reference_correlation_test(samples[samples.name == name])
    assert list(query(spark, small_dir).first()) == approx_relative(expected)


def test_distance_freight_matches_clustered_reference(spark, rough_dir):
    samples = run_sql_definition("hypothesis_samples", rough_dir)
    result = queries.distance_freight_test(spark, rough_dir).first()
    expected = reference_clustered_test(samples[samples.name == "geo_pairs"])
    assert result.clusters < result.n
    assert [*result[:4], result.p_value] == approx_relative(expected)
    assert result.ci_high - result.rho == pytest.approx(result.rho - result.ci_low)
    critical_value = (result.ci_high - result.rho) / result.std_error
    assert two_tailed_p_value(critical_value, result.clusters - 1) == pytest.approx(
        0.05
    )


def test_single_multi_seller_order_has_correlation_but_no_p_value(spark, tmp_path):
    ids = ["1", "2", "3"]
    tables = {
        "orders": [order("o")],
        "customers": [customer("o", zip_prefix="1")],
        "sellers": [seller(id_, id_) for id_ in ids],
        "order_items": [item("o", int(id_), freight=id_, seller_id=id_) for id_ in ids],
        "geolocation": [geocode(id_, -float(id_), -50.0) for id_ in ids],
    }
    data_dir = write_sources(tmp_path, tables)
    assert rows(queries.distance_freight_test(spark, data_dir)) == [(3, 1, *[None] * 5)]
    report = collect_by_key(queries.hypothesis_report(spark, data_dir))
    assert report["distance_freight"][2:] == (3, 1.0, None, None, None)


def test_lateness_and_reviews_by_state(spark, rough_dir):
    orders = run_sql_definition("timed_reviews", rough_dir).rename(
        columns={"deviation": "x", "score": "y"}
    )
    samples_by_state = dict(list(orders[orders.has_customer].groupby("customer_state")))
    result = collect_by_key(queries.lateness_review_test_by_state(spark, rough_dir))
    assert result.keys() == samples_by_state.keys()
    for state, sample in samples_by_state.items():
        assert list(result[state][1:]) == approx_relative(
            reference_correlation_test(sample)
        )


def test_rejects_sample_with_duplicate_orders(market_of):
    duplicate_orders = [order("o", arrived="2023-01-15")] * 2
    market = market_of(orders=duplicate_orders, reviews=[review("o", 5)])
    with pytest.raises(Exception, match="Repeated key"):
        hypotheses.HYPOTHESES["delivery_review"].test(market)


def test_spearman_matrix_ranks_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.integers(0, 9, (200, 3)).cumsum(axis=1), columns=list("abc"))
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3).assign(constant=1.0)
    records = pdf.astype(object).where(pdf.notna(), None).to_numpy().tolist()
    df = create_df(spark, "a double, b double, c double, constant double", records)
    expected = pdf.corr(method="spearman")
    matrix = spearman_matrix(df, df.columns).collect()
    assert len(matrix) == 16
    for x, y, n, rho in matrix:
        assert n == len(pdf[[x, y]].dropna())
        assert rho == (None if "constant" in (x, y) else pytest.approx(expected[x][y]))


def test_degenerate_groups(spark):
    groups = {
        "perfect": [(1, 9), (2, 5), (3, 1)],
        "unrelated": [(1, 1), (2, 5), (3, 1)],
        "constant": [(1, 5), (2, 5), (3, 5)],
        "few": [(1, 1), (2, 2), (3, None)],
    }
    df = create_df(
        spark, "g string, x int, y int", [(g, *p) for g in groups for p in groups[g]]
    )
    assert rows(spearman_test(df, "x", "y", ["g"])) == [
        ("constant", 3, None, None),
        ("few", 2, None, None),
        ("perfect", 3, -1.0, 0.0),
        ("unrelated", 3, 0.0, 1.0),
    ]
    perfect_df = df.where("g = 'perfect'")
    assert rows(clustered_spearman_test(perfect_df, "x", "y", "g")) == [
        (3, 1, -1.0, *[None] * 4)
    ]
    row_clustered_df = clustered_spearman_test(
        perfect_df.withColumn("id", col("x")), "x", "y", "id"
    )
    assert rows(row_clustered_df) == [(3, 3, -1.0, 0.0, -1.0, -1.0, 0.0)]


def test_raises_when_slope_differs_from_rho(spark, monkeypatch):
    original_centered_rank = correlation.centered_rank
    monkeypatch.setattr(
        correlation, "centered_rank", lambda ties: original_centered_rank(ties) + 1
    )
    df = create_df(
        spark, "id int, x int, y int", [(1, 1, 2), (2, 2, 1), (3, 3, 3), (4, 4, 0)]
    )
    with pytest.raises(SparkRuntimeException, match="slope differs"):
        clustered_spearman_test(df, "x", "y", "id").collect()


def test_holm_correction(spark):
    p_values = {"a": 0.0125, "b": 0.02, "c": 0.02, "d": 0.9, "e": 0.001, "f": None}
    corrected_df = with_holm_correction(
        create_df(spark, "id string, p_value double", p_values.items())
    )
    assert rows(corrected_df, "id", "p_value_holm", "reject_h0_holm") == [
        ("a", 0.05, True),
        ("b", 0.06, False),
        ("c", 0.06, False),
        ("d", 0.9, False),
        ("e", 0.005, True),
        ("f", None, None),
    ]
