import math

import numpy as np
import pytest
from pyspark.sql.functions import col, make_dt_interval, when

from orderscope import Marketplace
from orderscope.definitions import build_definition_sql
from orderscope.models import queries
from orderscope.models.delivery_time import backtest
from orderscope.models.segments import rfm_segments
from orderscope.operators.logistic import fit_logistic
from tests.builders import order
from tests.support import assert_same_rows, create_df, rows, run_sql


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_review_odds_fit_has_zero_log_likelihood_gradient(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = "score <= 2, 1, deviation > 0, days, ifnull(units, 0) > 1"
    data = np.array(
        run_sql(
            f"SELECT {columns} FROM ({build_definition_sql('timed_reviews')})", data_dir
        )[1]
    )
    labels, design_matrix = data[:, 0], data[:, 1:]
    terms = queries.negative_review_odds(spark, data_dir).collect()
    probabilities = 1 / (
        1 + np.exp(-design_matrix @ [term.coefficient for term in terms])
    )
    assert design_matrix.T @ (labels - probabilities) == pytest.approx(
        np.zeros(4), abs=1e-7
    )
    for term in terms:
        assert (term.n, term.odds_ratio) == (
            len(data),
            pytest.approx(math.exp(term.coefficient)),
        )


@pytest.mark.parametrize(
    "counts, expected",
    [
        ([(0, 10, 2), (1, 10, 5)], pytest.approx([math.log(1 / 4), math.log(4)])),
        (
            [(0, 10**9, 1), (1, 2, 1)],
            pytest.approx([-math.log(1e9 - 1), math.log(1e9 - 1)]),
        ),
        (
            [(0, 10**18, 1), (1, 10**18, 10**18 - 1)],
            pytest.approx([-41.4465317, 82.8930633]),
        ),
        ([(1, 10, 2)], None),
        ([(0, 10, 0), (1, 10, 5)], None),
        ([(1, 5, 0), (2, 5, 0), (3, 5, 5)], None),
        ([(1, 5, 5), (2, 5, 5)], None),
    ],
    ids=[
        "plain",
        "rare",
        "nearly separated",
        "collinear",
        "partly separated",
        "separated",
        "sure",
    ],
)
def test_fit_logistic_returns_maximum_likelihood_estimate_or_none(
    spark, counts, expected
):
    df = create_df(spark, "x int, trials long, events long", counts).coalesce(1)
    assert fit_logistic(df, ["x"]) == expected


def test_delivery_model_beats_median_baseline_without_data_leakage(spark, sample_dir):
    market = Marketplace.from_folder(spark, sample_dir)
    outputs = backtest(market)
    predictions = outputs["predictions"].toPandas()
    train = predictions[~predictions.is_test]
    test = predictions[predictions.is_test]
    model_mae = (test.predicted_days - test.delivery_time_days).abs().mean()
    baseline_mae = (
        (train.delivery_time_days.median() - test.delivery_time_days).abs().mean()
    )
    assert model_mae < 0.9 * baseline_mae
    assert outputs["evaluation"].first()[2:] == pytest.approx((model_mae, baseline_mae))

    delivery_column = "order_delivered_customer_date"
    delay_days = when(col("order_id").isin(list(test.order_id)), 40).otherwise(0)
    delayed_date = col(delivery_column) + make_dt_interval(delay_days)
    delayed_df = market.tables["orders"].withColumn(delivery_column, delayed_date)
    rerun_df = backtest(Marketplace(spark, {**market.tables, "orders": delayed_df}))[
        "predictions"
    ]
    columns = "order_id", "is_test", "predicted_days"
    assert rows(rerun_df, *columns) == rows(outputs["predictions"], *columns)


def test_delivery_model_scores_every_order_and_breaks_split_ties_by_id(
    spark, rough_dir
):
    split_sql = f"""
        SELECT order_id, row_number() OVER bought > 4 * count(*) OVER () // 5, days
        FROM ({build_definition_sql("order_details")}) WHERE days IS NOT NULL
        WINDOW bought AS (ORDER BY order_purchase_timestamp, order_id)
    """
    predictions = queries.delivery_time_model(spark, rough_dir).collect()
    assert_same_rows([row[:3] for row in predictions], run_sql(split_sql, rough_dir)[1])
    assert all(0 <= row.predicted_days < 30 for row in predictions)


@pytest.mark.parametrize("orders, predicted", [(1, 9.5), (2, 2.0)])
def test_delivery_model_handles_minimal_training_data(market_of, orders, predicted):
    market = market_of(
        orders=[order(str(n), arrived="2023-01-12 12:00") for n in range(orders)]
    )
    last_row = rows(backtest(market)["predictions"], "is_test", "predicted_days")[-1]
    assert last_row == (True, pytest.approx(predicted))


@pytest.mark.parametrize("folder", ["sample_dir", "rough_dir"])
def test_rfm_segments_are_compact_and_deterministic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments_df = queries.rfm_segments(spark, data_dir)
    buyers = segments_df.collect()
    assert_same_rows(
        [row[:4] for row in buyers],
        run_sql(build_definition_sql("buyer_rfm"), data_dir)[1],
    )

    rfm = np.array(
        [(r, math.log(f), math.log1p(max(m or 0, 0))) for _, r, f, m, _ in buyers]
    )
    features = (rfm - rfm.mean(0)) / rfm.std(0)
    labels = np.array([row.segment for row in buyers])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == segment].mean(0) for segment in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.99
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        < 0.5 * (features**2).sum()
    )
    assert rows(rfm_segments(segments_df.drop("segment").repartition(7))) == rows(
        segments_df
    )


@pytest.mark.parametrize("spent, segment", [(-5, 0), (5, 1)])
def test_rfm_segments_with_fewer_distinct_points_than_clusters(spark, spent, segment):
    schema = "id string, recency_days int, frequency long, monetary decimal(18,2)"
    buyers = create_df(
        spark, schema, [("a", 1, 1, None), ("b", 1, 1, 0), ("c", 1, 1, spent)]
    )
    assert rows(rfm_segments(buyers), "id", "segment") == [
        ("a", 0),
        ("b", 0),
        ("c", segment),
    ]
