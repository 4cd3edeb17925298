"""Tests for distributed percentiles and ranks against NumPy and pandas reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count, desc

from orderscope.operators import percentiles as selection
from orderscope.operators.percentiles import Percentile, median, percentiles, summarize
from orderscope.operators.ranks import (
    with_average_rank,
    with_dense_rank,
    with_row_number,
)
from tests.support import collect_by_key, create_df, rows, settings

QUANTILES = [0.0, 0.01, 0.25, 0.5, 0.9, 0.99, 1.0]


def generate_edge_case_groups() -> dict:
    rng = np.random.default_rng(1)
    return {
        "wide": rng.lognormal(0, 12, 901) * rng.choice([-1, 1], 901),
        "narrow": np.append(-16.65 + rng.normal(0, 1e-7, 1500), [52.0, -44.0]),
        "adjacent": 1 + np.arange(700) * np.finfo(float).eps,
        "on_cell_edges": 1024 + rng.integers(-3, 4, (400, 2)) @ [0.5, 2**-13],
        "tied": np.append(np.zeros(600), rng.integers(-2, 3, 300)),
        "extreme": np.array([-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1e300, 1.7e308]),
        "two": np.array([1.0, 2.0]),
        None: np.array([7.5]),
    }


@pytest.mark.parametrize("cell_rows", [100_000, 20])
def test_percentiles_are_exact_regardless_of_cell_size_limit(
    spark, monkeypatch, cell_rows
):
    monkeypatch.setattr(selection, "MAX_CELL_ROWS", cell_rows)
    groups = generate_edge_case_groups()
    records = [(name, float(x)) for name, xs in groups.items() for x in xs] + [
        ("wide", None)
    ]
    df = create_df(spark, "name string, x double", records)
    result = collect_by_key(
        percentiles(
            df, "name", **{f"q{i}": Percentile("x", q) for i, q in enumerate(QUANTILES)}
        )
    )
    assert result.keys() == groups.keys()
    for name, xs in groups.items():
        tolerance = 1e-12 if name in ("wide", "extreme") else 3e-16
        expected = pytest.approx(np.quantile(xs, QUANTILES), rel=tolerance, abs=1e-320)
        assert list(result[name][1:]) == expected


def test_percentile_at_integer_position_is_not_interpolated(spark):
    # In double precision, 0.29 * 100 is slightly less than 29.
    df = create_df(spark, "x double", [(x * 1000.1,) for x in range(101)])
    assert percentiles(df, p=Percentile("x", 0.29)).first().p == 29 * 1000.1


def test_summarize_handles_all_null_groups_and_empty_input(spark):
    records = [("a", 1, None), ("a", 4, None), ("b", None, 2)]
    df = create_df(spark, "g string, x int, y int", records)
    result = summarize(df, "g", x=median("x"), n=count("*"), y=median("y"))
    assert rows(result) == [("a", 2.5, 2, None), ("b", None, 1, 2.0)]
    assert rows(summarize(df.limit(0), n=count("*"), x=median("x"))) == [(0, None)]


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small test tables keep multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    values = np.where(rng.random(900) < 1 / 3, 50, rng.integers(0, 300, 900))
    groups = rng.choice(["hot", "hot", "hot", "cold"], 900)
    return pd.DataFrame({"id": range(900), "g": groups, "x": values})


def test_grouped_average_ranks_are_correct_across_partitions(
    spark, many_slices, scores
):
    edge_cases = [(900, "constant", 1), (901, "constant", 1), (902, "hot", None)]
    df = create_df(
        spark, "id long, g string, x long", [*scores.to_numpy().tolist(), *edge_cases]
    )
    ranked = with_average_rank(df, "x", by=["g"]).orderBy("id").collect()
    expected = scores.groupby("g").x.rank()
    standardized = expected.groupby(scores.g).transform(
        lambda r: (r - r.mean()) / r.std(ddof=0)
    )
    assert [row.average_rank for row in ranked] == [*expected, 1.5, 1.5, None]
    assert [row.standardized_rank for row in ranked[:900]] == pytest.approx(
        list(standardized)
    )
    assert [row.standardized_rank for row in ranked[900:]] == [None] * 3


def test_dense_ranks_and_row_numbers_are_correct_across_partitions(
    spark, many_slices, scores
):
    df = create_df(spark, "id long, g string, x long", scores.to_numpy().tolist())
    ranked = with_row_number(
        with_dense_rank(df, "x", "rank"), [desc("x"), "id"], "at", "of"
    )
    dense, ordinal = (
        scores.x.rank(method=method, ascending=False) for method in ("dense", "first")
    )
    assert rows(ranked, "id", "rank", "at", "of") == list(
        zip(scores.id, dense, ordinal, [900] * 900)
    )
