"""Test distribution summaries against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from orderscope.exploration import queries
from orderscope.operators import distributions
from tests.support import collect_by_key, create_df, rows

VALUES = np.random.default_rng(3).lognormal(3, 1, 500).round(2)


@pytest.fixture(scope="module")
def frame(spark):
    records = [
        (i, float(x), 0.1, 5.0 if i == 0 else None) for i, x in enumerate(VALUES)
    ]
    return create_df(spark, "id int, x double, constant double, once double", records)


def test_describe_matches_pandas(frame):
    summary = collect_by_key(
        distributions.describe(frame, ["x", "constant", "once"], [50, 99])
    )
    series = pd.Series(VALUES)
    expected = [*series.describe(percentiles=[0.5, 0.99]), series.skew()]
    assert list(summary["x"][1:]) == pytest.approx(expected)
    assert (summary["constant"].std, summary["constant"].skewness) == (0.0, 0.0)
    assert summary["once"][1:] == (1, 5.0, None, 5.0, 5.0, 5.0, 5.0, None)


def test_histograms_include_maximum_and_widen_range_for_constant_series(frame):
    series = {"x": col("x"), "constant": col("constant"), "nothing": lit(None)}
    result = distributions.histograms(frame, series, 25).orderBy("bin").collect()
    for name, values in (("x", VALUES), ("constant", [0.1] * 500)):
        counts, edges = np.histogram(values, 25)
        bins = [row for row in result if row.series == name]
        assert [row.rows for row in bins] == list(counts)
        assert [row.bin_low for row in bins] + [bins[-1].bin_high] == pytest.approx(
            edges
        )
    assert len(result) == 50


def test_percentile_cutoffs_are_computed_before_trimming(spark):
    df = create_df(
        spark, "x int, y int", [(i, 100 - i) for i in range(101)] + [(None, 50)]
    )
    trimmed_df = distributions.trim_to_percentiles(
        df, {"x": (0.0, 0.9), "y": (0.0, 0.9)}
    )
    assert [x for x, _ in rows(trimmed_df)] == list(range(11, 91))


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    groups = {
        "on": [0, 2, 3, 4, 7],
        "beyond": [-2, 2, 3, 4, 8],
        "lopsided": [0, 0, 0, 100],
    }
    df = create_df(
        spark, "g string, x int", [(g, x) for g, xs in groups.items() for x in xs]
    )
    assert rows(distributions.box_statistics(df, "x", ["g"])) == [
        ("beyond", 5, 2.0, 3.0, 4.0, 2.0, 4.0, 2),
        ("lopsided", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1),
        ("on", 5, 2.0, 3.0, 4.0, 0.0, 7.0, 0),
    ]


def test_sampling_is_deterministic_and_uniform(spark):
    population_df = spark.range(40_000)
    sample = rows(distributions.sample_rows(population_df, ["id"], 5000, seed=42))
    assert sample == rows(
        distributions.sample_rows(population_df.repartition(3), ["id"], 5000, 42)
    )
    assert sample != rows(
        distributions.sample_rows(population_df, ["id"], 5000, seed=43)
    )
    assert len(set(sample)) == 5000
    assert np.abs(np.ravel(sample) / 40_000 - np.arange(5000) / 5000).max() < 0.03


def test_sample_of_small_dataset_includes_all_rows(spark, rough_dir):
    sample_df = queries.scatter_sample(spark, rough_dir)
    features_df = queries.order_features(spark, rough_dir)
    assert rows(sample_df, *sample_df.columns[:3]) == rows(
        features_df, *sample_df.columns[:3]
    )
    for value, log_value in rows(sample_df, "product_gmv", "log_product_gmv"):
        is_log_defined = value is not None and value > -1
        assert log_value == (pytest.approx(np.log1p(value)) if is_log_defined else None)
