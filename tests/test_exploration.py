"""Test that the exploration job stores every chart and returns metrics matching the stored data."""

import pytest

from orderscope.definitions import list_definition_names, build_definition_sql
from orderscope.exploration import settings
from orderscope.plans.exploration import CHARTS
from orderscope.plans.queries import exploratory_analysis
from orderscope.sources.snapshots import Store
from tests.support import assert_same_rows, rows, run_sql, run_sql_definition

SAMPLE_ROWS = 300


@pytest.fixture(scope="module")
def explored(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("exploration"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(settings, "SAMPLE_ROWS", SAMPLE_ROWS)
        metrics_df = exploratory_analysis(spark, sample_dir, output_dir)
    return metrics_df, Store(spark, output_dir).read()


@pytest.mark.parametrize(
    "chart", [name for name in CHARTS if name in list_definition_names()]
)
def test_charts_match_sql_definitions(explored, sample_dir, chart):
    assert_same_rows(
        explored[1][chart].collect(),
        run_sql(build_definition_sql(chart), sample_dir)[1],
    )


@pytest.mark.parametrize(
    "chart, population",
    [
        ("distance_freight_sample", "geo_pairs"),
        ("distance_delivery_sample", "distance_delivery"),
    ],
)
def test_distance_samples_are_within_p99_on_both_axes(
    explored, sample_dir, chart, population
):
    sample_pdf = explored[1][chart].toPandas()
    full_pdf = run_sql_definition(population, sample_dir)
    axes = list(sample_pdf.columns[-2:])
    eligible_pdf = full_pdf[
        (full_pdf[axes] <= full_pdf[axes].quantile(0.99)).all(axis=1)
    ]
    assert (
        len(sample_pdf.drop_duplicates().merge(eligible_pdf, on=CHARTS[chart].key))
        == SAMPLE_ROWS
    )


def test_order_sizes_and_installment_correlation_match_pandas(explored, sample_dir):
    size_counts = run_sql_definition(
        "order_features", sample_dir
    ).items_count.value_counts()
    assert dict(rows(explored[1]["items_per_order"])) == size_counts.to_dict()
    orders_pdf = run_sql_definition("dashboard_installment_orders", sample_dir)
    rho = orders_pdf.installments.rank().corr(
        orders_pdf.product_gmv.astype(float).rank()
    )
    correlation = explored[1]["installment_value_correlation"].first()
    assert (correlation.n, correlation.rho) == (len(orders_pdf), pytest.approx(rho))


def test_metrics_are_unique_and_cover_all_charts(explored):
    metrics_df, charts = explored
    values_by_key = {row[1:4]: row.value for row in metrics_df.collect()}
    assert len(values_by_key) == metrics_df.count()
    assert {chart for chart, _, _ in values_by_key} == set(CHARTS)
    for x, y, _, rho in charts["spearman_matrix"].collect():
        assert values_by_key["spearman_matrix", f"{x} / {y}", "rho"] == rho
