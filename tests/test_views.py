"""Test that views over a raw data folder are lazy and read only the tables a query needs."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderscope.cli import main
from orderscope.definitions import build_definition_sql
from orderscope.marts import MARTS
from orderscope.marts.queries import dashboard_sql_slice
from orderscope.marts.views import register_folder_views
from orderscope.operators import joins
from orderscope.operators.percentiles import Percentile, median, percentiles
from orderscope.sources.schemas import TABLES
from tests.support import assert_same_rows, get_physical_plan, run_sql, started_jobs

VIEWS = [*MARTS, *(f"analytics_{table}" for table in TABLES)]


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_registering_and_planning_views_triggers_no_jobs(
    session, rough_dir, monkeypatch
):
    # Lower the threshold so the test tables qualify for hot key detection.
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    with started_jobs(session) as jobs:
        register_folder_views(session, rough_dir)
        plans = {view: get_physical_plan(session.table(view)) for view in VIEWS}
    assert len(plans) == 15 and jobs == []
    assert all(
        "_salt#" in plans[mart] for mart in ("dashboard_orders", "dashboard_payments")
    )


@pytest.mark.parametrize(
    "view, defined_as",
    [
        ("analytics_geolocation", "collapse_geolocation"),
        *((mart, mart) for mart in MARTS),
    ],
)
def test_view_matches_sql_definition(session, rough_dir, view, defined_as):
    register_folder_views(session, rough_dir)
    assert_same_rows(
        session.table(view).collect(),
        run_sql(build_definition_sql(defined_as), rough_dir)[1],
    )


def test_query_requires_only_referenced_tables(session, rough_dir, tmp_path):
    ignore_sellers = shutil.ignore_patterns("*sellers*")
    data_dir = shutil.copytree(rough_dir, tmp_path / "raw", ignore=ignore_sellers)
    # Deliberately corrupt this file so the query fails if it opens it.
    Path(data_dir, "raw_geolocation.parquet").write_text("not Parquet")
    expected = run_sql(build_definition_sql("dashboard_sql_slice"), rough_dir)[1]
    assert_same_rows(dashboard_sql_slice(session, str(data_dir)).collect(), expected)
    assert all(session.table(view).columns for view in VIEWS)
    for join_clause in ("", "JOIN analytics_order_items USING (seller_id)"):
        with pytest.raises(Exception, match="There is no raw_sellers.parquet"):
            session.sql(
                f"SELECT count(*) FROM analytics_sellers {join_clause}"
            ).collect()


def test_deferred_percentiles_are_exact_in_a_dense_group(spark):
    latitudes_df = spark.range(50_000).select((col("id") / 10**12 - 16.65).alias("lat"))
    with started_jobs(spark) as jobs:
        result_df = percentiles(
            latitudes_df, deferred=True, mid=median("lat"), top=Percentile("lat", 0.9)
        )
    expected = np.quantile(np.arange(50_000) / 10**12 - 16.65, [0.5, 0.9])
    assert jobs == [] and list(result_df.first()) == pytest.approx(
        expected, rel=1e-15, abs=0
    )


def test_cli_ask_command_queries_views(spark, small_dir, capsys):
    assert main(["ask", small_dir, "SELECT array(count(*)) FROM dashboard_orders"]) == 0
    assert "[300]" in capsys.readouterr().out
