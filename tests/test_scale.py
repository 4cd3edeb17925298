"""Scalability tests that verify query plans and skew handling on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from orderscope import Marketplace
from orderscope.catalog import get_all_queries
from orderscope.definitions import build_definition_sql
from orderscope.facts import PARTY_TABLES, join_on_zip_prefix
from orderscope.marts import MARTS, dashboard
from orderscope.operators import correlation, geometric_median, joins
from orderscope.operators import percentiles as selection
from orderscope.operators.joins import join_dimension, with_group_count
from orderscope.operators.ranks import (
    with_average_rank,
    with_dense_rank,
    with_row_number,
)
from orderscope.plans.order_updates import with_rejection_reason
from orderscope.reports import products, queries
from orderscope.sources.scratch import materialize
from tests.builders import (
    customer,
    geocode,
    item,
    order,
    payment,
    product,
    seller,
    update,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows,
    run_sql,
    settings,
    create_source_df,
)

NO_COALESCE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# AQE skew join thresholds, scaled down to the test tables.
SKEW_JOIN_CONFIG = {
    **NO_COALESCE_CONFIG,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_skew_join_keys(df: DataFrame) -> set[str]:
    """Run a query and return the keys of the joins in which AQE split a skewed partition."""
    df.collect()
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_physical_plan(df)))


def largest_partition_share(df: DataFrame, column: str) -> float:
    records = df.select(spark_partition_id().alias("partition"), column).collect()
    sizes = [sum(row.partition == index for row in records) for index in range(8)]
    return max(sizes) / len(records)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    id_col = col("id")
    return spark.range(30_000, numPartitions=8).withColumn("key", id_col * (id_col % 3))


def test_join_dimension_allows_skew_join_between_aggregations_on_join_key(
    spark, skewed
):
    counts_df = skewed.groupBy("key").count()
    plain_df = skewed.join(counts_df, "key")
    optimized_df = join_dimension(skewed, counts_df, "key")
    with settings(spark, SKEW_JOIN_CONFIG):
        assert get_skew_join_keys(plain_df.groupBy("key").max("id", "count")) == set()
        assert get_skew_join_keys(optimized_df.groupBy("key").max("id", "count")) == {
            "key"
        }


def test_unsalted_hot_keys_use_skew_join(spark, market_of):
    ids = [str(i) for i in range(6000)]
    skewed_ids = {id_: "0" if int(id_) % 3 == 0 else id_ for id_ in ids}
    source_market = market_of(
        orders=map(order, ids),
        customers=(customer(id_, zip_prefix=skewed_ids[id_]) for id_ in ids),
        order_items=(
            item(id_, product_id=skewed_ids[id_], seller_id=skewed_ids[id_])
            for id_ in ids
        ),
        products=map(product, ids),
        sellers=(seller(id_, id_) for id_ in ids),
        geolocation=(geocode(id_, -10.0, -50.0) for id_ in ids),
    )
    market = Marketplace(spark, dict(source_market.tables))
    with settings(spark, SKEW_JOIN_CONFIG):
        assert "product_id" in get_skew_join_keys(products.category_performance(market))
        assert get_skew_join_keys(dashboard.dashboard_order_sellers(market)) == {
            "seller_id",
            "customer_zip_code_prefix",
            "seller_zip_code_prefix",
        }


def test_salting_distributes_hot_key_without_aqe(spark, skewed, monkeypatch):
    assert joins.find_hot_keys(skewed, "key") == []
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5000)
    hot_keys = joins.find_hot_keys(skewed, "key")
    labels_df = spark.range(30_000).select(
        col("id").alias("key"), col("id").alias("label")
    )
    with settings(spark, {**NO_COALESCE_CONFIG, "spark.sql.adaptive.enabled": "false"}):
        salted_df = joins.salted_lookup(
            skewed, labels_df, "key", "left", spread_by="id"
        )
        unsalted_df = join_dimension(skewed, labels_df, "key", "left")
        assert largest_partition_share(salted_df, "label") < 0.15
        assert largest_partition_share(unsalted_df, "label") > 0.33
    assert hot_keys == [0] and rows(salted_df) == rows(unsalted_df)


def test_hot_order_and_customer_keys_are_salted_and_sampled_once(
    spark, market_of, monkeypatch
):
    ids = [str(i) for i in range(6000)]
    skewed_ids = {id_: "0" if int(id_) % 3 == 0 else id_ for id_ in ids}
    orders = [order(id_, skewed_ids[id_]) for id_ in ids]
    market = market_of(
        orders=orders,
        customers=map(customer, ids),
        order_items=(item(skewed_ids[id_], int(id_), seller_id=id_) for id_ in ids),
        payments=(payment(skewed_ids[id_], int(id_)) for id_ in ids),
        sellers=map(seller, ids),
    )
    update_records = (update(i, "2024-01-01", row) for i, row in enumerate(orders))
    updates_df = create_source_df(spark, "order_updates", update_records)
    sample_calls = []
    original_sample = joins._sample_hot_keys

    def sample_hot_keys_spy(df, key):
        sample_calls.append((id(df), key))
        return original_sample(df, key)

    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)
    monkeypatch.setattr(joins, "_sample_hot_keys", sample_hot_keys_spy)
    with settings(spark, {**NO_COALESCE_CONFIG, "spark.sql.adaptive.enabled": "false"}):
        joined_dfs = {
            "customer_state": market.orders("customer"),
            "month": market.sold_items(),
            "payment_value": market.delivered_payments(),
            "customer_city": market.shipments(),
            "reason": with_rejection_reason(updates_df, market.tables["customers"]),
        }
        for column, df in joined_dfs.items():
            assert largest_partition_share(df, column) < 0.17, column
    assert len(sample_calls) == len(set(sample_calls)) == 5


def test_hot_zip_prefixes_are_salted_unless_locations_are_broadcast(
    spark, market_of, monkeypatch
):
    ids = [str(i) for i in range(6000)]
    skewed_ids = {id_: "0" if int(id_) % 3 == 0 else id_ for id_ in ids}
    # A third of the customers share a zip prefix, and one seller has a third of the items.
    market = market_of(
        orders=map(order, ids),
        customers=(customer(id_, zip_prefix=skewed_ids[id_]) for id_ in ids),
        order_items=(item(id_, seller_id=skewed_ids[id_]) for id_ in ids),
        sellers=(seller(id_, id_) for id_ in ids),
    )
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)
    shipments_df = materialize(market.shipments())
    for party in PARTY_TABLES:
        zip_prefix = col("id").cast("string").alias(f"{party}_zip_code_prefix")
        locations_df = spark.range(5000).select(zip_prefix, col("id").alias("place"))
        broadcast_df = join_on_zip_prefix(
            market.tables, shipments_df, party, locations_df
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            broadcast_df
        ) and "_salt" not in get_physical_plan(broadcast_df)
        with settings(
            spark, {**NO_COALESCE_CONFIG, "spark.sql.adaptive.enabled": "false"}
        ):
            shuffled_df = join_on_zip_prefix(
                market.tables, shipments_df, party, locations_df
            )
            assert largest_partition_share(shuffled_df, "place") < 0.17, party
            assert rows(shuffled_df) == rows(broadcast_df)


def test_salting_large_group_preserves_geometric_median(
    spark, skewed, monkeypatch, writes
):
    points_df = skewed.selectExpr("key % 7 AS key", "sqrt(id) AS x", "sin(id) AS y")
    monkeypatch.setattr(geometric_median, "SHARD_POINTS", 5000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5000)
    unsalted_rows = geometric_median.geometric_medians(
        points_df, "key", "x", "y"
    ).collect()
    assert not any("_salt#" in write.plan for write in writes)
    with settings(spark, NO_COALESCE_CONFIG):
        salted_rows = geometric_median.geometric_medians(
            points_df, "key", "x", "y"
        ).collect()
    assert any("_salt#" in write.plan for write in writes)
    assert_same_rows(salted_rows, unsalted_rows)


def test_delivery_model_salts_hot_seller_keys(spark, rough_dir, monkeypatch, writes):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    result_df = get_all_queries()["delivery_time_model"](spark, rough_dir)
    plans = [get_physical_plan(result_df), *(write.plan for write in writes)]
    assert any(
        re.search(r"\[seller_id#\d+, _salt", plan)
        for plan in plans
        if "avg(effect" in plan
    )


def test_seller_scorecard_salts_hot_order_keys(spark, rough_dir, monkeypatch, writes):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    result_df = get_all_queries()["seller_scorecard"](spark, rough_dir)
    assert re.search(r"\[order_id#\d+, _salt", writes[0].plan)
    assert_same_rows(
        result_df.collect(),
        run_sql(build_definition_sql("seller_scorecard"), rough_dir)[1],
    )


def capture_stacked_ranks(df: DataFrame, monkeypatch) -> DataFrame:
    """Return the stacked values of a Spearman test right after they are joined to their ranks."""
    joined_dfs = []

    def salted_lookup_spy(*args, **kwargs):
        joined_dfs.append(joins.salted_lookup(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(correlation, "salted_lookup", salted_lookup_spy)
    correlation.spearman_test(df, "id", "key")
    (ranked_df,) = joined_dfs
    return ranked_df


def test_correlation_matrix_join_count_is_independent_of_column_count(spark, writes):
    df = materialize(
        spark.range(50).selectExpr(*(f"id % {n} AS c{n}" for n in range(2, 9)))
    )

    def count_joins_and_writes(columns) -> tuple[int, int]:
        writes.clear()
        plan = get_physical_plan(correlation.spearman_matrix(df, columns))
        return (plan + "".join(write.plan for write in writes)).count("Join "), len(
            writes
        )

    with settings(spark, NO_COALESCE_CONFIG):
        assert (
            count_joins_and_writes(df.columns[:2])
            == count_joins_and_writes(df.columns)
            == (2, 2)
        )


def test_ranking_tied_values_avoids_partition_skew(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5000)
    with settings(spark, {**NO_COALESCE_CONFIG, "spark.sql.adaptive.enabled": "false"}):
        for ranked_df in (
            with_dense_rank(skewed, "key", "rank"),
            with_average_rank(skewed, "key"),
            capture_stacked_ranks(skewed, monkeypatch),
        ):
            assert largest_partition_share(ranked_df, ranked_df.columns[-1]) < 0.15


def test_group_counts_and_row_numbers_avoid_partition_skew(spark, skewed):
    with settings(spark, NO_COALESCE_CONFIG):
        assert (
            largest_partition_share(with_group_count(skewed, "key", "n", "id"), "n")
            < 0.2
        )
        assert (
            largest_partition_share(with_row_number(skewed, ["key", "id"], "n"), "n")
            < 0.2
        )


def test_salted_and_unsalted_group_counts_match(skewed):
    df = skewed.withColumn("key", nullif(col("key") % 100, lit(1)))
    for condition in (None, when(col("id") % 5 > 0, col("id") % 2 == 0)):
        salted_df, unsalted_df = (
            with_group_count(df, "key", "n", "id", condition, salted)
            for salted in (True, False)
        )
        assert rows(salted_df) == rows(unsalted_df)


@pytest.mark.parametrize(
    "mart, table",
    [("dashboard_orders", "customers"), ("dashboard_payments", "payments")],
)
def test_marts_scan_table_once_unless_it_has_hot_keys(
    spark, market_of, monkeypatch, mart, table
):
    ids = [str(i) for i in range(3000)]
    skewed_ids = {id_: "0" if int(id_) % 3 == 0 else id_ for id_ in ids}
    market = market_of(
        orders=map(order, ids),
        customers=((id_, skewed_ids[id_], "01000", "city", "SP") for id_ in ids),
        payments=(payment(skewed_ids[id_], int(id_)) for id_ in ids),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert get_physical_plan(MARTS[mart](market)).count(f"raw_{table}.parquet") == 1
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 300)
        plan = get_physical_plan(MARTS[mart](market))
    assert "_salt#" in plan and "Window" not in plan


def test_percentile_prunes_dense_group_before_sorting(spark, monkeypatch):
    candidate_counts = []
    original_wanted_cells = selection._wanted_cells

    def wanted_cells_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_wanted_cells(candidates_df, *args)

    monkeypatch.setattr(selection, "_wanted_cells", wanted_cells_spy)
    latitudes_df = spark.range(400_001).select((col("id") / 10**9 - 16.65).alias("lat"))
    median_lat = (
        selection.percentiles(latitudes_df, middle=selection.median("lat"))
        .first()
        .middle
    )
    assert median_lat == 200_000 / 10**9 - 16.65
    assert candidate_counts[-1] < 10_000


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(queries.customer_states(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(order_status,delivered\)", plan)
    assert sorted(
        re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", plan))
    ) == [
        "customer_id,customer_unique_id,customer_state",
        "order_id,customer_id,order_status",
        "order_id,price",
    ]


@pytest.mark.parametrize(
    "job", ["publish_business_reports", "validate_dashboard_marts", "hypothesis_report"]
)
def test_plans_avoid_cross_joins_unbounded_aggregates_and_udfs(
    spark, small_dir, writes, job
):
    plans = [
        get_physical_plan(get_all_queries()[job](spark, small_dir)),
        *(write.plan for write in writes),
    ]
    forbidden_pattern = (
        r"CartesianProduct|NestedLoopJoin|EvalPython|\bpercentile\(|collect_list\("
    )
    assert re.findall(forbidden_pattern, "".join(plans)) == []


@pytest.mark.parametrize(
    "name, most_writes, most_shuffles",
    [
        ("hypothesis_report", 7, 25),
        ("distance_summary", 5, 13),
        ("spearman_matrix", 3, 7),
        ("dashboard_order_sellers", 3, 10),
        ("dashboard_order_geography", 3, 10),
    ],
)
def test_expensive_queries_stay_within_write_and_shuffle_limits(
    spark, small_dir, writes, name, most_writes, most_shuffles
):
    plans = [
        get_physical_plan(get_all_queries()[name](spark, small_dir)),
        *(write.plan for write in writes),
    ]
    num_shuffles = len(re.findall(r"\bExchange\b", "".join(plans)))
    assert len(writes) <= most_writes and num_shuffles <= most_shuffles, (
        len(writes),
        num_shuffles,
    )
