import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, floor, greatest, lit, sqrt

from orderscope.operators import joins
from orderscope.operators.heavy_hitters import common_values
from orderscope.operators.joins import (
    join_one_to_one,
    join_dimension,
    require_unique,
    salted_lookup,
    with_group_count,
    with_match_flag,
)
from tests.support import create_df, rows, settings


@pytest.fixture(scope="module")
def facts(spark):
    return create_df(
        spark, "id int, key string", [(1, "a"), (2, "a"), (3, "b"), (4, None)]
    )


@pytest.fixture(scope="module")
def dimension(spark):
    return create_df(
        spark, "key string, label string", [("a", "A"), ("c", "C"), (None, "none")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_regular_join(facts, dimension, how):
    joined_df = join_dimension(facts, dimension, "key", how)
    assert rows(joined_df) == rows(
        facts.join(dimension, "key", how), *joined_df.columns
    )


def test_null_safe_matching_is_opt_in(facts, dimension):
    assert (4, None, "none") in rows(
        join_dimension(facts, dimension, "key", match_nulls=True)
    )
    flagged_df = with_match_flag(facts, dimension.select("key"), "known")
    assert rows(flagged_df, "id", "known") == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    ]


def test_hot_key_limit_matches_shuffle_partition_count(spark, monkeypatch):
    # Key k has 100 * (2k + 1) rows.
    df = spark.range(160_000).select(floor(sqrt(col("id") / 100)).alias("key"))
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(joins, "FULLY_SALTED_KEYS", 4)
    hot_keys = list(range(39, 9, -1))
    with settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        assert joins.find_hot_keys(df, "key") == hot_keys
        assert (
            joins.hot_keys_from_counts(df.groupBy("key").count(), "key", "count")
            == hot_keys
        )
        assert [key for key, _ in common_values(df, ["key"])["key"]] == hot_keys


def test_many_hot_keys_are_salted_with_bounded_replication(spark):
    salts = dict(
        spark.range(1601).select("id", joins.salt_count("id", range(1600))).collect()
    )
    assert salts.pop(1600) == 1
    assert all((rank + 1) * count >= joins.SALTS for rank, count in salts.items())
    assert sum(salts.values()) == 3 * joins.FULLY_SALTED_KEYS * joins.SALTS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_tiered_salting_matches_regular_join(spark, monkeypatch, how):
    keys = [None, math.nan, 0.0, *map(float, range(1, 60))]
    fact_df = create_df(
        spark, "id int, key double", list(enumerate([*keys, -0.0, 99.0] * 5))
    )
    lookup_df = create_df(spark, "label int, key double", list(enumerate(keys[:-3])))
    monkeypatch.setattr(joins, "SALTS", 8)
    monkeypatch.setattr(joins, "FULLY_SALTED_KEYS", 12)
    joined_df = salted_lookup(
        fact_df, lookup_df, "key", how, spread_by="id", hot=keys
    ).drop("key")
    assert rows(joined_df) == rows(
        fact_df.join(lookup_df, "key", how), *joined_df.columns
    )


def test_group_count_is_added_to_every_row_of_hot_key(spark):
    df = spark.range(9000).withColumn("key", greatest("id", lit(7999)))
    counted_df = with_group_count(
        df, "key", "even", spread_by="id", where=col("id") % 2 == 0
    )
    assert rows(counted_df.groupBy("even").count()) == [
        (0, 500),
        (1, 500),
        (4000, 8000),
    ]


def test_duplicate_key_raises_even_when_all_columns_are_pruned(facts):
    assert rows(require_unique(facts, "id")) == rows(facts)
    with pytest.raises(SparkRuntimeException, match='Repeated key: {"key":"a"}'):
        require_unique(facts, "key").count()


def test_one_to_one_join_validates_uniqueness_on_both_sides(facts, dimension):
    assert rows(join_one_to_one(facts.filter("id > 1"), dimension, "key")) == [
        ("a", 2, "A")
    ]
    for left, right in ((facts, dimension), (dimension, facts)):
        with pytest.raises(Exception, match="Repeated key"):
            join_one_to_one(left, right, "key").collect()
