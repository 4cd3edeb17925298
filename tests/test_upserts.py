"""Test that writes and upserts to a keyed table avoid unnecessary shuffles."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from orderscope.sources import upserts
from orderscope.sources.scratch import materialize
from tests.support import rows, settings, shuffled_rows

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TABLE = upserts.KeyedTable("table", ("id",))


def test_replace_and_upsert_do_not_shuffle_large_parts(spark, store, monkeypatch):
    monkeypatch.setattr(upserts, "ROWS_PER_PART", 12_000)
    txn = store.draft()
    updates_df = materialize(spark.range(39_990, 40_010).withColumn("version", lit(2)))
    with shuffled_rows(spark) as shuffled_row_counts:
        TABLE.replace(txn, spark.range(40_000).withColumn("version", lit(1)))
        TABLE.upsert(txn, updates_df)
    assert sum(shuffled_row_counts) < 1000 and len(txn.parts("table")) == 4
    assert rows(txn["table"]) == [
        (key, 1 if key < 39_990 else 2) for key in range(40_010)
    ]
    assert rows(TABLE.rows_for(txn, updates_df)) == rows(updates_df)


@pytest.mark.parametrize("count, parts_per_task", [(400, 64), (40_000, 3)])
def test_small_or_many_parts_get_one_file_each(
    spark, store, monkeypatch, count, parts_per_task
):
    monkeypatch.setattr(upserts, "ROWS_PER_PART", count // 4)
    monkeypatch.setattr(upserts, "PARTS_PER_TASK", parts_per_task)
    txn = store.draft()
    TABLE.replace(txn, spark.range(count, numPartitions=5))
    assert len(txn["table"].inputFiles()) == len(txn.parts("table")) == 4


@pytest.mark.parametrize("words, most_moved", [(256, 3000), (1, 23_000)])
def test_large_key_set_prefilters_rows_before_join(
    spark, monkeypatch, words, most_moved
):
    monkeypatch.setattr(upserts, "BROADCAST_KEYS", 10)
    monkeypatch.setattr(upserts, "FILTER_WORDS", words)
    # Every key, including null, appears twice.
    key_col = nullif(col("id") % 10_000, lit(0)).cast("string")
    df = materialize(spark.range(20_000).withColumn("key", key_col))
    keys_df = materialize(df.filter("id % 20 = 0").select("key"))
    for how in ("left_semi", "left_anti"):
        with settings(spark, NO_BROADCAST_CONFIG), shuffled_rows(
            spark
        ) as shuffled_row_counts:
            actual = rows(upserts.filter_by_keys(df, keys_df, how))
        assert actual == rows(df.join(keys_df, "key", how), "id", "key")
        assert sum(shuffled_row_counts) < most_moved + 8 * words
