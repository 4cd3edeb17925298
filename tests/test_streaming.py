"""Streams give the batch result whatever the order of arrival, and across crashes."""

import os
import random
import shutil
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderscope.definitions import build_definition_sql
from orderscope.sources import upserts
from orderscope.sources.folder import stream_source
from orderscope.sources.snapshots import Draft, Store
from orderscope.streaming import queries
from orderscope.streaming.order_updates import (
    start_daily_status,
    deduplicate_within_batches,
)
from orderscope.streaming.sink import STATE_STORE_CONFIG
from tests.builders import item, order, product, review, update
from tests.rough_data import generate_dirty_tables
from tests.support import (
    TABLE_SPECS,
    create_arrow_table,
    assert_same_rows,
    run_sql,
    settings,
    source_name,
)

STREAMED_TABLES = {
    queries.stream_order_state: ["order_updates"],
    queries.stream_daily_status: ["order_updates"],
    queries.stream_category_sales: ["order_items"],
    queries.stream_reviews_by_timeliness: ["orders", "reviews"],
}
NUM_BATCHES = 3


def write_source_batch(folder, streamed: list[str], number: int) -> None:
    """Add a random third of the streamed tables; the others come whole with the first delivery."""
    tables = generate_dirty_tables()
    for table in TABLE_SPECS:
        records = tables.get(table, [])
        random.Random(0).shuffle(records)
        if table in streamed or number == 0:
            directory = folder / f"{source_name(table)}.parquet"
            directory.mkdir(parents=True, exist_ok=True)
            share = records[number::NUM_BATCHES] if table in streamed else records
            path = directory / "_unfinished"
            pq.write_table(create_arrow_table(table, share), path)
            # Later deliveries are dated further and further back, like files that were held up.
            written = time.time() - number * timedelta(days=30).total_seconds()
            os.utime(path, (written, written))
            path.rename(directory / f"{number}.parquet")


@pytest.mark.parametrize("stream", STREAMED_TABLES, ids=lambda stream: stream.__name__)
def test_crashes_around_a_commit_neither_lose_nor_double_rows(
    spark, tmp_path, monkeypatch, stream
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    commit = Draft.commit

    def crash_before(draft, **notes):
        raise OSError("power cut")

    def crash_after(draft, **notes):
        commit(draft, **notes)
        raise OSError("power cut")

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for number, crash in enumerate([crash_after, crash_before]):
            write_source_batch(data_dir, STREAMED_TABLES[stream], number)
            with monkeypatch.context() as patch:
                patch.setattr(Draft, "commit", crash)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    stream(spark, str(data_dir), str(output_dir))
        write_source_batch(data_dir, STREAMED_TABLES[stream], 2)
        result = stream(spark, str(data_dir), str(output_dir)).collect()

    assert_same_rows(
        result, run_sql(build_definition_sql(stream.__name__), data_dir)[1]
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)
    if stream is queries.stream_order_state:
        unusable = "FROM order_updates WHERE order_id IS NULL OR order_status IS NULL"
        set_aside = spark.read.parquet(str(output_dir / "set_aside" / "rows"))
        assert_same_rows(set_aside.collect(), run_sql(unusable, data_dir)[1])


def test_a_running_stream_takes_in_files_as_they_arrive(spark, tmp_path, store):
    data_dir = tmp_path / "data"
    write_source_batch(data_dir, ["order_updates"], 0)
    updates = stream_source(spark, str(data_dir), "order_updates", batch_bytes=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        (query,) = start_daily_status(updates, store, interval="100 milliseconds")
    try:
        for number in range(1, NUM_BATCHES):
            write_source_batch(data_dir, ["order_updates"], number)
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.read().version == NUM_BATCHES
    expected = run_sql(build_definition_sql("stream_daily_status"), data_dir)[1]
    assert_same_rows(store.read()["daily_status"].collect(), expected)


@pytest.mark.parametrize("lost", ["checkpoint", "manifests"])
def test_a_lost_checkpoint_or_lost_tables_stop_the_stream(spark, tmp_path, lost):
    data_dir = tmp_path / "data"
    whole = tmp_path / "whole"
    damaged = tmp_path / "damaged"
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_source_batch(data_dir, ["order_updates"], 0)
        queries.stream_daily_status(spark, str(data_dir), str(whole))
        shutil.copytree(whole, damaged, ignore=shutil.ignore_patterns(lost))
        write_source_batch(data_dir, ["order_updates"], 1)
        with pytest.raises(
            StreamingQueryException, match="does not belong to the tables"
        ):
            queries.stream_daily_status(spark, str(data_dir), str(damaged))


@pytest.mark.parametrize(
    "stream, table, arrival",
    [
        (queries.stream_order_state, "order_state", "order_updates"),
        (queries.stream_reviews_by_timeliness, "reviewed_orders", "reviews"),
        (queries.stream_category_sales, "sale_months", "order_items"),
    ],
)
def test_a_tiny_batch_touches_one_bucket_of_a_month(
    spark, tmp_path, monkeypatch, writes, stream, table, arrival
):
    def add(name: str, records, file: str) -> None:
        directory = tmp_path / f"{source_name(name)}.parquet"
        directory.mkdir(exist_ok=True)
        pq.write_table(create_arrow_table(name, records), directory / file)

    monkeypatch.setattr(upserts, "ROWS_PER_PART", 40)
    store = Store(spark, str(tmp_path / "store"))
    names = list(map(str, range(100)))
    makers = {
        "orders": lambda name, n: order(name, arrived="2023-01-15"),
        "order_updates": lambda name, n: update(n, "2024-01-01", order(name)),
        "reviews": lambda name, n: review(name, 1 + n % 3, str(n)),
        "order_items": lambda name, n: item(name, n),
    }
    for name, make in makers.items():
        add(name, map(make, names, range(100)), "first.parquet")
    add("products", [product("p")], "first.parquet")
    for name in TABLE_SPECS.keys() - {*makers, "products"}:
        add(name, [], "first.parquet")

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        stream(spark, str(tmp_path), store.location)
        before = store.read().parts(table)
        add(arrival, [makers[arrival]("7", 500)], "second.parquet")
        writes.clear()
        result = stream(spark, str(tmp_path), store.location)

    assert_same_rows(
        result.collect(), run_sql(build_definition_sql(stream.__name__), tmp_path)[1]
    )
    read = {os.path.dirname(file) for step in writes for file in step.inputs}
    assert len(before) == 4
    assert (
        sum(folder.endswith(part) for folder in read for part in before.values()) == 1
    )
    assert not any(
        file.endswith("first.parquet") for step in writes for file in step.inputs
    )
    assert len(upserts.get_changed_parts(before, store.read().parts(table))) <= 1


def test_a_flood_of_one_update_is_thinned_before_the_shuffle(spark):
    # Ids this large differ only as integers, not as doubles.
    ids = f"{2**62} + id * sign(id % 3)::long AS update_id"
    updates = spark.range(30_000, numPartitions=4).selectExpr(ids)
    copies = dict(
        deduplicate_within_batches(updates).groupBy("update_id").count().collect()
    )
    assert copies.pop(2**62) == 4
    assert copies == {2**62 + number: 1 for number in range(30_000) if number % 3}
