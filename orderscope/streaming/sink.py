"""Streaming sink that writes to a `Store` with exactly-once semantics."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderscope.sources.files import Folder
from orderscope.sources.snapshots import Draft, Store

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Unbounded state would outgrow the executors' heaps, so RocksDB keeps it on disk and only the
# changelog is uploaded after each micro-batch. Explicit session settings take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint and its stored tables do not come from the same run."""


def start_store_sink(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Draft, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch's new or updated rows with `process_batch`.

    The batch ID is committed atomically with the batch's changes, which makes replays after a
    restart idempotent. Batch IDs are unreliable once either the checkpoint or the tables are lost,
    so in that case the query fails instead of skipping rows.
    """
    checkpoint = Folder(store.spark, f"{store.location}/checkpoint")

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        txn = store.draft()
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        last_batch_id = txn.notes.get("batch_id", -1)
        if txn.notes.get(
            "query_id", query_id
        ) != query_id or batch_id - last_batch_id not in (0, 1):
            raise CheckpointMismatchError(
                f"The checkpoint in {store.location} does not belong to the tables there; "
                "restore both, or start again in a new folder"
            )
        if batch_id > last_batch_id:
            process_batch(txn, batch)
            txn.commit(batch_id=batch_id, query_id=query_id)
        else:
            # The batch is already committed, but Spark must still run it to update its state store.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    with _temporary_config_defaults(stream.sparkSession, STATE_STORE_CONFIG):
        return _start_query(writer, checkpoint.location, interval)


def materialize_batch(txn: Draft, batch: DataFrame) -> DataFrame:
    """Materialize a micro-batch as `latest_changes` to avoid recomputing it on every read."""
    return txn.replace("latest_changes", batch)


def set_aside(
    stream: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends the rows to the Parquet directory `<output_dir>/rows`."""
    writer = stream.writeStream.format("parquet").option("path", f"{output_dir}/rows")
    return _start_query(writer, f"{output_dir}/checkpoint", interval)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval` (e.g. "1 minute"), or uses `availableNow`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session.

    A query copies the session config when it starts, so they can safely be unset afterwards.
    """
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
