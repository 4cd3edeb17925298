"""Tables maintained from the stream of order updates, deduplicated by `update_id`."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from orderscope.functions import rules
from orderscope.functions.conditions import any_null
from orderscope.operators.reshape import aggregate
from orderscope.sources.schemas import TABLES
from orderscope.sources.snapshots import Draft, Store
from orderscope.sources.upserts import KeyedTable
from orderscope.streaming.sink import start_store_sink, set_aside, materialize_batch

_REQUIRED_COLUMNS = ["order_id", "order_status"]
_ORDER_STATE = KeyedTable("order_state", ("order_id",), "first_changed_at")
_DAILY_STATUS = KeyedTable(
    "daily_status", ("change_date", "order_status"), "change_date"
)


def deduplicate_within_batches(updates: DataFrame) -> DataFrame:
    """Deduplicate by `update_id` within each Arrow batch, without a shuffle or streaming state.

    Spark's streaming deduplication shuffles all rows first. A producer that keeps resending one
    update would cause skew, because every copy would go to the same task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["update_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return updates.mapInArrow(deduplicate, updates.schema)


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate by `update_id` across the whole stream, however late a duplicate arrives."""
    return deduplicate_within_batches(updates).dropDuplicates(["update_id"])


def order_state(updates: DataFrame) -> DataFrame:
    """Return each order's latest status and late flag, update count and first and last change."""
    valid_updates = updates.dropna(subset=_REQUIRED_COLUMNS).select(
        "update_id",
        "changed_at",
        "order_id",
        "order_status",
        rules.is_late().alias("is_late"),
    )
    orders = aggregate(
        deduplicate_updates(valid_updates),
        "order_id",
        updates=count("*"),
        first_changed_at=F.min("changed_at"),
        current=F.max(struct("changed_at", "update_id", "order_status", "is_late")),
    )
    return orders.select(
        "order_id",
        col("current.order_status").alias("current_status"),
        "updates",
        "first_changed_at",
        col("current.changed_at").alias("last_changed_at"),
        "current.is_late",
    )


def start_order_state(
    updates: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain `order_state`, quarantining rows with no order ID or status in `set_aside/rows`.

    Each micro-batch reads only its orders' buckets and rewrites only the affected partitions.
    """

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        _ORDER_STATE.upsert(txn, materialize_batch(txn, batch))

    invalid_updates = updates.filter(any_null(_REQUIRED_COLUMNS))
    return [
        start_store_sink(order_state(updates), store, process_batch, interval),
        set_aside(invalid_updates, f"{store.location}/set_aside", interval),
    ]


def daily_status(updates: DataFrame) -> DataFrame:
    """Count total, incomplete and late-delivery updates per day and status."""
    changes = updates.select(
        "update_id",
        col("changed_at").cast("date").alias("change_date"),
        coalesce("order_status", lit("unknown")).alias("order_status"),
        any_null(TABLES["orders"].required).alias("is_incomplete"),
        rules.is_late().alias("is_late"),
    )
    return aggregate(
        deduplicate_updates(changes),
        "change_date",
        "order_status",
        updates=count("*"),
        incomplete_updates=count_if("is_incomplete"),
        late_deliveries=count_if("is_late"),
    )


def start_daily_status(
    updates: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain the table `daily_status`, correcting past days as late updates arrive."""

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        _DAILY_STATUS.upsert(txn, materialize_batch(txn, batch))

    return [start_store_sink(daily_status(updates), store, process_batch, interval)]
