"""Customer satisfaction by delivery timeliness, computed from the order and review streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from orderscope.functions import rules
from orderscope.operators.reshape import aggregate, union_all
from orderscope.sources.snapshots import Draft, Store
from orderscope.sources.upserts import SOURCE_PART, KeyedTable, update_partial_sums
from orderscope.streaming.sink import start_store_sink, materialize_batch

_REVIEWED = KeyedTable("reviewed_orders", ("order_id",), "month")


def reviewed_orders(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the purchase month, delivery deviation and mean review score of each delivered order.

    Orders with missing dates or no review are excluded. Aggregating the union of the streams
    matches orders and reviews regardless of which arrives first. Unlike a stream-stream join, it
    keeps one small state row per order rather than every row of both streams.
    """
    deliveries = orders.select(
        "order_id",
        rules.purchase_month().alias("month"),
        rules.delivery_deviation_days().alias("deviation"),
    )
    return aggregate(
        union_all([deliveries.dropna(), reviews.select("order_id", "review_score")]),
        "order_id",
        month=F.max("month"),
        deviation=F.max("deviation"),
        score=avg("review_score"),
    ).dropna()


def _compute_partial_sums(reviewed: DataFrame, part_label: Column) -> DataFrame:
    """Aggregate `reviewed_orders` by source partition, month and timeliness group."""
    return aggregate(
        reviewed,
        part_label.alias(SOURCE_PART),
        "month",
        rules.timeliness_group(col("deviation")).alias("delivery_group"),
        orders=count("*"),
        negative_orders=count_if(rules.is_negative(col("score"))),
        scores=F.sum("score"),
    )


def _satisfaction_by_timeliness(partial_sums: DataFrame) -> DataFrame:
    return aggregate(
        partial_sums,
        "month",
        "delivery_group",
        reviewed_orders=F.sum("orders"),
        negative_review_orders=F.sum("negative_orders"),
        avg_order_review_score=F.sum("scores") / F.sum("orders"),
    )


def start_reviews_by_timeliness(
    orders: DataFrame, reviews: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain `reviewed_orders` and `reviews_by_timeliness`.

    A new review rewrites and re-aggregates only the partition that contains its order.
    """

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        changed_parts = _REVIEWED.upsert(txn, materialize_batch(txn, batch))
        new_sums = _compute_partial_sums(
            txn.read_parts(_REVIEWED.name, changed_parts), _REVIEWED.part(txn)
        )
        partial_sums = update_partial_sums(txn, "partial_sums", new_sums, changed_parts)
        txn.replace("reviews_by_timeliness", _satisfaction_by_timeliness(partial_sums))

    return [
        start_store_sink(
            reviewed_orders(orders, reviews), store, process_batch, interval
        )
    ]
