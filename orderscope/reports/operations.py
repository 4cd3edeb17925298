"""Fulfillment reports: order backlog by stage and attribution of late deliveries.

Timestamps are used as recorded, even when they are out of order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from orderscope.functions import rules
from orderscope.functions.numbers import MONEY_TOTAL_TYPE
from orderscope.functions.times import SECONDS_PER_DAY, seconds_between
from orderscope.marketplace import Marketplace
from orderscope.operators.joins import find_hot_keys, salted_lookup
from orderscope.operators.reshape import aggregate, label_sort_key, explode_rows

# Maps each stage of an open order to its start timestamp column.
STAGES = {
    "awaiting_approval": "order_purchase_timestamp",
    "awaiting_carrier": "order_approved_at",
    "in_transit": "order_delivered_carrier_date",
}

# Far-future epoch day substituted for null timestamps.
_NEVER_SENTINEL = 2**31 - 2


def daily_order_backlog(market: Marketplace) -> DataFrame:
    """Return end-of-day open and overdue order counts and open order value for each stage.

    Excludes abandoned orders and delivered orders with no delivery timestamp. To avoid exploding
    orders into one row per day, each order emits a positive delta on entering a stage and a
    negative delta on leaving it. The backlog is the running total of those deltas by day.
    """
    missing_delivery_date = rules.is_delivered() & isnull(
        "order_delivered_customer_date"
    )
    orders = market.orders("items").filter(
        ~rules.is_abandoned() & ~missing_delivery_date
    )
    days = [
        *map(_to_epoch_day, STAGES.values()),
        _to_epoch_day("order_delivered_customer_date"),
    ]
    # A stage ends as soon as any later stage starts, and cannot start before the purchase.
    stage_bounds = (
        {
            "stage": stage,
            "enters": greatest(days[0], days[index]),
            "leaves": least(*days[index + 1 :], lit(_NEVER_SENTINEL)),
        }
        for index, stage in enumerate(STAGES)
    )
    overdue_from = _to_epoch_day("order_estimated_delivery_date") + 1
    intervals = orders.select(
        "product_value", overdue_from.alias("overdue_from"), explode_rows(stage_bounds)
    )

    start_day = col("enters")
    end_day = col("leaves")
    value = col("product_value")
    overdue_day = least(greatest(start_day, "overdue_from"), end_day)
    events = [
        {
            "number": start_day,
            "open_orders": 1,
            "overdue_orders": 0,
            "product_value": value,
        },
        {
            "number": overdue_day,
            "open_orders": 0,
            "overdue_orders": 1,
            "product_value": None,
        },
        {
            "number": end_day,
            "open_orders": -1,
            "overdue_orders": -1,
            "product_value": -value,
        },
    ]
    measures = ("open_orders", "overdue_orders", "product_value")
    daily_deltas = aggregate(
        intervals.filter(start_day < end_day).select("stage", explode_rows(events)),
        "stage",
        "number",
        **{name: F.sum(name) for name in measures},
    )

    period = aggregate(
        market.tables["orders"], numbers=sequence(F.min(days[0]), F.max(days[0]))
    )
    date_spine = period.select(explode("numbers").alias("number"))
    date_stage_grid = date_spine.withColumn("stage", explode(lit(list(STAGES))))
    cumulative_window = Window.partitionBy("stage").orderBy("number")
    backlog = date_stage_grid.join(daily_deltas, ["stage", "number"], "left").select(
        date_from_unix_date("number").alias("day"),
        "stage",
        *(
            zeroifnull(F.sum(name).over(cumulative_window)).alias(name)
            for name in measures
        ),
    )
    report = backlog.withColumn("product_value", value.cast(MONEY_TOTAL_TYPE))
    return report.orderBy("day", label_sort_key(list(STAGES), "stage"))


def seller_handover_deadlines(market: Marketplace) -> DataFrame:
    """Return the earliest shipping deadline and handover outcome per delivered order and seller.

    An order has one carrier handover timestamp, shared by all its sellers. For late orders,
    `outcome` is `late_handover` if the deadline was missed and `late_transport` otherwise. For
    on-time orders it is `recovered` or `on_time` respectively. A null timestamp gives `unknown`.
    """
    items = market.tables["order_items"]
    deadlines = aggregate(
        items, "order_id", "seller_id", deadline=F.min("shipping_limit_date")
    )
    orders = market.delivered_orders().select(
        "order_id", "order_delivered_carrier_date", "delivery_deviation_days", "is_late"
    )
    hot_keys = find_hot_keys(items, "order_id")
    shipments = salted_lookup(
        deadlines, orders, "order_id", spread_by="seller_id", hot=hot_keys
    )
    delay_days = (
        seconds_between("deadline", "order_delivered_carrier_date") / SECONDS_PER_DAY
    )
    missed_deadline = delay_days > 0
    is_late = col("is_late")
    outcome = (
        when(missed_deadline.isNull() | is_late.isNull(), "unknown")
        .when(missed_deadline & is_late, "late_handover")
        .when(missed_deadline, "recovered")
        .when(is_late, "late_transport")
        .otherwise("on_time")
    )
    return shipments.select(
        "order_id",
        "seller_id",
        "deadline",
        delay_days.alias("handover_delay_days"),
        "delivery_deviation_days",
        outcome.alias("outcome"),
    )


def _to_epoch_day(moment: str) -> Column:
    return coalesce(unix_date(col(moment).cast("date")), lit(_NEVER_SENTINEL))
