"""Sales aggregations over delivered items, grouped by category, product, seller or state."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dense_rank,
    desc,
    desc_nulls_last,
    isnotnull,
    when,
)

from orderscope.functions.numbers import money_sum, percent, ratio, round_half_up
from orderscope.operators.reshape import aggregate

TOP_ROWS = 20


def sales_by(
    items: DataFrame, keys: Sequence[str], distinct: Mapping[str, str]
) -> DataFrame:
    """Aggregate orders, items sold, GMV, average item value and the `distinct` counts by `keys`.

    Review metrics are added if `items` has an `avg_review_score` column. Reviews are at order
    grain, so each score counts once per group the order appears in.

    A single pass pre-aggregates the items to one row per (group, order) and one row per (group,
    distinct value). This distributes rows across all tasks even when the groups are skewed.
    """
    has_reviews = "avg_review_score" in items.columns
    order_columns = ["order_id", "avg_review_score"] if has_reviews else ["order_id"]
    grouping_sets = [
        [*keys, *order_columns],
        *([*keys, column] for column in distinct.values()),
    ]
    subtotals = items.groupingSets(
        grouping_sets, *keys, *order_columns, *distinct.values()
    ).agg(F.count("*").alias("units"), F.sum("price").alias("amount"))
    is_order_row = isnotnull("order_id")
    measures = {
        "orders": F.count("order_id"),
        "items_sold": F.sum(when(is_order_row, col("units"))),
        "product_gmv": money_sum(when(is_order_row, col("amount"))),
        **{name: F.count(column) for name, column in distinct.items()},
    }
    derived_columns = {"aiv": ratio("product_gmv", "items_sold")}
    if has_reviews:
        measures["orders_with_review"] = F.count("avg_review_score")
        measures["avg_order_review_score"] = round_half_up(avg("avg_review_score"))
        derived_columns["order_review_coverage"] = percent(
            "orders_with_review", "orders"
        )
    return aggregate(subtotals, *keys, **measures).withColumns(derived_columns)


def gmv_by(items: DataFrame, key: str) -> DataFrame:
    return aggregate(items, key, product_gmv=money_sum("price"))


def top_by_gmv(sales: DataFrame, count: int, *tie_breakers: str) -> DataFrame:
    """Return the top `count` groups by GMV."""
    return sales.orderBy(desc_nulls_last("product_gmv"), *tie_breakers).limit(count)


def share_of_gmv(all_sales: DataFrame, places: int = 2) -> Column:
    """Return a row's percentage of total GMV, including groups outside a report's top N."""
    return percent("product_gmv", all_sales.agg(F.sum("product_gmv")).scalar(), places)


def is_in_top_by_gmv(gmv_totals: DataFrame, key: str, count: int) -> Column:
    """Return a predicate matching the top `count` keys of a materialized `gmv_by` result.

    Ranking only needs a sum per key. The predicate is pushed down to the item file scan, so the
    more expensive metrics are computed for the top keys only.
    """
    return col(key).isin(
        [row[key] for row in top_by_gmv(gmv_totals, count, key).collect()]
    )


def review_and_rank_columns() -> list[Column | str]:
    """Return review and GMV rank columns for a report small enough for an unpartitioned window."""
    rank = dense_rank().over(Window.orderBy(desc("product_gmv")))
    return [
        "orders_with_review",
        "order_review_coverage",
        "avg_order_review_score",
        rank.cast("long").alias("gmv_rank"),
    ]
