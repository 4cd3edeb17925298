"""Monthly category sales, aggregated from a stream of order items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from orderscope.facts import join_product_categories
from orderscope.frames import Frames
from orderscope.functions import rules
from orderscope.functions.numbers import money_sum
from orderscope.operators.joins import join_dimension, salted_lookup
from orderscope.operators.reshape import aggregate, union_all
from orderscope.sources.snapshots import Draft, Store
from orderscope.sources.upserts import KeyedTable
from orderscope.streaming.sink import start_store_sink, materialize_batch

_SALE_MONTHS = KeyedTable("sale_months", ("order_id",))
_CATEGORIES = KeyedTable("product_categories", ("product_id",))


def _aggregate_monthly_sales(sales: DataFrame, group_key: str) -> DataFrame:
    return aggregate(
        sales,
        "month",
        group_key,
        items_sold=F.sum("items_sold"),
        product_gmv=money_sum("product_gmv"),
        freight_value=money_sum("freight_value"),
    )


def _prepare_lookups(txn: Draft, tables: Frames) -> None:
    delivered = tables["orders"].filter(rules.is_delivered())
    _SALE_MONTHS.replace(
        txn, delivered.select("order_id", rules.purchase_month().alias("month"))
    )
    category = rules.category_label().alias("category")
    products = join_product_categories(tables).select("product_id", category)
    _CATEGORIES.replace(txn, products, sized_like=tables["products"])


def _aggregate_product_sales(txn: Draft, items: DataFrame) -> DataFrame:
    """Sum delivered sales in the materialized `items` by month and product, and join categories."""
    order_months = _SALE_MONTHS.rows_for(txn, items)
    delivered_items = salted_lookup(
        items, order_months, "order_id", spread_by="order_item_id"
    )
    sales = delivered_items.withColumns(
        {"items_sold": lit(1), "product_gmv": col("price")}
    )
    return join_dimension(
        _aggregate_monthly_sales(sales, "product_id"),
        _CATEGORIES.rows_for(txn, items),
        "product_id",
    )


def start_category_sales(
    items: DataFrame, tables: Frames, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain `category_sales` by joining items to the static orders, products and categories.

    The static tables are read once to build two narrow lookup tables. Each micro-batch fetches
    only the lookup rows that its items reference and adds its sums to the stored totals.
    """

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        previous_totals = [txn["category_sales"]] if "category_sales" in txn else []
        if not previous_totals:
            _prepare_lookups(txn, tables)
        sales = union_all(
            [
                _aggregate_product_sales(txn, materialize_batch(txn, batch)),
                *previous_totals,
            ]
        )
        txn.replace("category_sales", _aggregate_monthly_sales(sales, "category"))

    return [
        start_store_sink(
            items.drop("seller_id", "shipping_limit_date"),
            store,
            process_batch,
            interval,
        )
    ]
