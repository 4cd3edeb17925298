"""Order-level payment reconciliation, which explains the difference between GMV and payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderscope.frames import Frames
from orderscope.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from orderscope.operators.reshape import aggregate, union_all


def reconcile_payments(tables: Frames) -> DataFrame:
    """Return the amounts, their difference and the `outcome` per order in any of the three tables.

    The tables are unioned and aggregated rather than joined. This takes one shuffle, includes
    orders missing from `orders`, and partially aggregates very large orders before the shuffle.
    """
    combined_df = union_all(
        [
            tables["orders"].select("order_id", "order_status"),
            tables["order_items"].select("order_id", "price", "freight_value"),
            tables["payments"].select("order_id", "payment_value"),
        ]
    )
    order_totals_df = aggregate(
        combined_df,
        "order_id",
        order_status=F.max("order_status"),
        product_gmv=money_sum("price"),
        freight_value=money_sum("freight_value"),
        payment_value=money_sum("payment_value"),
    )
    gmv = col("product_gmv")
    payment_value = col("payment_value")
    difference = (payment_value - gmv - col("freight_value")).cast(MONEY_TOTAL_TYPE)
    outcome = (
        when(gmv.isNull() & payment_value.isNull(), "empty")
        .when(gmv.isNull(), "no_items")
        .when(payment_value.isNull(), "no_payment")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .when(difference == 0, "matched")
    )
    return order_totals_df.withColumns({"difference": difference, "outcome": outcome})
