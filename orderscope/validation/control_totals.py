"""Control totals computed directly from the curated tables.

They deliberately bypass the shared fact tables, so that a bug in those joins shows up as a
mismatch instead of affecting both sides of a check equally.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    when,
    zeroifnull,
)

from orderscope.frames import Frames, LazyFrames
from orderscope.functions import rules
from orderscope.functions.numbers import money_sum
from orderscope.operators.joins import find_hot_keys, salted_lookup
from orderscope.operators.reshape import aggregate, merge_aggregates
from orderscope.sources.scratch import materialize


def _delivered_orders(tables: Frames) -> DataFrame:
    return tables["orders"].filter(rules.is_delivered())


def _filter_to_delivered_orders(
    tables: Frames, child_table: str, salt_column: str
) -> DataFrame:
    orders = _delivered_orders(tables)
    return salted_lookup(
        tables[child_table], orders, "order_id", "left_semi", spread_by=salt_column
    )


def _join_delivered_orders_to_customers(
    tables: Frames, customers: DataFrame, order_totals: DataFrame | None = None
) -> DataFrame:
    """Join delivered orders to customers, adding any `order_totals` first to avoid a reshuffle."""
    orders = _delivered_orders(tables)
    hot_keys = find_hot_keys(tables["orders"], "customer_id")
    if order_totals is not None:
        orders = orders.join(order_totals, "order_id", "left")
    return salted_lookup(
        orders, customers, "customer_id", spread_by="order_id", hot=hot_keys
    )


def _orders(tables: Frames) -> DataFrame:
    is_delivered_with_date = rules.is_delivered() & isnotnull(
        "order_delivered_customer_date"
    )
    return aggregate(
        tables["orders"],
        total_orders=count("*"),
        delivered_orders=count_if(rules.is_delivered()),
        canceled_orders=count_if(rules.is_canceled()),
        dated_orders=count_if(is_delivered_with_date),
        comparable_orders=count_if(
            is_delivered_with_date & isnotnull("order_estimated_delivery_date")
        ),
    )


def _buyer_totals(tables: Frames) -> DataFrame:
    return aggregate(
        _join_delivered_orders_to_customers(tables, tables["customers"])
        .groupBy("customer_unique_id")
        .count(),
        delivered_customers=count("*"),
        repeat_customers=count_if(col("count") > 1),
    )


def _item_totals(tables: Frames) -> DataFrame:
    return aggregate(
        _filter_to_delivered_orders(tables, "order_items", "order_item_id"),
        items_sold=count("*"),
        product_gmv=money_sum("price"),
        freight_value=money_sum("freight_value"),
        active_sellers=count_distinct("seller_id"),
    )


def _payment_totals(tables: Frames) -> DataFrame:
    return aggregate(
        _filter_to_delivered_orders(tables, "payments", "payment_sequential"),
        total_payment_value=money_sum("payment_value"),
        card_records=count_if(rules.is_card_payment()),
    )


def _paid_order_totals(tables: Frames) -> DataFrame:
    order_payments = aggregate(
        tables["payments"],
        "order_id",
        records=count("*"),
        by_card=bool_or(rules.has_valid_installments()),
        spread=bool_or(
            rules.has_valid_installments() & (col("payment_installments") > 1)
        ),
    )
    order_gmv = aggregate(tables["order_items"], "order_id", gmv=F.sum("price"))
    gmv, paid_by_card = col("gmv"), col("by_card")
    single_card_gmv = when(paid_by_card & (col("records") == 1), gmv)
    return aggregate(
        order_payments.join(_delivered_orders(tables), "order_id", "left_semi").join(
            order_gmv, "order_id", "left"
        ),
        paid_orders=count("*"),
        paid_orders_with_items=count(gmv),
        paid_gmv=money_sum(gmv),
        card_orders=count_if(paid_by_card),
        card_orders_with_items=count(when(paid_by_card, gmv)),
        installment_orders_with_items=count(when(col("spread"), gmv)),
        card_gmv=money_sum(when(paid_by_card, gmv)),
        single_card_orders=count(single_card_gmv),
        single_card_gmv=money_sum(single_card_gmv),
    )


def _review_totals(tables: Frames) -> DataFrame:
    order_reviews = aggregate(
        tables["reviews"],
        "order_id",
        score=avg("review_score"),
        commented=bool_or(rules.has_comment()),
    )
    return aggregate(
        order_reviews.join(_delivered_orders(tables), "order_id"),
        reviewed_orders=count("*"),
        positive_orders=count_if(rules.is_positive(col("score"))),
        negative_orders=count_if(rules.is_negative(col("score"))),
        commented_orders=count_if("commented"),
        dated_reviewed_orders=count("order_delivered_customer_date"),
    )


def _shipment_totals(tables: Frames) -> DataFrame:
    def filter_geocoded(entity: str) -> DataFrame:
        zip_column = f"{entity}_zip_code_prefix"
        zip_prefixes = (
            tables["geolocation"].select("geolocation_zip_code_prefix").toDF(zip_column)
        )
        entities = tables[f"{entity}s"]
        return salted_lookup(
            entities, zip_prefixes, zip_column, "left_semi", spread_by=f"{entity}_id"
        )

    items = salted_lookup(
        tables["order_items"],
        filter_geocoded("seller"),
        "seller_id",
        "left_semi",
        spread_by="order_id",
    )
    seller_counts = aggregate(items, "order_id", sellers=count_distinct("seller_id"))
    return aggregate(
        seller_counts.join(
            _join_delivered_orders_to_customers(tables, filter_geocoded("customer")),
            "order_id",
            "left_semi",
        ),
        geocoded_pairs=zeroifnull(F.sum("sellers")),
    )


_TOTAL_BUILDERS = {
    "orders": _orders,
    "buyers": _buyer_totals,
    "items": _item_totals,
    "payments": _payment_totals,
    "paid_orders": _paid_order_totals,
    "reviews": _review_totals,
    "shipments": _shipment_totals,
}


def control_totals(tables: Frames) -> Frames:
    """Return one row of totals per subject. All but order counts cover delivered orders only."""
    return LazyFrames(_TOTAL_BUILDERS, lambda subject: _TOTAL_BUILDERS[subject](tables))


def materialize_control_totals(tables: Frames) -> Frames:
    """Return `control_totals`, materialized once for reuse across check suites."""
    return LazyFrames(
        _TOTAL_BUILDERS, lambda subject: materialize(_TOTAL_BUILDERS[subject](tables))
    )


def gmv_by_seller(tables: Frames) -> DataFrame:
    items = _filter_to_delivered_orders(tables, "order_items", "order_item_id")
    return aggregate(items, "seller_id", gmv=money_sum("price"))


def gmv_by_product(tables: Frames) -> DataFrame:
    """Return delivered GMV per product, excluding products missing from the catalogue."""
    items = _filter_to_delivered_orders(tables, "order_items", "order_item_id")
    product_sales = aggregate(items, "product_id", gmv=money_sum("price"))
    return product_sales.join(tables["products"], "product_id", "left_semi")


def gmv_by_city(tables: Frames) -> DataFrame:
    """Return GMV per customer city. `gmv` is null if a city's delivered orders have no items."""
    order_gmv = aggregate(tables["order_items"], "order_id", amount=money_sum("price"))
    return aggregate(
        _join_delivered_orders_to_customers(tables, tables["customers"], order_gmv),
        *(col(f"customer_{level}").alias(level) for level in ("state", "city")),
        gmv=money_sum("amount"),
    )


def headline_totals(totals: Frames) -> DataFrame:
    """Return the main control totals for reconciling any report or dashboard."""
    return merge_aggregates(
        totals["orders"].select("delivered_orders"),
        totals["buyers"],
        totals["items"].select("items_sold", "product_gmv"),
        totals["payments"].select("total_payment_value"),
    )
