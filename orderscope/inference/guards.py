"""Data quality checks that validate analysis samples before statistics are computed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, struct

from orderscope.exploration.distances import (
    get_delivery_timing,
    get_max_seller_distances,
)
from orderscope.functions.conditions import any_null
from orderscope.marketplace import Marketplace
from orderscope.marts.dashboard import card_orders, single_card_orders
from orderscope.operators.joins import require_complete, require_unique
from orderscope.operators.reshape import aggregate, union_labelled


@dataclass(frozen=True)
class SampleSpec:
    """A sample that must be unique on `key` and have no nulls in its `required` columns."""

    build: Callable[[Marketplace], DataFrame]
    key: tuple[str, ...] = ("order_id",)
    required: tuple[str, ...] = ()

    def checked(self, market: Marketplace) -> DataFrame:
        """Return the sample with lazy checks that fail on duplicate keys or missing values."""
        return require_complete(
            require_unique(self.build(market), *self.key), *self.required
        )

    def measure(self, market: Marketplace) -> DataFrame:
        """Return one row with the sample size, violation counts per check and a `passed` flag."""
        row_count = count("*")
        incomplete_count = count_if(any_null(self.required))
        duplicate_count = row_count - count_distinct(struct(*self.key))
        return aggregate(
            self.build(market),
            sample_rows=row_count,
            duplicate_key_rows=duplicate_count,
            incomplete_rows=incomplete_count,
            passed=(duplicate_count == 0) & (incomplete_count == 0),
        )


def _get_reviewed_deliveries(market: Marketplace) -> DataFrame:
    required_columns = ["avg_review_score", "order_delivered_customer_date"]
    return market.delivered_orders("reviews").dropna(subset=required_columns)


def _get_geocoded_deliveries(market: Marketplace) -> DataFrame:
    return get_max_seller_distances(market).join(
        get_delivery_timing(market), "order_id"
    )


SAMPLES = {
    "orders": SampleSpec(lambda market: market.orders("customer")),
    "order_seller_pairs": SampleSpec(
        Marketplace.delivered_shipments, ("order_id", "seller_id")
    ),
    "delivery_review": SampleSpec(_get_reviewed_deliveries),
    "distance_delivery": SampleSpec(_get_geocoded_deliveries),
    "card_orders": SampleSpec(
        lambda market: card_orders(market, "customer"), required=("product_gmv",)
    ),
    "installment_orders": SampleSpec(
        single_card_orders, required=("installments", "product_gmv")
    ),
}


def build_sample_validation_report(market: Marketplace) -> DataFrame:
    """Check all `SAMPLES` for uniqueness and completeness. Failures are reported, not raised."""
    metrics = {name: spec.measure(market) for name, spec in SAMPLES.items()}
    return union_labelled(metrics, "sample")
