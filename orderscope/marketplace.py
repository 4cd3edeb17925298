"""A marketplace's curated tables and the fact tables that all analyses build on."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from orderscope import facts
from orderscope.curation.tables import curate
from orderscope.frames import Frames, LazyFrames
from orderscope.functions.geo import SERVICE_AREA, BoundingBox
from orderscope.sources.folder import read_raw_tables
from orderscope.sources.scratch import materialize

# The details (optional column groups) available for each fact table.
DETAILS = {
    "orders": facts.ORDER_DETAILS,
    "sold_items": facts.ITEM_DETAILS,
    "delivered_payments": (),
    "buyers": facts.BUYER_DETAILS,
    "shipments": facts.SHIPMENT_DETAILS,
}

# Details joined from a parent table. Requesting one drops rows with no matching parent.
_PARENT_DETAILS = ("customer", "product", "seller")


class Marketplace:
    """Builds fact tables for orders, items, payments, buyers and shipments.

    Callers request the details they need, and only the required tables are read and joined.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Frames,
        area: BoundingBox = SERVICE_AREA,
        shared: Mapping[str, Collection[str]] | None = None,
    ):
        self.spark = spark
        self.tables = tables
        self.area = area
        self._shared = dict(shared or {})
        self._stored = LazyFrames(
            self._shared,
            lambda name: materialize(self._build(name, self._shared[name])),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Marketplace":
        """Curate the raw Parquet tables in `data_dir` on the fly, without checking constraints."""
        return cls(spark, curate(read_raw_tables(spark, data_dir)))

    def sharing(self, **details: Collection[str]) -> "Marketplace":
        """Return a copy that materializes the named facts with the given details and reuses them.

        Useful for jobs with several outputs. With no arguments, this applies to all fact tables.
        """
        return Marketplace(self.spark, self.tables, self.area, details or DETAILS)

    def orders(self, *details: str) -> DataFrame:
        """Return orders of any status.

        Details: "customer", "items", "payments", "reviews", "variety".
        """
        return self._facts("orders", details)

    def delivered_orders(self, *details: str) -> DataFrame:
        """Return delivered `orders`, which are the ones that count as sales."""
        return self.orders(*details).filter("is_delivered")

    def by_order(self) -> "Marketplace":
        """Return the marketplace to use for facts that will be joined or grouped by order.

        Tables bucketed by order avoid the shuffle that materialized facts would need.
        """
        is_bucketed = facts.is_bucketed_by_order(self.tables["orders"])
        return Marketplace(self.spark, self.tables, self.area) if is_bucketed else self

    def sold_items(self, *details: str) -> DataFrame:
        """Return the items of delivered orders. Details: "product", "seller", "reviews"."""
        return self._facts("sold_items", details)

    def delivered_payments(self) -> DataFrame:
        """Return the payment records of delivered orders."""
        return self._facts("delivered_payments", ())

    def buyers(self, *details: str) -> DataFrame:
        """Aggregate delivered orders to one row per buyer. Details: "items", "payments"."""
        return self._facts("buyers", details)

    def shipments(self, *details: str) -> DataFrame:
        """Return order-seller pairs of any status that have a matching customer and seller.

        Details: "location", "variety".
        """
        return self._facts("shipments", details)

    def delivered_shipments(self, *details: str) -> DataFrame:
        """Return the `shipments` of delivered orders."""
        return self.shipments(*details).filter("is_delivered")

    def _facts(self, name: str, details: Collection[str]) -> DataFrame:
        if unknown := set(details).difference(DETAILS[name]):
            raise ValueError(f"Unknown details of {name}: {sorted(unknown)}")
        is_shared = name in self._shared and set(details).issubset(self._shared[name])
        df = self._stored[name] if is_shared else self._build(name, details)
        for parent in _PARENT_DETAILS:
            if parent in details:
                df = df.filter(f"has_{parent}")
        return df

    def _build(self, name: str, details: Collection[str]) -> DataFrame:
        match name:
            case "orders":
                return facts.order_facts(self.tables, details)
            case "sold_items":
                orders = self.by_order().delivered_orders(
                    *{"reviews"}.intersection(details)
                )
                return facts.item_facts(self.tables, orders, details)
            case "delivered_payments":
                return facts.build_payment_facts(
                    self.tables, self.by_order().delivered_orders()
                )
            case "buyers":
                return facts.buyer_facts(
                    self.delivered_orders("customer", *details), details
                )
            case "shipments":
                orders = self.orders("customer")
                return facts.shipment_facts(self.tables, orders, details, self.area)
        raise ValueError(f"Unknown kind of fact: {name}")
