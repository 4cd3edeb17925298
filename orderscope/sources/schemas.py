"""Schemas and constraints of the source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
BIGINT = LongType()
HUGE_INTEGER = DecimalType(38, 0)
DOUBLE = DoubleType()
MONEY = DecimalType(10, 2)
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """A table's columns in file order, and its constraints in the curated layer.

    `optional` lists the nullable columns. `parents` maps each foreign key to the referenced table,
    whose primary key column has the same name. The raw layer enforces types only. `grouped_by`
    lists additional columns that analyses use as join or grouping keys.
    """

    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    grouped_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def join_keys(self) -> tuple[str, ...]:
        """The join and grouping columns in which a hot key would cause data skew."""
        return (*self.parents, *self.grouped_by)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.optional)


DESCRIPTIVE_PRODUCT_FIELDS = (
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)
PHYSICAL_PRODUCT_FIELDS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# The nine exported tables. ZIP prefixes are strings to preserve their leading zeros.
TABLES = {
    "orders": TableSpec(
        columns={
            "order_id": TEXT,
            "customer_id": TEXT,
            "order_status": TEXT,
            "order_purchase_timestamp": TIMESTAMP,
            "order_approved_at": TIMESTAMP,
            "order_delivered_carrier_date": TIMESTAMP,
            "order_delivered_customer_date": TIMESTAMP,
            "order_estimated_delivery_date": TIMESTAMP,
        },
        key=("order_id",),
        optional=(
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
        ),
        parents={"customer_id": "customers"},
        grouped_by=("order_id",),
    ),
    "customers": TableSpec(
        columns={
            "customer_id": TEXT,
            "customer_unique_id": TEXT,
            "customer_zip_code_prefix": TEXT,
            "customer_city": TEXT,
            "customer_state": TEXT,
        },
        key=("customer_id",),
        grouped_by=("customer_unique_id", "customer_zip_code_prefix"),
    ),
    "order_items": TableSpec(
        columns={
            "order_id": TEXT,
            "order_item_id": INTEGER,
            "product_id": TEXT,
            "seller_id": TEXT,
            "shipping_limit_date": TIMESTAMP,
            "price": MONEY,
            "freight_value": MONEY,
        },
        key=("order_id", "order_item_id"),
        parents={
            "order_id": "orders",
            "product_id": "products",
            "seller_id": "sellers",
        },
    ),
    "products": TableSpec(
        columns={
            "product_id": TEXT,
            "product_category_name": TEXT,
            "product_name_lenght": INTEGER,
            "product_description_lenght": INTEGER,
            "product_photos_qty": INTEGER,
            "product_weight_g": INTEGER,
            "product_length_cm": INTEGER,
            "product_height_cm": INTEGER,
            "product_width_cm": INTEGER,
        },
        key=("product_id",),
        optional=DESCRIPTIVE_PRODUCT_FIELDS + PHYSICAL_PRODUCT_FIELDS,
        parents={"product_category_name": "categories"},
    ),
    "sellers": TableSpec(
        columns={
            "seller_id": TEXT,
            "seller_zip_code_prefix": TEXT,
            "seller_city": TEXT,
            "seller_state": TEXT,
        },
        key=("seller_id",),
        grouped_by=("seller_zip_code_prefix",),
    ),
    "payments": TableSpec(
        columns={
            "order_id": TEXT,
            "payment_sequential": INTEGER,
            "payment_type": TEXT,
            "payment_installments": INTEGER,
            "payment_value": MONEY,
        },
        key=("order_id", "payment_sequential"),
        parents={"order_id": "orders"},
    ),
    "reviews": TableSpec(
        columns={
            "review_id": TEXT,
            "order_id": TEXT,
            "review_score": INTEGER,
            "review_comment_title": TEXT,
            "review_comment_message": TEXT,
            "review_creation_date": TIMESTAMP,
            "review_answer_timestamp": TIMESTAMP,
        },
        key=("review_id", "order_id"),
        optional=("review_comment_title", "review_comment_message"),
        parents={"order_id": "orders"},
    ),
    "categories": TableSpec(
        columns={"product_category_name": TEXT, "product_category_name_english": TEXT},
        key=("product_category_name",),
        optional=("product_category_name_english",),
    ),
    "geolocation": TableSpec(
        columns={
            "geolocation_zip_code_prefix": TEXT,
            "geolocation_lat": DOUBLE,
            "geolocation_lng": DOUBLE,
            "geolocation_city": TEXT,
            "geolocation_state": TEXT,
        },
        key=("geolocation_zip_code_prefix",),
    ),
}

# Order change records, each containing the full updated row.
ORDER_UPDATES = TableSpec(
    columns={"update_id": BIGINT, "changed_at": TIMESTAMP, **TABLES["orders"].columns},
    key=("update_id",),
    optional=tuple(TABLES["orders"].columns),
)

# Unparsed records from incremental CSV batches.
CSV_RECORDS = TableSpec(
    columns={
        "record_id": BIGINT,
        "batch_id": BIGINT,
        "table_name": TEXT,
        "record_text": TEXT,
    },
    key=("record_id",),
)
