"""Audit the curated layer against the raw layer it was built from."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from orderscope.curation.tables import CATEGORY, COPIED_TABLES, ZIP_PREFIX
from orderscope.frames import Frames
from orderscope.functions.conditions import any_null
from orderscope.operators.checks import count, measure, total
from orderscope.operators.profiling import fanout_profile, relationship_profile
from orderscope.quality.raw_profile import lookup_profile

# Columns that must be non-null for a row to be usable in any analysis.
ESSENTIAL_COLUMNS = {
    "customers": ("customer_id", "customer_unique_id"),
    "orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
}

# Orphan row metrics: metric name -> (child table, foreign key column, parent table).
ORPHAN_COUNTS = {
    "unmatched_order_customers": ("orders", "customer_id", "customers"),
    "unmatched_order_items": ("order_items", "order_id", "orders"),
    "unmatched_products": ("order_items", "product_id", "products"),
    "unmatched_sellers": ("order_items", "seller_id", "sellers"),
}


def audit(raw: Frames, curated: Frames) -> DataFrame:
    """Audit row counts, dimensions, required fields, foreign keys and geocoding gaps.

    Returns one row per metric.
    """
    metrics = {}
    for table in COPIED_TABLES:
        metrics[f"{table}_raw_rows"] = count(raw[table])
        metrics[f"{table}_analytics_rows"] = count(curated[table])

    categories = curated["categories"]
    geolocation = curated["geolocation"]
    categorized_products = curated["products"].dropna(subset=[CATEGORY])
    category_profile = relationship_profile(categorized_products, categories, CATEGORY)
    zip_profile = fanout_profile(geolocation, ZIP_PREFIX)
    metrics.update(
        categories=count(categories),
        categories_without_translation=count(
            categories, isnull("product_category_name_english")
        ),
        products_with_missing_category=total(category_profile, "unmatched_child_rows"),
        geolocation_rows=count(geolocation),
        unique_zip_prefixes=total(zip_profile, "distinct_keys"),
        duplicated_zip_prefixes=total(zip_profile, "repeated_keys"),
    )

    for table, columns in ESSENTIAL_COLUMNS.items():
        metrics[f"{table}_invalid"] = count(curated[table], any_null(columns))
    for name, (child, key, parent) in ORPHAN_COUNTS.items():
        fk_profile = relationship_profile(curated[child], curated[parent], key)
        metrics[name] = total(fk_profile, "unmatched_child_rows")
    for entity in ("customer", "seller"):
        coverage = lookup_profile(
            curated, f"{entity}s", f"{entity}_zip_code_prefix", "geolocation"
        )
        metrics[f"{entity}_zip_prefixes_without_geolocation"] = total(
            coverage, "unmatched_child_keys"
        )
    return measure(metrics).unpivot([], list(metrics), "check_name", "value")
