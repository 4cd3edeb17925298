"""Profile a newly loaded raw layer before any constraints are enforced."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from orderscope.frames import Frames, run_concurrently
from orderscope.operators import profiling
from orderscope.operators.reshape import aggregate_to_rows, union_all, union_labelled
from orderscope.sources.schemas import (
    DESCRIPTIVE_PRODUCT_FIELDS,
    ORDER_UPDATES,
    PHYSICAL_PRODUCT_FIELDS,
    TABLES,
)
from orderscope.sources.scratch import materialize

# Raw geolocation has no primary key because it contains multiple points per ZIP prefix.
KEYS = {
    **{name: spec.key for name, spec in TABLES.items() if name != "geolocation"},
    "order_updates": ORDER_UPDATES.key,
}

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("payments", "order_id", "orders"),
    ("reviews", "order_id", "orders"),
)
UPDATE_FOREIGN_KEYS = (
    ("order_updates", "customer_id", "customers"),
    ("order_updates", "order_id", "orders"),
)

# (table, column, lookup table). Values are not guaranteed to exist in the lookup table.
LOOKUP_RELATIONSHIPS = (
    ("products", "product_category_name", "categories"),
    ("customers", "customer_zip_code_prefix", "geolocation"),
    ("sellers", "seller_zip_code_prefix", "geolocation"),
)

# Join or grouping keys that do not uniquely identify a row.
NON_UNIQUE_KEYS = (
    ("customers", "customer_unique_id"),
    ("order_items", "order_id"),
    ("payments", "order_id"),
    ("reviews", "order_id"),
    ("reviews", "review_id"),
    ("geolocation", "geolocation_zip_code_prefix"),
)

CATEGORICAL_COLUMNS = {
    "order_status": "orders",
    "payment_type": "payments",
    "review_score": "reviews",
}

RANGE_COLUMNS = {
    "payments": ["payment_installments"],
    "reviews": ["review_score"],
    "geolocation": ["geolocation_lat", "geolocation_lng"],
    "products": ["product_category_name"],
}


def lookup_profile(
    tables: Frames, table: str, column: str, lookup_table: str
) -> DataFrame:
    """Return the `relationship_profile` for one entry in `LOOKUP_RELATIONSHIPS`."""
    lookup_keys = tables[lookup_table].select(*TABLES[lookup_table].key).toDF(column)
    return profiling.relationship_profile(tables[table], lookup_keys, column)


def quality_report(spark: SparkSession, tables: Frames) -> DataFrame:
    """Profile row counts, nulls, duplicates, keys, relationships and lookup gaps in the raw tables.

    Returns one row per metric, where `subject` is a column name, "key", or "*" for the whole
    table. `tables` may also include "order_updates".
    """
    findings = run_concurrently(
        spark, tables, lambda name: materialize(_table_findings(tables, name))
    )
    return union_labelled(findings, "table_name")


def _table_findings(tables: Frames, name: str) -> DataFrame:
    df = tables[name]
    fk_findings = [
        _foreign_key_findings(tables, *fk) for fk in FOREIGN_KEYS if fk[0] == name
    ]
    lookup_findings = [
        _lookup_findings(tables, *lookup)
        for lookup in LOOKUP_RELATIONSHIPS
        if lookup[0] == name
    ]
    return union_all(
        [
            _row_and_null_counts(df),
            _duplicate_findings(df, KEYS.get(name)),
            *fk_findings,
            *lookup_findings,
        ]
    )


def _unpivot_metrics(metrics: DataFrame, subject: Column) -> DataFrame:
    """Unpivot a single row of metric columns into one row per metric."""
    return metrics.unpivot([], None, "measure", "value").withColumn("subject", subject)


def _foreign_key_findings(
    tables: Frames, child: str, key: str, parent: str
) -> DataFrame:
    profile = profiling.relationship_profile(
        tables[child], tables[parent], key, null_is_a_key=True
    )
    unmatched_parent_keys = col("parent_keys_without_child").alias(
        "missing_related_keys"
    )
    return _unpivot_metrics(
        profile.select("unmatched_child_keys", unmatched_parent_keys), lit(key)
    )


def _lookup_findings(
    tables: Frames, table: str, column: str, lookup_table: str
) -> DataFrame:
    profile = lookup_profile(tables, table, column, lookup_table)
    return _unpivot_metrics(
        profile.select(col("unmatched_child_keys").alias("lookup_gaps")), lit(column)
    )


def _row_and_null_counts(df: DataFrame) -> DataFrame:
    null_counts = (
        {
            "subject": column,
            "measure": "missing_count",
            "value": count_if(isnull(column)),
        }
        for column in df.columns
    )
    row_count = {"subject": "*", "measure": "rows", "value": count("*")}
    return aggregate_to_rows(df, [row_count, *null_counts])


def _duplicate_findings(df: DataFrame, key: tuple[str, ...] | None) -> DataFrame:
    metrics = profiling.key_profile(df, key) if key else profiling.duplicate_rows(df)
    subject = when(col("measure") == "duplicate_rows", "*").otherwise("key")
    return _unpivot_metrics(metrics.drop("total_rows"), subject)


def foreign_key_profiles(tables: Frames) -> DataFrame:
    """Profile the referential integrity of each foreign key, ignoring null keys."""
    return union_all(
        profiling.relationship_profile(tables[child], tables[parent], key)
        .drop("unmatched_child_rows")
        .select(lit(child).alias("child_table"), lit(key).alias("child_key"), "*")
        for child, key, parent in FOREIGN_KEYS + UPDATE_FOREIGN_KEYS
        if child in tables
    )


def lookup_gaps(tables: Frames) -> DataFrame:
    """List unmatched `LOOKUP_RELATIONSHIPS` values to translate or geocode, with row counts."""

    def find_unmatched_values(table: str, column: str, lookup_table: str) -> DataFrame:
        lookup_keys = (
            tables[lookup_table]
            .select(*TABLES[lookup_table].key)
            .distinct()
            .toDF(column)
        )
        unmatched = profiling.value_counts(tables[table], column).join(
            lookup_keys, column, "left_anti"
        )
        labelled = unmatched.select(lit(table), lit(column), column, "frequency")
        return labelled.toDF("table_name", "column_name", "value", "affected_rows")

    return union_all(find_unmatched_values(*lookup) for lookup in LOOKUP_RELATIONSHIPS)


def fanout_profiles(tables: Frames) -> DataFrame:
    """Profile the fan-out of each key in `NON_UNIQUE_KEYS`."""
    return union_all(
        profiling.fanout_profile(tables[table], key).select(
            lit(table).alias("table_name"), lit(key).alias("key_column"), "*"
        )
        for table, key in NON_UNIQUE_KEYS
    )


def column_value_counts(sources: Frames) -> DataFrame:
    """Return value counts for each column in its source DataFrame, with values cast to string."""
    counts = {
        column: profiling.value_counts(df, column).select(
            col(column).cast("string").alias("value"), "frequency"
        )
        for column, df in sources.items()
    }
    return union_labelled(counts, "subject")


def value_ranges(tables: Frames) -> DataFrame:
    """Return the min, max and distinct count of `RANGE_COLUMNS` to reveal out-of-range values."""
    return union_all(
        profiling.column_ranges(tables[table], columns)
        for table, columns in RANGE_COLUMNS.items()
    )


def product_field_gaps(tables: Frames) -> DataFrame:
    """Count products where all descriptive fields, or all physical fields, are null."""
    groups = {
        "descriptive": DESCRIPTIVE_PRODUCT_FIELDS,
        "physical": PHYSICAL_PRODUCT_FIELDS,
    }
    return profiling.joint_null_counts(tables["products"], groups)


def ambiguous_zip_prefixes(tables: Frames) -> DataFrame:
    """Count ZIP prefixes that map to multiple cities, and those that map to multiple states."""
    return profiling.dependency_violations(
        tables["geolocation"],
        "geolocation_zip_code_prefix",
        ["geolocation_city", "geolocation_state"],
    )
