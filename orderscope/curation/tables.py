"""The curated tables: seven copies of raw tables and two derived dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, min_by, struct, when

from orderscope.frames import Frames, LazyFrames
from orderscope.functions.conditions import is_in_null_safe
from orderscope.operators.joins import find_hot_keys
from orderscope.operators.percentiles import median, percentiles
from orderscope.operators.reshape import aggregate, merge_aggregates
from orderscope.operators.traits import TableMetadata, with_table_metadata
from orderscope.sources.schemas import TABLES
from orderscope.sources.scratch import materialize

CATEGORY = "product_category_name"
ZIP_PREFIX = "geolocation_zip_code_prefix"

DERIVED_TABLES = ("categories", "geolocation")
COPIED_TABLES = tuple(name for name in TABLES if name not in DERIVED_TABLES)

# Corrections for column names misspelled in the source export.
COLUMN_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

# Bits of precision needed to distinguish coordinates about 100 metres apart.
_COORDINATE_DIGITS = 16


def curate(raw_tables: Frames) -> Frames:
    """Build the curated tables from the raw layer. Rows in copied tables are not cleaned or dropped."""

    def build_table(name: str) -> DataFrame:
        if name == "categories":
            return complete_categories(raw_tables["categories"], raw_tables["products"])
        if name == "geolocation":
            # Materialize: it is small, expensive to compute, and joined to both customers and sellers.
            return materialize(collapse_geolocation(raw_tables["geolocation"]))
        return raw_tables[name].withColumnsRenamed(COLUMN_RENAMES)

    return LazyFrames(TABLES, build_table)


def curate_lazily(raw_tables: Frames) -> Frames:
    """Build the curated tables as lazy plans, so defining them or downstream marts reads no data."""
    curated = curate(raw_tables)

    def build_lazy_table(name: str) -> DataFrame:
        is_expensive = name == "geolocation"
        table = (
            collapse_geolocation(raw_tables[name], deferred=True)
            if is_expensive
            else curated[name]
        )
        return with_table_metadata(table, TableMetadata(searchable=False))

    return LazyFrames(TABLES, build_lazy_table)


def complete_categories(translations: DataFrame, products: DataFrame) -> DataFrame:
    """Union translated categories with those found only in products, whose English name is null."""
    translated = translations.dropna(subset=[CATEGORY])
    referenced = products.select(CATEGORY).dropna().distinct()
    return translated.unionByName(
        referenced.join(translated, CATEGORY, "left_anti"), allowMissingColumns=True
    )


def collapse_geolocation(geocodes: DataFrame, deferred: bool = False) -> DataFrame:
    """Return one row per ZIP prefix with its median coordinates and most frequent city and state.

    Exact duplicates are dropped first so that repeatedly exported points get no extra weight.
    Medians limit the effect of outliers. Ties between city/state pairs are broken by name.

    All steps share one shuffle by prefix. Only rows with hot keys are spread across tasks and
    materialized. A `deferred` plan cannot scan for hot keys, so it treats all prefixes as skewed.
    """
    if deferred:
        return _aggregate_by_zip_prefix(geocodes.distinct(), deferred=True)
    hot_keys = find_hot_keys(geocodes, ZIP_PREFIX)
    is_hot_key = is_in_null_safe(ZIP_PREFIX, hot_keys)
    skewed_rows = geocodes.filter(is_hot_key)
    regular_rows = geocodes.filter(~is_hot_key)
    locations = _aggregate_by_zip_prefix(
        regular_rows.repartition(ZIP_PREFIX).distinct(), skewed=False
    )
    return (
        locations.unionByName(
            _aggregate_by_zip_prefix(materialize(skewed_rows.distinct()))
        )
        if hot_keys
        else locations
    )


def _aggregate_by_zip_prefix(
    points: DataFrame, deferred: bool = False, skewed: bool = True
) -> DataFrame:
    city = col("geolocation_city")
    state = col("geolocation_state")
    city_counts = aggregate(points, ZIP_PREFIX, city, state, votes=count("*"))
    sort_key = struct(-col("votes"), city.isNull(), city, state.isNull(), state)
    top_cities = aggregate(
        city_counts, ZIP_PREFIX, place=min_by(struct(city, state), sort_key)
    )
    # A join would filter out null prefixes on only one side, causing the points to be shuffled twice.
    merged = merge_aggregates(
        top_cities,
        _compute_median_coordinates(points, deferred, skewed),
        by=[ZIP_PREFIX],
    )
    coordinate_columns = (
        when(isnotnull(ZIP_PREFIX), col(column)).alias(column)
        for column in ("geolocation_lat", "geolocation_lng")
    )
    return merged.select(ZIP_PREFIX, *coordinate_columns, "place.*")


def compute_zip_coordinates(geocodes: DataFrame) -> DataFrame:
    """Compute median coordinates per ZIP prefix, leaving city and state null.

    Cheaper than `collapse_geolocation` when only distances are needed. Omits prefixes with no coordinates.
    """
    city_state_columns = ("geolocation_city", "geolocation_state")
    centers = materialize(
        _compute_median_coordinates(
            materialize(geocodes.distinct().drop(*city_state_columns))
        )
    )
    return centers.withColumns(
        dict.fromkeys(city_state_columns, lit(None).cast("string"))
    )


def _compute_median_coordinates(
    points: DataFrame, deferred: bool = False, skewed: bool = True
) -> DataFrame:
    return percentiles(
        points,
        ZIP_PREFIX,
        first_digits=_COORDINATE_DIGITS,
        deferred=deferred,
        skewed=skewed,
        geolocation_lat=median("geolocation_lat"),
        geolocation_lng=median("geolocation_lng"),
    )
