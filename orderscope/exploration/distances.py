"""Shipping distances for delivered orders with valid customer and seller geolocation.

Distances are great-circle distances between ZIP prefixes, not route lengths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when, zeroifnull

from orderscope.exploration import settings
from orderscope.frames import run_concurrently
from orderscope.marketplace import Marketplace
from orderscope.marts.dashboard import order_distances
from orderscope.operators import distributions
from orderscope.operators.correlation import Pair, rank_correlations
from orderscope.operators.joins import join_one_to_one, require_unique
from orderscope.operators.reshape import aggregate, union_all
from orderscope.sources.scratch import materialize

PAIR_KEY = ("order_id", "seller_id")

# Maps each column correlated with distance to its relationship label.
RELATIONSHIPS = {
    "pair_freight_value": "distance_freight",
    "delivery_time_days": "distance_delivery_time",
    "delivery_deviation_days": "distance_delivery_deviation",
}


def _get_valid_shipments(market: Marketplace) -> DataFrame:
    return market.delivered_shipments("location").filter("has_valid_geolocation")


def geo_pairs(market: Marketplace) -> DataFrame:
    """Return distance and freight for each order-seller pair. Fails on duplicate pairs."""
    pairs = _get_valid_shipments(market).select(
        *PAIR_KEY,
        "customer_state",
        "seller_state",
        col("freight_value").cast("double").alias("pair_freight_value"),
        "distance_km",
    )
    return require_unique(pairs, *PAIR_KEY)


def farthest_pairs(
    market: Marketplace, count: int = settings.EXTREME_ROWS
) -> DataFrame:
    """Return the longest-distance shipments with their coordinates, for sanity checking."""
    pairs = _get_valid_shipments(market).select(
        *PAIR_KEY,
        "customer_state",
        "seller_state",
        "customer_lat",
        "customer_lng",
        "seller_lat",
        "seller_lng",
        "distance_km",
    )
    return distributions.largest(pairs, "distance_km", PAIR_KEY, count)


def geo_sample_coverage(market: Marketplace) -> DataFrame:
    """Report how many order-seller pairs and complete orders pass the geolocation filter."""
    total_pairs = zeroifnull(F.sum("seller_pairs_count"))
    valid_pairs = zeroifnull(F.sum("valid_geo_pairs_count"))
    total_orders = F.count("*")
    geolocated_orders = count_if("has_complete_geolocation")
    return aggregate(
        order_distances(market.delivered_shipments("location")),
        all_order_seller_pairs=total_pairs,
        valid_geo_pairs=valid_pairs,
        excluded_pairs=total_pairs - valid_pairs,
        pair_coverage_pct=try_divide(100 * valid_pairs, total_pairs),
        orders_with_seller_pairs=total_orders,
        orders_with_complete_geo=geolocated_orders,
        excluded_orders=total_orders - geolocated_orders,
        order_coverage_pct=try_divide(100 * geolocated_orders, total_orders),
    )


def distance_distribution(market: Marketplace) -> DataFrame:
    """Compute summary statistics and percentiles of order-seller distances."""
    distances = materialize(_get_valid_shipments(market).select("distance_km"))
    return distributions.describe(distances, ["distance_km"], settings.PERCENTILES)


def get_max_seller_distances(market: Marketplace) -> DataFrame:
    """Return the distance to the farthest seller for each delivered, fully geolocated order."""
    distances = order_distances(market.delivered_shipments("location"))
    return distances.filter("has_complete_geolocation").select(
        "order_id", "max_seller_distance_km"
    )


def get_delivery_timing(market: Marketplace) -> DataFrame:
    """Return each delivered order's delivery time and deviation from the estimated delivery date."""
    columns = "order_id", "delivery_time_days", "delivery_deviation_days"
    return market.delivered_orders().select(*columns)


def distance_delivery(market: Marketplace) -> DataFrame:
    """Join each fully geolocated order's maximum seller distance to its delivery timing.

    The maximum distance is used because an order is complete only when its last parcel arrives.
    """
    return join_one_to_one(
        get_max_seller_distances(market), get_delivery_timing(market), "order_id"
    )


def _trim_and_sample(
    df: DataFrame, key_columns: tuple[str, ...], *value_columns: str
) -> DataFrame:
    points = materialize(df.select(*key_columns, *value_columns))
    trimmed = distributions.trim_to_percentiles(
        points, dict.fromkeys(value_columns, settings.UPPER_TRIM_QUANTILES)
    )
    return distributions.sample_rows(
        trimmed, key_columns, settings.SAMPLE_ROWS, settings.SAMPLE_SEED
    )


def distance_freight_sample(market: Marketplace) -> DataFrame:
    """Return a deterministic, outlier-trimmed sample of pairs for plotting freight vs. distance."""
    return _trim_and_sample(
        geo_pairs(market), PAIR_KEY, "distance_km", "pair_freight_value"
    )


def distance_delivery_sample(market: Marketplace) -> DataFrame:
    """Return a deterministic, outlier-trimmed sample of orders for plotting delivery time vs. distance."""
    return _trim_and_sample(
        distance_delivery(market),
        ("order_id",),
        "max_seller_distance_km",
        "delivery_time_days",
    )


def correlation_sensitivity(market: Marketplace) -> DataFrame:
    """Compute rank correlations with distance, both including and excluding the top 1% of distances.

    Similar results indicate that the relationship is not driven by a few long-distance outliers.
    """
    builders = {"distance_km": geo_pairs, "max_seller_distance_km": distance_delivery}
    results = run_concurrently(
        market.spark,
        builders,
        lambda column: _compute_outlier_sensitivity(builders[column](market), column),
    )
    return union_all(results.values())


def _compute_outlier_sensitivity(df: DataFrame, distance_column: str) -> DataFrame:
    outcomes = [column for column in df.columns if column in RELATIONSHIPS]
    observations = materialize(df.select(distance_column, *outcomes))
    within_bounds = distributions.within_percentiles(
        observations, {distance_column: settings.UPPER_TRIM_QUANTILES}
    )
    pairs = {}
    for outcome in outcomes:
        pairs[f"all_{outcome}"] = Pair(distance_column, outcome)
        pairs[f"near_{outcome}"] = Pair(
            distance_column, outcome, within_bounds[distance_column]
        )
    is_trimmed = col("pair").startswith("near_")
    return aggregate(
        rank_correlations(observations, pairs).replace(RELATIONSHIPS, subset="y"),
        col("y").alias("relationship"),
        all_data=F.max(when(~is_trimmed, col("rho"))),
        without_top_1pct_distance=F.max(when(is_trimmed, col("rho"))),
    )
