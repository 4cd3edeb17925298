"""Distributions, outliers and correlations of delivered orders. Results are not rounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log1p, split, try_divide, when

from orderscope.exploration import settings
from orderscope.facts import join_parent
from orderscope.functions import rules
from orderscope.functions.numbers import CENTS_PER_UNIT, to_cents
from orderscope.functions.times import SECONDS_PER_DAY
from orderscope.marketplace import Marketplace
from orderscope.marts.dashboard import single_card_orders
from orderscope.operators import correlation, distributions
from orderscope.operators.joins import require_unique
from orderscope.operators.percentiles import median, summarize
from orderscope.operators.profiling import value_counts
from orderscope.operators.reshape import aggregate, explode_rows, merge_aggregates
from orderscope.sources.scratch import materialize

VALUE_FEATURES = ("items_count", "product_gmv", "freight_value", "freight_to_gmv_ratio")
TIMING_FEATURES = ("delivery_time_days", "delivery_deviation_days")

# High-cardinality features come first: joining their ranks back may require a shuffle,
# which is cheaper while the rows are still narrow.
CORRELATED_FEATURES = (
    "delivery_time_days",
    "product_gmv",
    "freight_value",
    "delivery_deviation_days",
    "items_count",
    "avg_order_review_score",
)

# Maps each histogram feature to the percentile bounds of its trimmed variant.
HISTOGRAM_BOUNDS = {
    "product_gmv": settings.UPPER_TRIM_QUANTILES,
    "freight_value": settings.UPPER_TRIM_QUANTILES,
    "freight_to_gmv_ratio": settings.UPPER_TRIM_QUANTILES,
    "delivery_time_days": settings.UPPER_TRIM_QUANTILES,
    "delivery_deviation_days": settings.TWO_SIDED_TRIM_QUANTILES,
}


def _select_features(market: Marketplace, *columns: str) -> DataFrame:
    """Select columns from delivered orders that have a customer, with amounts cast to double."""
    reviews = ["reviews"] if "avg_order_review_score" in columns else []
    gmv = col("product_value").cast("double")
    freight = col("freight_value").cast("double")
    orders = market.delivered_orders("customer", "items", *reviews).withColumns(
        {
            "product_gmv": gmv,
            "freight_value": freight,
            "freight_to_gmv_ratio": try_divide(freight, gmv),
        }
    )
    return orders.withColumnRenamed(
        "avg_review_score", "avg_order_review_score"
    ).select(*columns)


def order_features(market: Marketplace) -> DataFrame:
    """Build the feature table with one row per delivered order. Fails on duplicate orders."""
    features = _select_features(
        market,
        "order_id",
        "customer_state",
        "items_count",
        "product_gmv",
        "freight_value",
        "avg_order_review_score",
        *TIMING_FEATURES,
        "freight_to_gmv_ratio",
    )
    return require_unique(features, "order_id")


def feature_distributions(market: Marketplace) -> DataFrame:
    """Compute summary statistics, skewness and upper-tail counts for order size, value and freight."""
    features = materialize(_select_features(market, *VALUE_FEATURES))
    summary = materialize(
        distributions.describe(features, VALUE_FEATURES, settings.PERCENTILES)
    )
    cutoffs = dict(summary.select("feature", "p99").collect())
    tail_counts = distributions.tail_counts(features, cutoffs).toDF(
        "feature", "above_p99"
    )
    return merge_aggregates(summary, tail_counts, by=["feature"])


def feature_histograms(
    market: Marketplace, bins: int = settings.HISTOGRAM_BINS
) -> DataFrame:
    """Compute two histograms per feature: "all" uses every value, "trimmed" excludes long tails."""
    features = materialize(_select_features(market, *HISTOGRAM_BOUNDS))
    series = {}
    for feature, within_bounds in distributions.within_percentiles(
        features, HISTOGRAM_BOUNDS
    ).items():
        series[f"{feature} all"] = col(feature)
        series[f"{feature} trimmed"] = when(within_bounds, col(feature))
    name_parts = split("series", " ")
    return distributions.histograms(features, series, bins).select(
        name_parts[0].alias("feature"),
        name_parts[1].alias("variant"),
        "bin",
        "bin_low",
        "bin_high",
        col("rows").alias("orders"),
    )


def items_per_order(market: Marketplace) -> DataFrame:
    """Count orders by number of items."""
    return value_counts(_select_features(market, "items_count"), "items_count")


def trim_order_outliers(market: Marketplace) -> DataFrame:
    """Keep orders within the 99th percentile of both GMV and freight-to-GMV ratio."""
    bounds = dict.fromkeys(
        ["product_gmv", "freight_to_gmv_ratio"], settings.UPPER_TRIM_QUANTILES
    )
    return distributions.trim_to_percentiles(
        materialize(_select_features(market, "order_id", *bounds)), bounds
    )


def extreme_orders(
    market: Marketplace, count: int = settings.EXTREME_ROWS
) -> DataFrame:
    """Return the top `count` orders for each feature, to check for data errors."""
    rank_columns = (*VALUE_FEATURES, *TIMING_FEATURES)
    features = _select_features(
        market, "order_id", "customer_state", "avg_order_review_score", *rank_columns
    )
    return distributions.top_rows_per_column(
        materialize(features), rank_columns, ["order_id"], count
    ).select(
        "feature",
        "position",
        "order_id",
        "value",
        "customer_state",
        "product_gmv",
        "freight_value",
        "avg_order_review_score",
    )


def box_statistics(market: Marketplace) -> DataFrame:
    """Compute box plot statistics for GMV (overall and by installments) and delivery by review score.

    Orders with a fractional average score are excluded from the score groups. Amounts are compared in
    cents and durations in seconds, so a value exactly on a fence is never misclassified as an outlier.
    """
    score = col("avg_review_score")
    installments = col("card_installments")
    integer_score = when(score.isin(1, 2, 3, 4, 5), score.cast("int"))
    is_charted = installments <= settings.MAX_CHARTED_INSTALLMENTS
    single_payment_installments = when(
        (col("payment_records_count") == 1) & is_charted, installments
    )
    charts = {
        "gmv": (lit(0), to_cents("product_value"), CENTS_PER_UNIT),
        "gmv_by_installments": (
            single_payment_installments,
            to_cents("product_value"),
            CENTS_PER_UNIT,
        ),
        "delivery_time_by_score": (
            integer_score,
            rules.delivery_seconds(),
            SECONDS_PER_DAY,
        ),
        "deviation_by_score": (integer_score, col("delivery_deviation_days"), 1),
    }
    values = market.delivered_orders("customer", "items", "payments", "reviews").select(
        explode_rows(
            {
                "chart": chart,
                "group_value": group,
                "unit": unit,
                "value": value.cast("double"),
            }
            for chart, (group, value, unit) in charts.items()
        )
    )
    box_stats = distributions.box_statistics(
        materialize(values.dropna()), "value", ["chart", "group_value", "unit"]
    )
    scaled_columns = ("q1", "median", "q3", "whisker_low", "whisker_high")
    return box_stats.withColumns(
        {name: col(name) / col("unit") for name in scaled_columns}
    ).drop("unit")


def gmv_outliers(market: Marketplace) -> DataFrame:
    """Return orders whose GMV falls outside the box plot fences."""
    orders = market.delivered_orders("customer", "items")
    values = orders.select(
        "order_id", to_cents("product_value").cast("double").alias("product_gmv")
    )
    outliers = distributions.box_outliers(materialize(values), "product_gmv")
    amount_columns = ("product_gmv", "lower_fence", "upper_fence")
    return outliers.withColumns(
        {name: col(name) / CENTS_PER_UNIT for name in amount_columns}
    )


def scatter_sample(
    market: Marketplace,
    size: int = settings.SAMPLE_ROWS,
    seed: int = settings.SAMPLE_SEED,
) -> DataFrame:
    """Return a deterministic sample of orders for plotting freight vs. GMV on linear and log scales."""
    features = _select_features(market, "order_id", "product_gmv", "freight_value")
    return distributions.sample_rows(features, ["order_id"], size, seed).withColumns(
        {
            "log_product_gmv": log1p("product_gmv"),
            "log_freight_value": log1p("freight_value"),
        }
    )


def freight_ratio_sample(
    market: Marketplace,
    size: int = settings.SAMPLE_ROWS,
    seed: int = settings.SAMPLE_SEED,
) -> DataFrame:
    """Return a deterministic, outlier-trimmed sample of orders for plotting freight ratio vs. GMV."""
    return distributions.sample_rows(
        trim_order_outliers(market), ["order_id"], size, seed
    )


def spearman_matrix(market: Marketplace) -> DataFrame:
    """Compute rank correlations between order size, value, freight, delivery timing and review score."""
    features = materialize(_select_features(market, *CORRELATED_FEATURES))
    return correlation.spearman_matrix(features, CORRELATED_FEATURES)


def comments_by_score(market: Marketplace) -> DataFrame:
    """Compute the comment rate by review score, counting individual reviews rather than orders."""
    reviews = market.tables["reviews"].withColumn("commented", rules.has_comment())
    delivered_orders = market.delivered_orders()
    comment_count = count_if("commented")
    return aggregate(
        join_parent(
            market.tables,
            "reviews",
            delivered_orders,
            "order_id",
            "left_semi",
            rows=reviews,
        ),
        "review_score",
        reviews_count=F.count("*"),
        comments_count=comment_count,
        comment_rate=100 * comment_count / F.count("*"),
    )


def _get_installment_orders(market: Marketplace) -> DataFrame:
    return materialize(
        single_card_orders(market, "customer").select("installments", "product_gmv")
    )


def installment_value_summary(market: Marketplace) -> DataFrame:
    """Compute order count and median GMV by installments for orders with a single card payment."""
    return summarize(
        _get_installment_orders(market),
        "installments",
        orders=F.count("*"),
        median_product_gmv=median("product_gmv"),
    )


def installment_value_correlation(market: Marketplace) -> DataFrame:
    """Compute the rank correlation of installments and GMV for orders with a single card payment."""
    pairs = {"installment_gmv": correlation.Pair("installments", "product_gmv")}
    correlations = correlation.rank_correlations(_get_installment_orders(market), pairs)
    return correlations.select("pair", "n", "rho")
