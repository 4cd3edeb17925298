"""Customer satisfaction reports. Orders with multiple reviews count once, using the mean score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull

from orderscope.functions import rules
from orderscope.functions.numbers import (
    exact_mean,
    percent,
    round_half_up,
    percent_of_total,
)
from orderscope.marketplace import Marketplace
from orderscope.operators.percentiles import median, summarize
from orderscope.operators.reshape import aggregate, label_sort_key
from orderscope.sources.scratch import materialize


def _review_measures() -> dict[str, Column]:
    """Return aggregate expressions over order facts; each report selects the ones it needs."""
    score = col("avg_review_score")
    reviewed_count = count(score)
    positive_count = count_if(rules.is_positive(score))
    negative_count = count_if(rules.is_negative(score))
    commented_count = count_if("has_comment")
    return {
        "delivered_orders": count("*"),
        "reviewed_orders": reviewed_count,
        "order_review_coverage": percent(reviewed_count, count("*")),
        "avg_order_review_score": round_half_up(avg(score)),
        "positive_review_orders": positive_count,
        "positive_review_rate": percent(positive_count, reviewed_count),
        "negative_review_orders": negative_count,
        "negative_review_rate": percent(negative_count, reviewed_count),
        "orders_with_comment": commented_count,
        "review_comment_rate": percent(commented_count, reviewed_count),
    }


def _reviewed_orders(market: Marketplace) -> DataFrame:
    return market.delivered_orders("reviews").filter(isnotnull("avg_review_score"))


def review_metrics(market: Marketplace) -> DataFrame:
    """Summarize review coverage, scores and comments. Rates are percentages of reviewed orders."""
    orders = market.delivered_orders("reviews").select(
        "avg_review_score", "has_comment"
    )
    metrics = summarize(
        materialize(orders), **_review_measures(), middle=median("avg_review_score")
    )
    return metrics.select(
        "delivered_orders",
        "reviewed_orders",
        "order_review_coverage",
        "avg_order_review_score",
        round_half_up("middle").alias("median_order_review_score"),
        "positive_review_orders",
        "positive_review_rate",
        "negative_review_orders",
        "negative_review_rate",
        "orders_with_comment",
        "review_comment_rate",
    )


def satisfaction_distribution(market: Marketplace) -> DataFrame:
    """Return order counts and comment rates by satisfaction group (positive, mixed, negative)."""
    group = rules.satisfaction_group(col("avg_review_score")).alias(
        "satisfaction_group"
    )
    report = aggregate(_reviewed_orders(market), group, **_review_measures()).select(
        "satisfaction_group",
        "reviewed_orders",
        percent_of_total("reviewed_orders").alias("reviewed_order_share"),
        "avg_order_review_score",
        "orders_with_comment",
        "review_comment_rate",
    )
    return report.orderBy(
        label_sort_key(rules.SATISFACTION_GROUPS, "satisfaction_group")
    )


def monthly_review_metrics(market: Marketplace) -> DataFrame:
    """Return the `monthly_reviews` metrics along with their underlying counts."""
    return aggregate(market.delivered_orders("reviews"), "month", **_review_measures())


def monthly_reviews(market: Marketplace) -> DataFrame:
    """Return review coverage and satisfaction by purchase month, regardless of review date."""
    report = monthly_review_metrics(market).select(
        "month",
        "delivered_orders",
        "reviewed_orders",
        "order_review_coverage",
        "avg_order_review_score",
        "positive_review_rate",
        "negative_review_rate",
    )
    return report.orderBy("month")


def reviews_by_timeliness(market: Marketplace) -> DataFrame:
    """Return review metrics by delivery timeliness group."""
    deviation = col("delivery_deviation_days")
    metrics = aggregate(
        _reviewed_orders(market).filter(deviation.isNotNull()),
        rules.timeliness_group(deviation).alias("delivery_group"),
        **_review_measures(),
        avg_delivery_deviation_days=exact_mean(deviation),
    )
    return metrics.select(
        "delivery_group",
        "reviewed_orders",
        "avg_delivery_deviation_days",
        "avg_order_review_score",
        "positive_review_rate",
        "negative_review_rate",
    ).orderBy(label_sort_key(rules.TIMELINESS_GROUPS, "delivery_group"))
