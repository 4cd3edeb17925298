"""Logistic regression of negative reviews on lateness, delivery time and order size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, zeroifnull

from orderscope.functions import rules
from orderscope.functions.conditions import is_true
from orderscope.marketplace import Marketplace
from orderscope.operators.logistic import fit_logistic, outcome_counts
from orderscope.operators.reshape import aggregate_to_rows
from orderscope.sources.scratch import materialize

FEATURES = ("is_late", "delivery_time_days", "multi_item")
TERMS = ("intercept", *FEATURES)


def negative_review_odds(market: Marketplace) -> DataFrame:
    """Fit a logistic regression on delivered orders that have delivery dates and a review.

    Returns one row per term. An odds ratio of 2 for `is_late` means that a late delivery doubles
    the odds of a negative review, holding delivery time constant. Coefficients are null if they
    cannot be estimated from the data.
    """
    orders = market.delivered_orders("items", "reviews").select(
        "is_late",
        "delivery_time_days",
        is_true(col("items_count") > 1).alias("multi_item"),
        rules.is_negative(col("avg_review_score")).alias("is_negative"),
    )
    counts = materialize(outcome_counts(orders.dropna(), FEATURES, "is_negative"))
    coefficients = fit_logistic(counts, FEATURES) or [None] * len(TERMS)
    sample_size = zeroifnull(F.sum("trials"))
    estimates = (
        {"term": term, "n": sample_size, "coefficient": lit(coefficient).cast("double")}
        for term, coefficient in zip(TERMS, coefficients)
    )
    return aggregate_to_rows(counts, estimates).withColumn(
        "odds_ratio", exp("coefficient")
    )
