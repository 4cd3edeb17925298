"""Marketplace business rules, shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, when

from orderscope.functions.conditions import is_true
from orderscope.functions.times import (
    SECONDS_PER_DAY,
    calendar_days_between,
    month_start,
    seconds_between,
)

# Values of order_status and payment_type that the rules depend on.
DELIVERED = "delivered"
CANCELED = "canceled"
UNAVAILABLE = "unavailable"
CREDIT_CARD = "credit_card"

# Report labels, in display order.
TIMELINESS_GROUPS = (
    "early",
    "on estimated date",
    "1-3 days late",
    "4-7 days late",
    "8+ days late",
)
SATISFACTION_GROUPS = ("negative", "neutral/mixed", "positive")

# Inclusive upper bound on the deviation in days for each timeliness group except the last.
TIMELINESS_LIMITS = (-1, 0, 3, 7)

MAX_NEGATIVE_SCORE = 2
MIN_POSITIVE_SCORE = 4


def is_delivered() -> Column:
    return col("order_status") == DELIVERED


def is_canceled() -> Column:
    return col("order_status") == CANCELED


def is_abandoned() -> Column:
    """Check whether the order is canceled or unavailable, and so will not be fulfilled."""
    return col("order_status").isin(CANCELED, UNAVAILABLE)


def purchase_month() -> Column:
    """Return the purchase month, which delivery and review reports also use to group orders."""
    return month_start("order_purchase_timestamp")


def delivery_seconds() -> Column:
    """Return seconds from purchase to delivery, or null if undelivered or a date is missing."""
    elapsed = seconds_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    return when(is_delivered(), elapsed)


def delivery_time_days() -> Column:
    return delivery_seconds() / SECONDS_PER_DAY


def delivery_deviation_days() -> Column:
    """Return calendar days past the estimated date, or null if undelivered or a date is missing."""
    days = calendar_days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )
    return when(is_delivered(), days)


def is_late() -> Column:
    """Check whether delivery was after the estimated date. Any time on that date is on time."""
    return delivery_deviation_days() > 0


def timeliness_group(deviation_days: Column) -> Column:
    """Map a delivery deviation to one of `TIMELINESS_GROUPS`, preserving nulls."""
    group = when(deviation_days > TIMELINESS_LIMITS[-1], TIMELINESS_GROUPS[-1])
    for upper_bound, label in zip(TIMELINESS_LIMITS, TIMELINESS_GROUPS):
        group = group.when(deviation_days <= upper_bound, label)
    return group


def is_negative(score: Column) -> Column:
    return score <= MAX_NEGATIVE_SCORE


def is_positive(score: Column) -> Column:
    return score >= MIN_POSITIVE_SCORE


def satisfaction_group(score: Column) -> Column:
    """Map a review score to one of `SATISFACTION_GROUPS`, preserving nulls."""
    negative, mixed, positive = SATISFACTION_GROUPS
    return (
        when(is_negative(score), negative)
        .when(is_positive(score), positive)
        .when(score.isNotNull(), mixed)
    )


def has_comment() -> Column:
    """Check whether the review message is non-empty after trimming spaces. Titles are ignored."""
    return is_true(trim("review_comment_message") != "")


def category_label(fallback: str = "unknown") -> Column:
    """Return the English category name, falling back to the original name, then `fallback`."""
    return coalesce(
        "product_category_name_english", "product_category_name", lit(fallback)
    )


def is_card_payment() -> Column:
    return col("payment_type") == CREDIT_CARD


def has_valid_installments() -> Column:
    """Check for a card payment with a positive installment count, as installment analyses need."""
    return is_card_payment() & (col("payment_installments") > 0)


def has_invalid_installments() -> Column:
    """Check for a card payment whose installment count is null or not positive."""
    return is_card_payment() & ~is_true(col("payment_installments") > 0)
