"""Customer frequency, value and retention reports. Only delivered orders count as purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    element_at,
    explode,
    first,
    least,
    lit,
)

from orderscope.functions.numbers import (
    to_cents,
    exact_mean,
    from_cents,
    percent,
    percent_of_total,
)
from orderscope.functions.times import calendar_days_between, calendar_months_between
from orderscope.marketplace import Marketplace
from orderscope.operators.percentiles import median, summarize
from orderscope.operators.reshape import aggregate, fill_missing_months
from orderscope.sources.scratch import materialize

# Labels for buyers with one, two, three, and four or more orders.
FREQUENCY_GROUPS = ("1 order", "2 orders", "3 orders", "4+ orders")


def purchase_frequency(market: Marketplace) -> DataFrame:
    """Count buyers with one, two, three, and four or more orders."""
    index = least("orders", lit(len(FREQUENCY_GROUPS))).cast("int")
    label = element_at(lit(list(FREQUENCY_GROUPS)), index).alias("order_frequency")
    buyer_counts = aggregate(market.buyers(), label, customers=count("*"))
    report = buyer_counts.withColumn("customer_share", percent_of_total("customers"))
    return report.orderBy("order_frequency")


def customer_value(market: Marketplace) -> DataFrame:
    """Return mean and median customer value metrics.

    Buyers without items or payments are excluded from the corresponding metrics.
    """
    buyers = market.buyers("items", "payments").select(
        "orders", "items_count", "product_value", "total_payment_value"
    )
    report = summarize(
        materialize(buyers).withColumn("gmv_cents", to_cents("product_value")),
        customers=count("*"),
        median_orders_per_customer=median("orders"),
        avg_items_per_customer=exact_mean("items_count"),
        avg_customer_gmv=exact_mean("product_value"),
        median_customer_gmv=median("gmv_cents"),
        avg_customer_payment_value=exact_mean("total_payment_value"),
    )
    return report.withColumn("median_customer_gmv", from_cents("median_customer_gmv"))


def buyer_months(market: Marketplace) -> DataFrame:
    """Return one row per buyer and purchase month, with their first month as `cohort_month`."""
    return market.buyers().select(
        "customer_unique_id",
        array_min("active_months").alias("cohort_month"),
        explode("active_months").alias("month"),
    )


def new_vs_returning(market: Marketplace) -> DataFrame:
    """Split monthly active buyers into new and returning buyers."""
    monthly_counts = aggregate(
        buyer_months(market),
        "month",
        monthly_active_buyers=count("*"),
        new_buyers=count_if(col("month") == col("cohort_month")),
        returning_buyers=count_if(col("month") > col("cohort_month")),
    )
    shares = {
        "new_buyer_share": percent("new_buyers", "monthly_active_buyers"),
        "returning_buyer_share": percent("returning_buyers", "monthly_active_buyers"),
    }
    return monthly_counts.withColumns(shares).orderBy("month")


def cohort_retention(market: Marketplace) -> DataFrame:
    """Return the retention rate of each monthly cohort in each subsequent month.

    Elapsed months with no purchases are zero-filled. Months after the last observed month are
    omitted so that recent cohorts do not appear to have churned.
    """
    activity = aggregate(
        buyer_months(market), "cohort_month", "month", active_customers=count("*")
    ).withColumn("last_month", F.max("month").over(Window.partitionBy()))
    grid = fill_missing_months(
        activity, "month", ["active_customers"], ["cohort_month"], "last_month"
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return grid.select(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("month_number"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent("active_customers", cohort_size).alias("retention_rate"),
    ).orderBy("cohort_month", "month_number")


def rfm_values(market: Marketplace) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each buyer.

    Recency is relative to the day after the latest purchase in the data rather than the current
    date, so the result does not depend on the run date.
    """
    buyers = materialize(
        market.buyers("items").select(
            "customer_unique_id", "last_purchase", "orders", "product_value"
        )
    )
    latest_purchase = buyers.agg(F.max("last_purchase")).scalar()
    return buyers.select(
        "customer_unique_id",
        (calendar_days_between("last_purchase", latest_purchase) + 1).alias(
            "recency_days"
        ),
        col("orders").alias("frequency"),
        col("product_value").alias("monetary"),
    )


def buyer_rfm(market: Marketplace) -> DataFrame:
    """Return `rfm_values` by descending monetary value, with nulls (buyers with no items) first."""
    sort_keys = [desc_nulls_first("monetary"), desc("frequency"), "customer_unique_id"]
    return rfm_values(market).orderBy(*sort_keys)
