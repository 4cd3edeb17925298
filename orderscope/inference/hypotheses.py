"""Samples and tests for four rank correlation hypotheses.

The tests show association, not causation. The Holm correction accounts for running four tests, but
not for the hypotheses having been suggested by the same data.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderscope.exploration.distances import distance_delivery, geo_pairs
from orderscope.frames import run_concurrently
from orderscope.inference.guards import SAMPLES
from orderscope.marketplace import Marketplace
from orderscope.operators.correlation import (
    ALPHA,
    Pair,
    clustered_spearman_test,
    spearman_test,
    spearman_tests,
    with_holm_correction,
)
from orderscope.operators.distributions import describe
from orderscope.operators.joins import require_unique
from orderscope.operators.profiling import fanout_profile, value_counts
from orderscope.operators.ranks import with_average_rank
from orderscope.operators.reshape import constant_rows, merge_aggregates, union_labelled
from orderscope.sources.scratch import materialize


def delivery_review(market: Marketplace, *details: str) -> DataFrame:
    """Return delivered orders with their lateness and review score. Fails on duplicate orders."""
    orders = market.delivered_orders("reviews", *details)
    return require_unique(
        orders.withColumnRenamed("avg_review_score", "avg_order_review_score"),
        "order_id",
    )


def installment_orders(market: Marketplace) -> DataFrame:
    """Return orders paid with one card payment. Fails on duplicate orders or missing values."""
    return SAMPLES["installment_orders"].checked(market)


@dataclass(frozen=True)
class Hypothesis:
    """A hypothesized monotonic relationship between two columns of a sample."""

    label: str
    source: Callable[[Marketplace], DataFrame]
    x: str
    y: str
    clustered_by_order: bool = False

    def rows(self, market: Marketplace, *extra_columns: str) -> DataFrame:
        """Select `x`, `y` and any `extra_columns`, dropping rows with missing values."""
        return self.source(market).select(self.x, self.y, *extra_columns).dropna()

    def sample(self, market: Marketplace, *extra_columns: str) -> DataFrame:
        """Materialize the result of `rows`, since ranking takes multiple passes."""
        return materialize(self.rows(market, *extra_columns))

    def test(self, market: Marketplace) -> DataFrame:
        """Return one row with at least `n`, `rho` and a two-sided, uncorrected `p_value`."""
        if self.clustered_by_order:
            pairs = self.sample(market, "order_id")
            return clustered_spearman_test(pairs, self.x, self.y, "order_id")
        return spearman_test(self.sample(market), self.x, self.y)


HYPOTHESES = {
    "delivery_review": Hypothesis(
        "Lateness is related to the review score",
        delivery_review,
        "delivery_deviation_days",
        "avg_order_review_score",
    ),
    # Order-seller pairs from the same order share a customer, so they are not independent.
    "distance_freight": Hypothesis(
        "Distance is related to freight",
        geo_pairs,
        "distance_km",
        "pair_freight_value",
        clustered_by_order=True,
    ),
    "distance_delivery": Hypothesis(
        "Distance is related to delivery time",
        distance_delivery,
        "max_seller_distance_km",
        "delivery_time_days",
    ),
    "installment_gmv": Hypothesis(
        "The number of installments is related to order value",
        installment_orders,
        "installments",
        "product_gmv",
    ),
}


def hypothesis_report(market: Marketplace, alpha: float = ALPHA) -> DataFrame:
    """Test all `HYPOTHESES` as one family, with the Holm correction at level `alpha`.

    The four samples are unioned into (test, x, y) rows so that they share a single ranking step.
    """

    def build_sample(hypothesis: Hypothesis) -> DataFrame:
        cluster = (
            col("order_id")
            if hypothesis.clustered_by_order
            else lit(None).cast("string")
        )
        values = (col(name).cast("double") for name in (hypothesis.x, hypothesis.y))
        return (
            hypothesis.rows(market, "order_id")
            .select(*values, cluster)
            .toDF("x", "y", "cluster")
        )

    samples = {
        name: build_sample(hypothesis) for name, hypothesis in HYPOTHESES.items()
    }
    combined_samples = materialize(union_labelled(samples, "test_id"))
    test_stats = clustered_spearman_test(
        combined_samples, "x", "y", "cluster", by=["test_id"]
    )
    # Default rows keep tests with empty samples in the report.
    default_rows = (
        {"test_id": name, "hypothesis": HYPOTHESES[name].label, "n": 0}
        for name in samples
    )
    results = test_stats.select("test_id", "n", "rho", "p_value")
    report = merge_aggregates(
        constant_rows(market.spark, default_rows), results, by=["test_id"]
    )
    return with_holm_correction(report, alpha)


def sample_summary(market: Marketplace) -> DataFrame:
    """Return sample size, clustering and descriptive statistics per sample and variable."""
    hypotheses = {
        hypothesis.source.__name__: hypothesis for hypothesis in HYPOTHESES.values()
    }

    def profile_sample(name: str) -> tuple[DataFrame, DataFrame]:
        hypothesis = hypotheses[name]
        sample = hypothesis.sample(market, "order_id")
        return describe(sample, [hypothesis.x, hypothesis.y]), fanout_profile(
            sample, "order_id"
        )

    profiles = run_concurrently(market.spark, hypotheses, profile_sample)
    variable_stats = union_labelled(
        {name: pair[0] for name, pair in profiles.items()}, "sample"
    )
    cluster_stats = union_labelled(
        {name: pair[1] for name, pair in profiles.items()}, "sample"
    )
    return variable_stats.join(cluster_stats, "sample").select(
        "sample",
        col("feature").alias("variable"),
        col("n").alias("sample_rows"),
        col("distinct_keys").alias("orders"),
        col("repeated_keys").alias("multi_row_orders"),
        *("mean", "std", "min", "p25", "p50", "p75", "max"),
    )


def pairs_per_order(market: Marketplace) -> DataFrame:
    """Count orders by number of order-seller pairs, the distance-freight test's cluster size."""
    sizes = value_counts(geo_pairs(market), "order_id").select(
        col("frequency").alias("pairs")
    )
    return value_counts(sizes, "pairs").withColumnRenamed("frequency", "orders")


def lateness_review_test_by_state(market: Marketplace) -> DataFrame:
    """Test lateness against review score per customer state, with uncorrected p-values."""
    hypothesis = HYPOTHESES["delivery_review"]
    variables = [hypothesis.x, hypothesis.y]
    orders = delivery_review(market, "customer").select("customer_state", *variables)
    sample = materialize(orders.dropna(subset=variables))
    return spearman_test(sample, *variables, by=["customer_state"])


def order_value_ranks(market: Marketplace) -> DataFrame:
    """Rank all delivered orders that have items by order value."""
    order_values = (
        market.delivered_orders("items").select("order_id", "product_value").dropna()
    )
    return with_average_rank(
        materialize(order_values.toDF("order_id", "product_gmv")), "product_gmv"
    )
