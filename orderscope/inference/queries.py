"""Entry points that run each statistical test on a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderscope.inference import guards, hypotheses
from orderscope.inference.hypotheses import HYPOTHESES
from orderscope.marketplace import Marketplace


def hypothesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test all four hypotheses as one family."""
    market = Marketplace.from_folder(spark, data_dir).sharing(shipments=["location"])
    return hypotheses.hypothesis_report(market)


def sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, clustering and distribution of the four test samples."""
    market = Marketplace.from_folder(spark, data_dir).sharing(shipments=["location"])
    return hypotheses.sample_summary(market)


def guard_analysis_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each analysis sample has unique keys and no nulls in required columns."""
    market = Marketplace.from_folder(spark, data_dir).sharing(shipments=["location"])
    return guards.build_sample_validation_report(market)


def lateness_review_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether later deliveries are associated with lower review scores."""
    return HYPOTHESES["delivery_review"].test(Marketplace.from_folder(spark, data_dir))


def distance_freight_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether distance correlates with freight cost, clustering shipments by order.

    `rho` is null with fewer than two orders, since a single cluster cannot support an estimate.
    """
    result = HYPOTHESES["distance_freight"].test(
        Marketplace.from_folder(spark, data_dir)
    )
    return result.withColumn("rho", when(col("clusters") > 1, col("rho")))


def distance_delivery_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether seller distance correlates with delivery time."""
    return HYPOTHESES["distance_delivery"].test(
        Marketplace.from_folder(spark, data_dir)
    )


def installment_gmv_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether order value correlates with the number of installments."""
    return HYPOTHESES["installment_gmv"].test(Marketplace.from_folder(spark, data_dir))


def lateness_review_test_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether later deliveries are associated with lower review scores in each state."""
    return hypotheses.lateness_review_test_by_state(
        Marketplace.from_folder(spark, data_dir)
    )


def pairs_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their number of sellers with valid geolocation."""
    return hypotheses.pairs_per_order(Marketplace.from_folder(spark, data_dir))


def average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order's rank by value, with ties averaged, and standardized rank."""
    return hypotheses.order_value_ranks(Marketplace.from_folder(spark, data_dir))
