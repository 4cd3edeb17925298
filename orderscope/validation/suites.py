"""Run all report validation suites and summarize their results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from orderscope.frames import run_concurrently
from orderscope.operators.checks import (
    CHECK_VALUE_TYPE,
    FAIL,
    KNOWN_DATA_ISSUE,
    PASS,
    KnownIssue,
    run_checks,
)
from orderscope.operators.reshape import aggregate, union_labelled
from orderscope.sources.scratch import materialize
from orderscope.validation.customer_checks import customer_checks, geography_checks
from orderscope.validation.evidence import Evidence
from orderscope.validation.known_issues import RECORDED_ISSUES, known_data_issues
from orderscope.validation.order_checks import (
    delivery_checks,
    payment_checks,
    review_checks,
)
from orderscope.validation.sales_checks import sales_checks, seller_checks

ANOMALY_SUITE = "known_data_issues"
REPORT_SUITES = {
    "check_sales_reports": sales_checks,
    "check_customer_reports": customer_checks,
    "check_geography_reports": geography_checks,
    "check_seller_reports": seller_checks,
    "check_payment_reports": payment_checks,
    "check_delivery_reports": delivery_checks,
    "check_review_reports": review_checks,
}


def run_all_suites(
    evidence: Evidence, known_issues: Mapping[str, KnownIssue] = RECORDED_ISSUES
) -> DataFrame:
    """Run every suite and return the results in one schema, with expected anomaly counts of 0."""

    def run_suite(suite: str) -> DataFrame:
        if suite != ANOMALY_SUITE:
            return run_checks(REPORT_SUITES[suite](evidence), known_issues)
        anomaly_count = col("anomalies").cast(CHECK_VALUE_TYPE)
        return known_data_issues(evidence.market, known_issues).select(
            "check_name",
            lit(0).cast(CHECK_VALUE_TYPE).alias("expected_value"),
            anomaly_count.alias("actual_value"),
            anomaly_count.alias("difference"),
            "affected_payment_value",
            "status",
        )

    suites = [ANOMALY_SUITE, *REPORT_SUITES]
    results = run_concurrently(
        evidence.market.spark, suites, lambda suite: materialize(run_suite(suite))
    )
    return union_labelled(results, "suite")


def summarize_suites(results_df: DataFrame) -> DataFrame:
    """Count the total, passed, known-issue and failed checks for each suite."""
    status = col("status")
    return aggregate(
        results_df,
        "suite",
        checks=count("*"),
        passed=count_if(status == PASS),
        known_issues=count_if(status == KNOWN_DATA_ISSUE),
        failed=count_if(status == FAIL),
    )
