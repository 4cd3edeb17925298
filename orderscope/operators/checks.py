"""Reconciliation checks that are declared individually and evaluated in a batch.

Each DataFrame is aggregated once, regardless of how many checks use it. Failed checks are reported
as result rows instead of raising, so a single run shows all failures.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from orderscope.functions.conditions import any_of
from orderscope.operators.profiling import duplicate_rows, find_duplicate_candidates
from orderscope.operators.reshape import aggregate, explode_rows, merge_aggregates

PASS = "PASS"
FAIL = "FAIL"
KNOWN_DATA_ISSUE = "KNOWN_DATA_ISSUE"

CHECK_VALUE_TYPE = "decimal(24,6)"


@dataclass(frozen=True, eq=False)
class Metric:
    """A scalar aggregate over a DataFrame."""

    frame: DataFrame
    value: Column


@dataclass(frozen=True)
class Check:
    """Two metrics that must be equal. `as_gap` reports their absolute difference against 0."""

    expected: Metric
    actual: Metric
    as_gap: bool = False


@dataclass(frozen=True)
class KnownIssue:
    """The expected count and optional amount of an investigated and accepted data issue."""

    count: int
    amount: Decimal | None = None


def total(df: DataFrame, column: Column | str) -> Metric:
    return Metric(df, F.sum(column))


def count(df: DataFrame, where: Column | str | None = None) -> Metric:
    return Metric(df, F.count("*") if where is None else count_if(where))


def equals(expected: int, actual: Metric) -> Check:
    return Check(Metric(actual.frame, lit(expected)), actual)


def expect_no_rows(df: DataFrame, condition: Column) -> Check:
    """Build a check that the number of rows matching `condition` is 0."""
    return equals(0, count(df, condition))


def expect_true(df: DataFrame, condition: Column) -> Check:
    """Build a check that reports 0 if an aggregate condition is true and 1 otherwise."""
    return equals(0, Metric(df, when(condition, 0).otherwise(1)))


def unique(df: DataFrame, *key: str) -> Check:
    """Build a check that row count equals distinct key count. Duplicates are counted eagerly."""
    (duplicate_count,) = duplicate_rows(
        find_duplicate_candidates(df.select(*key), key)
    ).first()
    return Check(count(df), Metric(df, F.count("*") - duplicate_count))


def expect_shares_sum_to_100(df: DataFrame, amount: str) -> Check:
    """Build a check that the rows' unrounded percentages of the total `amount` sum to 100."""
    grand_total = df.agg(F.sum(amount).cast("double")).scalar()
    shares = df.select(
        try_divide(col(amount).cast("double") * 100, grand_total).alias("share")
    )
    return equals(100, total(shares, "share"))


def measure(metrics: Mapping[str, Metric]) -> DataFrame:
    """Return a single row with one column per metric."""
    aggs_by_df: dict[DataFrame, dict[str, Column]] = defaultdict(dict)
    for name, metric in metrics.items():
        aggs_by_df[metric.frame][name] = metric.value
    return merge_aggregates(*(aggregate(df, **aggs) for df, aggs in aggs_by_df.items()))


def run_checks(
    checks: Mapping[str, Check], known_issues: Mapping[str, KnownIssue] | None = None
) -> DataFrame:
    """Return one row per check with its expected and actual values, difference and status.

    A check fails on a null value, or on a nonzero difference that does not match `known_issues`.
    """
    metrics, rows = {}, []
    for name, check in checks.items():
        check_metrics = {
            f"{name}_expected": check.expected,
            f"{name}_actual": check.actual,
        }
        metrics.update(check_metrics)
        expected, actual = map(col, check_metrics)
        if check.as_gap:
            expected, actual = lit(0), F.abs(expected - actual)
        rows.append(
            {
                "check_name": name,
                "expected_value": expected.cast(CHECK_VALUE_TYPE),
                "actual_value": actual.cast(CHECK_VALUE_TYPE),
            }
        )
    difference = F.abs(col("expected_value") - col("actual_value")).cast(
        CHECK_VALUE_TYPE
    )
    status = anomaly_status(known_issues or {}, difference, amount=lit(None))
    results_df = measure(metrics).select(explode_rows(rows))
    return results_df.withColumns({"difference": difference, "status": status})


def anomaly_status(
    known_issues: Mapping[str, KnownIssue], anomaly_count: Column, amount: Column
) -> Column:
    """Return the status for each row's `check_name` based on its anomaly count.

    A known issue must match exactly and is not a threshold. Any other count, even a lower one,
    means that the data has changed and needs to be reviewed again.
    """

    def matches_known_issue(name: str, issue: KnownIssue) -> Column:
        is_match = (col("check_name") == name) & (anomaly_count == issue.count)
        return is_match if issue.amount is None else is_match & (amount == issue.amount)

    is_known = any_of(
        matches_known_issue(name, issue) for name, issue in known_issues.items()
    )
    return (
        when(anomaly_count == 0, PASS).when(is_known, KNOWN_DATA_ISSUE).otherwise(FAIL)
    )
