"""Publish reports, marts and their validation results. Each job fully overwrites its last output.

Pass these jobs a `Marketplace.sharing()` so that their outputs reuse the large joins.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from orderscope.frames import Frames
from orderscope.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from orderscope.marketplace import Marketplace
from orderscope.marts import all_marts
from orderscope.marts.views import register_mart_views
from orderscope.operators.checks import KnownIssue, run_checks
from orderscope.operators.reshape import aggregate, union_labelled
from orderscope.reports import all_reports
from orderscope.sources.snapshots import Snapshot, Store
from orderscope.validation.control_totals import headline_totals
from orderscope.validation.evidence import Evidence
from orderscope.validation.excerpt_checks import excerpt_checks
from orderscope.validation.known_issues import RECORDED_ISSUES
from orderscope.validation.mart_checks import mart_checks
from orderscope.validation.suites import run_all_suites

# The amount column summed in each mart's summary. The geography mart has none.
MART_AMOUNT_COLUMNS = {
    "dashboard_orders": "product_value",
    "dashboard_order_categories": "product_value",
    "dashboard_order_sellers": "product_value",
    "dashboard_payments": "payment_value",
    "dashboard_installment_orders": "product_gmv",
}


def publish_reports(market: Marketplace, store: Store) -> Snapshot:
    """Publish every business report under its name."""
    return store.publish(all_reports(market))


def validate_reports(
    evidence: Evidence,
    store: Store,
    known_issues: Mapping[str, KnownIssue] = RECORDED_ISSUES,
) -> Snapshot:
    """Publish `control_totals` and all `checks` and `excerpt_checks` results, including failures."""
    return store.publish(
        {
            "control_totals": headline_totals(evidence.totals),
            "checks": run_all_suites(evidence, known_issues),
            "excerpt_checks": run_checks(excerpt_checks(evidence), known_issues),
        }
    )


def publish_marts(market: Marketplace, store: Store) -> Snapshot:
    """Publish every mart and register it as a SQL view of the same name."""
    marts = store.publish(all_marts(market))
    register_mart_views(marts)
    return marts


def validate_marts(
    tables: Frames, marts: Frames, totals: Frames, store: Store
) -> Snapshot:
    """Validate marts against the curated tables and publish all `checks`, including failures."""
    return store.publish({"checks": run_checks(mart_checks(tables, marts, totals))})


def mart_summary(marts: Frames) -> DataFrame:
    """Return each mart's row count, distinct order count and main amount total."""

    def summarize_mart(name: str) -> DataFrame:
        amount = MART_AMOUNT_COLUMNS.get(name, lit(None).cast(MONEY_TOTAL_TYPE))
        return aggregate(
            marts[name],
            row_count=count("*"),
            order_count=count_distinct("order_id"),
            money_total=money_sum(amount),
        )

    return union_labelled({name: summarize_mart(name) for name in marts}, "mart")
