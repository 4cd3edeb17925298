"""Checks for reports that cover a subset of sales and so do not sum to an overall control total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, least, lit, struct

from orderscope.operators.checks import Check, Metric, count, expect_no_rows, total
from orderscope.operators.joins import join_dimension
from orderscope.reports.item_sales import TOP_ROWS
from orderscope.sources.scratch import materialize
from orderscope.validation.control_totals import (
    gmv_by_city,
    gmv_by_product,
    gmv_by_seller,
)
from orderscope.validation.evidence import Evidence

_RANKINGS = {
    "top_products": gmv_by_product,
    "top_cities": gmv_by_city,
    "top_sellers": gmv_by_seller,
}


def excerpt_checks(evidence: Evidence, top_n: int = TOP_ROWS) -> dict[str, Check]:
    """Build checks for the top-N rankings and the order counts in the installment usage report."""
    *rankings, usage = evidence.fetch(*_RANKINGS, "installment_usage")
    checks = {
        f"installment_usage_{column}_match": Check(
            evidence.control("paid_orders", control_column), total(usage, column)
        )
        for column, control_column in (
            ("credit_card_orders", "card_orders_with_items"),
            ("installment_orders", "installment_orders_with_items"),
        )
    }
    for (name, compute_gmv), report in zip(_RANKINGS.items(), rankings):
        sales = materialize(compute_gmv(evidence.market.tables))
        checks |= _ranking_checks(name, materialize(report), sales, top_n)
    return checks


def _ranking_checks(
    name: str, report: DataFrame, sales: DataFrame, top_n: int
) -> dict[str, Check]:
    """Compare a top-N report with every candidate's `gmv`, allowing any tie-break at the cutoff."""
    join_keys = sales.drop("gmv").columns
    included = join_dimension(
        report,
        sales.withColumn("sells", lit(True)),
        join_keys,
        "left",
        match_nulls=True,
    )
    excluded = join_dimension(
        sales, report.select(*join_keys), join_keys, "left_anti", match_nulls=True
    )
    # Wrap the amount in a struct so that min() treats null as the lowest value and doesn't skip it.
    cutoff_gmv = report.agg(F.min(struct("product_gmv"))["product_gmv"]).scalar()
    exceeds_cutoff = coalesce(col("gmv") > cutoff_gmv, isnotnull("gmv")).alias("higher")
    expected_count = Metric(sales, least(F.count("*"), lit(top_n)))
    return {
        f"{name}_rows_fill_the_list": Check(expected_count, count(report)),
        f"{name}_names_fill_the_list": Check(
            expected_count, count(report.select(*join_keys).distinct())
        ),
        f"{name}_gmv_differs_from_tables": expect_no_rows(
            included, isnull("sells") | ~col("product_gmv").eqNullSafe(col("gmv"))
        ),
        f"{name}_leaves_out_higher_gmv": expect_no_rows(
            excluded.select(exceeds_cutoff), col("higher")
        ),
    }
