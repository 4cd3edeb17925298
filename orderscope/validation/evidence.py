"""Shared inputs for the report validation checks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderscope.frames import Frames, run_concurrently
from orderscope.marketplace import Marketplace
from orderscope.operators.checks import Metric, total
from orderscope.reports import all_reports
from orderscope.validation.control_totals import control_totals


@dataclass(frozen=True)
class Evidence:
    """The reports to validate, stored or computed, and the control totals they must match."""

    market: Marketplace
    reports: Frames
    totals: Frames

    @classmethod
    def computed_from(cls, market: Marketplace) -> "Evidence":
        return cls(market, all_reports(market), control_totals(market.tables))

    def fetch(self, *report_names: str) -> list[DataFrame]:
        return list(
            run_concurrently(
                self.market.spark, report_names, self.reports.__getitem__
            ).values()
        )

    def control(self, subject: str, column: str) -> Metric:
        return total(self.totals[subject], column)
