"""Full refresh pipeline, from CSV exports to validated reports and marts.

Each stage reads the output of upstream stages and publishes to its own store under the output
directory. Progress is checkpointed after every stage, so an interrupted run resumes after the last
completed stage, provided the export files are unchanged.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from orderscope.frames import Frames
from orderscope.marketplace import Marketplace
from orderscope.operators.checks import KnownIssue
from orderscope.operators.profiling import row_counts
from orderscope.operators.reshape import constant_rows
from orderscope.plans import analytics_layer, publishing, raw_layer
from orderscope.quality.audit import audit
from orderscope.quality.raw_profile import quality_report
from orderscope.sources.csv_files import resolve_export_paths
from orderscope.sources.snapshots import Store
from orderscope.validation.control_totals import materialize_control_totals
from orderscope.validation.evidence import Evidence
from orderscope.validation.known_issues import RECORDED_ISSUES

log = logging.getLogger(__name__)


class RejectedBuildError(ValueError):
    """Raised when the curated tables violate a constraint. The previous version stays published."""


@dataclass
class Refresh:
    """The stages of a full refresh. Each stage returns the tables it published."""

    spark: SparkSession
    csv_dir: str
    output_dir: str
    file_names: Mapping[str, str] | None = None
    known_issues: Mapping[str, KnownIssue] = field(default_factory=RECORDED_ISSUES.copy)

    def store(self, name: str) -> Store:
        return Store(self.spark, f"{self.output_dir}/{name}")

    @cached_property
    def market(self) -> Marketplace:
        return Marketplace(self.spark, self.store("analytics").read()).sharing()

    @cached_property
    def totals(self) -> Frames:
        return materialize_control_totals(self.market.tables)

    def load_raw_layer(self) -> Frames:
        location = self.store("raw").location
        return raw_layer.load_raw_layer(
            self.spark, self.csv_dir, location, self.file_names
        )

    def raw_quality_report(self) -> Frames:
        findings = quality_report(self.spark, self.store("raw").read())
        return self.store("raw_quality").publish({"findings": findings})

    def build_analytics_layer(self) -> Frames:
        store = self.store("analytics")
        build = analytics_layer.build_analytics_layer(self.store("raw").read(), store)
        if not build.published:
            raise RejectedBuildError(
                f"Rows that break constraints: {build.broken_constraints()}"
            )
        return store.read()

    def audit_analytics_layer(self) -> Frames:
        findings = audit(self.store("raw").read(), self.market.tables)
        return self.store("analytics_audit").publish({"findings": findings})

    def publish_business_reports(self) -> Frames:
        return publishing.publish_reports(self.market, self.store("reports"))

    def validate_business_reports(self) -> Frames:
        evidence = Evidence(self.market, self.store("reports").read(), self.totals)
        store = self.store("report_checks")
        return {
            "checks": publishing.validate_reports(evidence, store, self.known_issues)[
                "checks"
            ]
        }

    def publish_dashboard_marts(self) -> Frames:
        return publishing.publish_marts(self.market, self.store("marts"))

    def validate_dashboard_marts(self) -> Frames:
        marts = self.store("marts").read()
        store = self.store("mart_checks")
        return publishing.validate_marts(self.market.tables, marts, self.totals, store)

    def input_signature(self) -> str:
        """Fingerprint each export's path, size and modification time, plus the known issues."""
        paths = resolve_export_paths(self.csv_dir, self.file_names)
        files = self.spark.read.format("binaryFile").load(list(paths.values()))
        digest = files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        return f"{digest} {sorted(self.known_issues.items())}"


STAGES = {
    stage.__name__: stage
    for stage in (
        Refresh.load_raw_layer,
        Refresh.raw_quality_report,
        Refresh.build_analytics_layer,
        Refresh.audit_analytics_layer,
        Refresh.publish_business_reports,
        Refresh.validate_business_reports,
        Refresh.publish_dashboard_marts,
        Refresh.validate_dashboard_marts,
    )
}


def full_refresh(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    file_names: Mapping[str, str] | None = None,
    known_issues: Mapping[str, KnownIssue] = RECORDED_ISSUES,
    stop_after: str | None = None,
) -> DataFrame:
    """Run or resume a refresh, and return each stage's completion status and output row count.

    A malformed export or constraint violation aborts the run and leaves downstream stores
    unchanged. Failed checks do not abort it; they are stored for investigation.
    """
    pipeline = Refresh(spark, csv_dir, output_dir, file_names, known_issues)
    progress_store = pipeline.store("progress")
    signature = pipeline.input_signature()
    checkpoint = progress_store.latest().notes
    resumable = checkpoint.get("input") == signature and len(
        checkpoint["output_rows"]
    ) < len(STAGES)
    output_rows = dict(checkpoint["output_rows"]) if resumable else {}
    if not resumable:
        progress_store.draft().commit(input=signature, output_rows=output_rows)

    for name, stage in STAGES.items():
        if name not in output_rows:
            try:
                published = stage(pipeline)
            except (raw_layer.MalformedExportError, RejectedBuildError) as error:
                log.error("The refresh ends at %s. %s", name, error)
                break
            output_rows[name] = row_counts(published).agg(F.sum("row_count")).first()[0]
            progress_store.draft().commit(input=signature, output_rows=output_rows)
            log.info("%s published %d rows", name, output_rows[name])
        if name == stop_after:
            break

    return constant_rows(
        spark,
        (
            {
                "stage": name,
                "stage_number": number,
                "completed": name in output_rows,
                "output_rows": lit(output_rows.get(name, 0)).cast("long"),
            }
            for number, name in enumerate(STAGES, start=1)
        ),
    )
