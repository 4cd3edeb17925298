"""The command line: `python -m orderscope --help`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderscope.catalog import AREAS, get_all_queries, get_area_queries
from orderscope.frames import register_views
from orderscope.inference.hypotheses import hypothesis_report, sample_summary
from orderscope.marketplace import Marketplace
from orderscope.marts.views import register_folder_views
from orderscope.operators.checks import FAIL, KnownIssue
from orderscope.operators.profiling import row_counts
from orderscope.operators.reshape import union_all
from orderscope.plans import exploration, raw_layer, refresh
from orderscope.session import build_session
from orderscope.sources.csv_files import export_tables
from orderscope.sources.folder import read_raw_tables
from orderscope.sources.snapshots import NothingPublishedError, Store
from orderscope.validation.known_issues import RECORDED_ISSUES

# The stores under an output folder, and the prefix that their tables get in SQL.
VIEW_PREFIXES = {
    "raw": "raw_",
    "raw_quality": "raw_quality_",
    "analytics": "analytics_",
    "analytics_audit": "audit_",
    "reports": "",
    "report_checks": "report_",
    "marts": "",
    "mart_checks": "mart_",
    "exploration": "",
    "statistics": "",
}

Arguments = argparse.Namespace


def _show(frame: DataFrame, args: Arguments) -> None:
    frame.show(args.rows, truncate=False)


def _open_store(spark: SparkSession, args: Arguments, name: str) -> Store:
    return Store(spark, f"{args.output_dir}/{name}")


def _load_published_marketplace(spark: SparkSession, args: Arguments) -> Marketplace:
    return Marketplace(spark, _open_store(spark, args, "analytics").read()).sharing()


def _preview(spark: SparkSession, args: Arguments) -> None:
    """Show sizes, inferred types and missing values of CSV exports."""
    _show(raw_layer.preview_exports(spark, args.csv_dir, dict(args.file)), args)


def _head(spark: SparkSession, args: Arguments) -> None:
    """Show the first records of CSV exports, field by field."""
    _show(raw_layer.preview_export_records(spark, args.csv_dir, dict(args.file)), args)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Replace the raw layer with CSV exports."""
    location = _open_store(spark, args, "raw").location
    layer = raw_layer.load_raw_layer(spark, args.csv_dir, location, dict(args.file))
    _show(raw_layer.build_load_report(layer), args)


def _refresh(spark: SparkSession, args: Arguments) -> int:
    """Run or resume everything from CSV exports to checked reports and marts."""
    stages = refresh.full_refresh(
        spark,
        args.csv_dir,
        args.output_dir,
        dict(args.file),
        args.known_issues,
        args.stop_after,
    )
    _show(stages, args)
    last_stage = args.stop_after or list(refresh.STAGES)[-1]
    if not stages.filter(col("stage") == last_stage).first().completed:
        return 1
    if args.stop_after:
        return 0
    reports, marts = (
        _open_store(spark, args, name).read()
        for name in ("report_checks", "mart_checks")
    )
    checks = union_all([reports["checks"], reports["excerpt_checks"], marts["checks"]])
    failed = checks.filter(col("status") == FAIL)
    if failed.isEmpty():
        return 0
    _show(failed.select("check_name", "expected_value", "actual_value", "status"), args)
    return 3 if args.strict else 0


def _explore(spark: SparkSession, args: Arguments) -> None:
    """Store the numbers behind every exploratory chart, from the published curated tables."""
    charts = exploration.explore(
        _load_published_marketplace(spark, args),
        _open_store(spark, args, "exploration"),
    )
    _show(row_counts(charts), args)


def _hypotheses(spark: SparkSession, args: Arguments) -> None:
    """Test the four hypotheses on the published curated tables, and store the results."""
    market = _load_published_marketplace(spark, args)
    results = {job.__name__: job(market) for job in (sample_summary, hypothesis_report)}
    _show(
        _open_store(spark, args, "statistics").publish(results)["hypothesis_report"],
        args,
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over everything that is published in an output folder."""
    for name, prefix in VIEW_PREFIXES.items():
        register_views(_open_store(spark, args, name).latest(), prefix)
    _show(spark.sql(args.statement), args)


def _ask(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over views of the curated tables and marts of a folder of raw Parquet tables."""
    register_folder_views(spark, args.data_dir)
    _show(spark.sql(args.statement), args)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run one query, job or stream on a folder of raw Parquet tables."""
    query = get_all_queries()[args.name]
    if "output_dir" in inspect.signature(query).parameters:
        result = query(spark, args.data_dir, args.output_dir)
    else:
        result = query(spark, args.data_dir)
        if args.output_dir:
            draft = Store(spark, args.output_dir).draft()
            result = draft.replace(args.name, result)
            draft.commit()
    _show(result, args)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a folder of raw Parquet tables as CSV exports."""
    export_tables(spark, read_raw_tables(spark, args.data_dir), args.csv_dir)


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """List the directories of a store that its current state no longer uses."""
    for directory in Store(spark, args.store_dir).superseded_directories():
        print(directory)


def _print_catalog() -> None:
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:31}{query.__doc__.splitlines()[0]}")


def _file_name(text: str) -> tuple[str, str]:
    table, name = text.split("=", 1)
    return table, name


def _known_issues(path: str) -> dict[str, KnownIssue]:
    recorded = json.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
    return {check: KnownIssue(**extent) for check, extent in recorded.items()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "orderscope", description="Marketplace analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    parser.add_argument(
        "--rows", type=int, default=60, help="how many result rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List what `run` can run.")

    def command(action, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        for name in positionals:
            added.add_argument(name)
        return added

    refreshing = command(_refresh, "csv_dir", "output_dir")
    refreshing.add_argument("--stop-after", choices=refresh.STAGES, metavar="STAGE")
    refreshing.add_argument(
        "--strict", action="store_true", help="exit with 3 if a check fails"
    )
    refreshing.add_argument(
        "--known-issues",
        type=_known_issues,
        default=RECORDED_ISSUES,
        metavar="JSON_FILE",
        help='accepted anomalies, as {"check_name": {"count": 2, "amount": 10.50}}',
    )
    looking = command(_head, "csv_dir"), command(_preview, "csv_dir")
    for reading in (*looking, command(_load, "csv_dir", "output_dir"), refreshing):
        reading.add_argument(
            "--file",
            type=_file_name,
            action="append",
            default=[],
            metavar="TABLE=NAME",
            help="an export that is not called <table>.csv",
        )
    command(_explore, "output_dir")
    command(_hypotheses, "output_dir")
    command(_sql, "output_dir", "statement")
    command(_ask, "data_dir", "statement")
    command(_export, "data_dir", "csv_dir")
    command(_superseded, "store_dir")
    running = command(_run)
    running.add_argument("name", choices=get_all_queries(), metavar="name")
    running.add_argument("data_dir")
    running.add_argument("output_dir", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderscope").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        return args.action(spark, args) or 0
    except (
        AnalysisException,
        NothingPublishedError,
        raw_layer.MalformedExportError,
    ) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
