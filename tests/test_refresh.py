"""End-to-end tests for the full refresh and CLI, from CSV ingestion to querying the results."""

import json

import pytest

from orderscope.cli import main
from orderscope.plans import publishing
from orderscope.plans.refresh import STAGES, full_refresh
from orderscope.sources.snapshots import Store
from tests.support import rows


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a stage."""


def get_store_versions(spark, output_dir: str) -> list[int]:
    stores = ("raw", "analytics", "reports", "marts")
    return [Store(spark, f"{output_dir}/{name}").latest().version for name in stores]


@pytest.fixture(scope="module")
def csv_dir(spark, small_dir, tmp_path_factory):
    export_path = tmp_path_factory.mktemp("exports")
    assert main(["export", small_dir, str(export_path)]) == 0
    return export_path


@pytest.fixture(scope="module")
def output_dir(spark, csv_dir, tmp_path_factory) -> str:
    """Return the output directory of a refresh that completed after an early stop and a crash."""
    output_path = tmp_path_factory.mktemp("output")
    known_issues_path = output_path / "known.json"
    known_issues_path.write_text(
        json.dumps({"credit_card_nonpositive_installments": {"count": 0}})
    )
    command = [
        "refresh",
        str(csv_dir),
        str(output_path),
        "--known-issues",
        str(known_issues_path),
    ]
    assert main([*command, "--stop-after", "build_analytics_layer"]) == 0
    assert get_store_versions(spark, output_path) == [1, 1, 0, 0]

    def simulate_crash(*_):
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(publishing, "all_marts", simulate_crash)
        main(command)
    # The tables have anomalies not listed as known issues, which only fail the run in strict mode.
    assert main([*command, "--strict"]) == 3
    return str(output_path)


@pytest.mark.parametrize(
    "record, completed",
    [("o,1,voucher,1,free", 0), ("no such order,1,voucher,1,5.00", 2)],
)
def test_invalid_export_aborts_refresh_and_preserves_downstream_layers(
    spark, csv_dir, output_dir, record, completed
):
    # Write a synthetic payment that is either malformed or violates a constraint.
    (csv_dir / "faulty.csv").write_text(f"a,b,c,d,e\n{record}\n")
    raw_version, *downstream_versions = get_store_versions(spark, output_dir)
    stages = full_refresh(spark, str(csv_dir), output_dir, {"payments": "faulty.csv"})
    assert rows(stages, "stage_number", "stage", "completed") == [
        (number, name, number <= completed)
        for number, name in enumerate(STAGES, start=1)
    ]
    assert stages.filter("completed != (output_rows > 0)").isEmpty()
    assert get_store_versions(spark, output_dir) == [
        raw_version + bool(completed),
        *downstream_versions,
    ]


def test_sql_command_queries_all_published_outputs(output_dir, capsys):
    assert main(["explore", output_dir]) == main(["hypotheses", output_dir]) == 0
    tables = "analytics_orders dashboard_orders mart_checks spearman_matrix hypothesis_report"
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {table})" for table in tables.split()
    )
    assert main(["sql", output_dir, f"SELECT array({count_subqueries}) AS counts"]) == 0
    assert "[300, 300, 25, 36, 4]" in capsys.readouterr().out


def test_cli_lists_runs_and_publishes_single_query(spark, small_dir, store, capsys):
    assert main(["list"]) == 0
    assert "payment_methods" in capsys.readouterr().out
    assert main(["run", "payment_methods", small_dir, store.location]) == 0
    assert "credit_card" in capsys.readouterr().out
    assert list(store.read()) == ["payment_methods"]


def test_missing_input_returns_error_exit_code(spark, tmp_path, caplog):
    assert (
        main(["refresh", str(tmp_path), str(tmp_path)])
        == main(["explore", str(tmp_path)])
        == 1
    )
    assert (
        "Path does not exist" in caplog.text
        and "Nothing has been published" in caplog.text
    )
