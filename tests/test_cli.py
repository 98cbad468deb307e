"""End-to-end CLI tests, from raw tables to reports."""

import pytest

from studyloom.catalog import all_queries, all_reports
from studyloom.cli import STREAMS, main
from tests.support import append_source_file, rows

pytestmark = pytest.mark.usefixtures("spark")


def test_runs_reports_on_refreshed_warehouse(
    spark, example_source, target, tmp_path, capsys
):
    output_path = str(tmp_path / "kpis")
    assert main(["refresh", example_source, target, "--strict"]) == 0
    assert "version 1" in capsys.readouterr().out
    assert main(["compact", "master", target]) == 0
    assert main(["report", "learner_kpis", target, "--output", output_path]) == 0
    assert rows(spark.read.parquet(output_path)) == [(4, 3, 3, 2, 2, 2)]

    append_source_file(example_source, "country_regions", [("India", "South")])
    assert (
        main(["report", "underserved_regions", target, "--source", example_source]) == 0
    )
    assert "South" in capsys.readouterr().out


def test_queries_staged_table_with_sql(example_source, target, capsys):
    assert main(["stage", example_source, target, "--tables", "cohorts"]) == 0
    assert main(["sql", "SELECT sum(size) FROM cohorts", target]) == 0
    assert "140|" in capsys.readouterr().out


def test_streams_and_queries_run_by_name(example_source, target, capsys):
    assert main(["stream", "application-counts", example_source, target]) == 0
    assert main(["show", "application_counts", target]) == 0
    assert "2024-02-01" in capsys.readouterr().out
    assert main(["query", "top_campaigns", example_source]) == 0
    assert "Spring E-Mail" in capsys.readouterr().out


def test_expected_errors_print_message_and_exit_nonzero(example_source, target, capsys):
    append_source_file(example_source, "raw_campaigns", [{"campaign_name": "x" * 151}])
    assert main(["load-campaigns", example_source, target, "--strict"]) == 1
    assert "1 in campaigns" in capsys.readouterr().err
    assert main(["show", "campaigns", target]) == 1
    assert "no table campaigns" in capsys.readouterr().err


def test_lists_all_streams_reports_and_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(STREAMS) + len(all_reports()) + len(all_queries())
    assert all(line.endswith(".") for line in lines)
