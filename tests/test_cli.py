"""End-to-end CLI tests, from captured pages to pay estimates."""

import pytest

from tests.made_up import edge_case_tables, write_table
from tests.support import stated
from wagelens.cli import STREAMS, main
from wagelens.jobs.reports import TABLE_REPORTS
from wagelens.plans.catalog import named_queries
from wagelens.sources.tables import table_path
from wagelens.stores.cleaned import CleanedTable


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def test_capture_to_estimate_end_to_end(spark, odd_tables, tmp_path, capsys):
    run("capture", table_path(odd_tables, "captured_elements"), tmp_path / "csv")
    run(
        "run",
        tmp_path / "out",
        "--files",
        tmp_path / "csv",
        "--trees",
        3,
        "--skills",
        "Python",
        "C++",
        "--no-export",
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {"cleaned", "model"}
    run("overview", tmp_path / "out/cleaned")
    assert "C++" in capsys.readouterr().out
    run("estimate", tmp_path / "out/model", "南京", "--years", 2)
    assert "annual_pay" in capsys.readouterr().out
    run(
        "predict",
        table_path(odd_tables, "candidate_profiles"),
        tmp_path / "out/model",
        "--save",
        tmp_path / "answers",
    )
    assert spark.read.parquet(str(tmp_path / "answers")).count() == 300


def test_clean_stream_revisions_and_export_end_to_end(
    spark, odd_tables, tmp_path, capsys
):
    cleaned_path = tmp_path / "cleaned"
    write_table(
        tmp_path / "inbox/a.parquet",
        "posting_revisions",
        edge_case_tables()["posting_revisions"],
    )
    run("clean", table_path(odd_tables, "raw_postings"), cleaned_path)
    run(
        "stream",
        "revise",
        tmp_path / "inbox",
        cleaned_path,
        "--checkpoint",
        tmp_path / "progress",
    )
    assert CleanedTable(spark, str(cleaned_path)).read().count() == len(
        stated(odd_tables, "upsert_cleaned_postings")[1]
    )
    run("export", cleaned_path, tmp_path / "export")
    run("audit", cleaned_path)
    assert (
        list((tmp_path / "export").glob("*.csv"))
        and "eligible_rows" in capsys.readouterr().out
    )


def test_every_report_runs_on_a_table_loaded_from_files(spark, odd_tables, tmp_path):
    run("load", table_path(odd_tables, "posting_files"), tmp_path / "cleaned")
    for name in TABLE_REPORTS:
        run("report", name, tmp_path / "cleaned", "--save", tmp_path / "report")
        assert not spark.read.parquet(str(tmp_path / "report")).isEmpty()


def test_report_does_not_overwrite_another_table(spark, odd_tables, tmp_path):
    run("clean", table_path(odd_tables, "raw_postings"), tmp_path / "cleaned")
    spark.range(3).write.parquet(f"{tmp_path}/foreign")
    for target in ("cleaned", "foreign"):
        assert (
            main(
                [
                    "report",
                    "kpis",
                    f"{tmp_path}/cleaned",
                    "--save",
                    f"{tmp_path}/{target}",
                ]
            )
            == 1
        )
    assert spark.read.parquet(f"{tmp_path}/foreign").count() == 3
    assert not CleanedTable(spark, f"{tmp_path}/cleaned").read().isEmpty()


def test_maintenance_and_history_commands(spark, odd_tables, tmp_path, capsys):
    sources = [
        table_path(odd_tables, name) for name in ("raw_postings", "posting_revisions")
    ]
    run("clean", sources[0], tmp_path / "cleaned")
    run("revise", sources[1], tmp_path / "cleaned")
    for command in ("compact", "unused", "unreadable"):
        run(command, tmp_path / "cleaned")
    run("history", *sources, tmp_path / "history")
    run("report", "cities", tmp_path / "history", "--as-of", "2025-03-03T02:00")
    assert "南京" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, odd_tables, capsys):
    run("queries")
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    run("query", "filter_funnel", odd_tables)
    assert "degree_stated" in capsys.readouterr().out


@pytest.mark.parametrize("job", STREAMS)
def test_missing_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog, job):
    missing_path = str(tmp_path / "absent")
    assert (
        main(
            [
                "stream",
                job,
                missing_path,
                missing_path,
                "--checkpoint",
                missing_path,
                "--model",
                missing_path,
            ]
        )
        == 1
    )
    assert missing_path in caplog.text and not (tmp_path / "absent").exists()
