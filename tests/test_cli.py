"""Tests for the command-line interface."""

import json
from datetime import date, datetime, timedelta

import pytest

from duebook import published_reports, stored_table
from duebook.cli import build_parser, main
from duebook.jobs import JOBS
from duebook.sources.schemas import CHANGES
from tests.support.books import change, invoice, write_rows
from tests.support.compare import to_sorted_rows


def read_job_result(output, job: str, run_date: object):
    return stored_table(
        output.spark, f"{output.path}/results/{job}/run_date={run_date}"
    )


def test_weekly_run_accepts_as_of_years_and_threshold_options(books, output):
    source = books(
        invoices=[invoice(1, issued="2024-05-01"), invoice(2, issued="2024-05-05")]
    )
    options = [
        "--as-of",
        "2024-06-03T11:00",
        "--years",
        "2023",
        "2024",
        "--overdue-days",
        "30",
    ]
    assert (
        main(
            [
                "weekly_run",
                "--source",
                source,
                "--output",
                output.path,
                "--file-format",
                "csv",
                *options,
            ]
        )
        == 0
    )
    assert (
        published_reports(output.spark, output.path)
        .run(date(2024, 6, 3))
        .report("overdue_invoices")
        .count()
        == 1
    )
    assert to_sorted_rows(
        read_job_result(output, "weekly_run", "2024-06-03"), "overdue", "pending"
    ) == [(1, 2)]


def test_job_parameters_are_exposed_as_cli_options(books, output):
    args = [
        "--source",
        books(invoices=[invoice(1)]),
        "--output",
        output.path,
        "--as-of",
        "2025-06-21",
    ]
    assert main(["aging_by_payer", *args, "--limits", "10", "30"]) == 0
    assert to_sorted_rows(
        read_job_result(output, "aging_by_payer", "2025-06-21"), "band"
    ) == [("11-30",)]


@pytest.mark.parametrize(
    "job, ages",
    [
        ("overdue_invoices_as_of", []),
        ("overdue_week_over_week", []),
        ("stream_overdue_alerts", []),
        ("pending_report_incremental", [8]),
    ],
)
def test_jobs_do_not_report_on_future_dates(books, output, job, ages):
    today = datetime.now().date()
    source = books(invoices=[invoice(1, issued=str(today - timedelta(8)))])
    as_of = today - timedelta(7)
    assert (
        main([job, "--source", source, "--output", output.path, "--as-of", str(as_of)])
        == 0
    )
    assert [
        row.age_days for row in read_job_result(output, job, as_of).collect()
    ] == ages


def test_streaming_job_reads_from_feed_directory(books, output, tmp_path):
    write_rows(
        tmp_path / "feed" / "first.parquet",
        CHANGES,
        2 * [change(1, "2026-03-03", invoice(1))],
    )
    args = ["--source", books(), "--output", output.path, "--as-of", "2026-03-09"]
    assert main(["stream_change_landing", *args, "--feed", str(tmp_path / "feed")]) == 0
    assert to_sorted_rows(
        read_job_result(output, "stream_change_landing", "2026-03-09"), "changes"
    ) == [(1,)]


@pytest.mark.usefixtures("spark")
def test_prints_result_when_output_is_omitted(books, capsys):
    assert main(["pending_invoices", "--source", books(invoices=[invoice(1)])]) == 0
    assert "A-1" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_unreachable_database_exits_with_status_1(tmp_path, capsys):
    (tmp_path / "billing.json").write_text(json.dumps({"url": "jdbc:nothing:billing"}))
    assert main(["weekly_run", "--database", str(tmp_path / "billing.json")]) == 1
    assert "can't be read from the database" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
