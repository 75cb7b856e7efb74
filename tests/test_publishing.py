"""Tests for the archive contents visible to readers after successful, repeated, unpublished and failed runs."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest

from duebook import STANDARD
from duebook.plans import weekly
from duebook.plans.weekly.reports import rejects_folder
from duebook.sinks.archive import DraftRun, ReportArchive, open_report_archive
from duebook.sinks.attempts import read_table
from duebook.sinks.layouts import COLLECTED, OVERDUE, UNSTAFFED
from tests.support.books import invoice, paid
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.failures import dies_in

LAST_WEEK_SETTINGS = STANDARD.but(as_of=STANDARD.as_of - timedelta(weeks=1))


@pytest.fixture
def source(books) -> str:
    return books(
        invoices=[
            invoice(1),
            invoice(2, issued="ayer"),
            paid(3, "2025-06-02", "2025-06-20"),
        ]
    )


def read_csv_files(folder) -> list[list[list[str]]]:
    files = []
    for path in sorted(Path(folder.path).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            files.append(list(csv.reader(file)))
    return files


def test_export_writes_standard_csv_and_preserves_gap_sort_order(
    spark, awkward, output
):
    weekly.report_bundle_export(
        spark, awkward, STANDARD.but(annotation_header="Nota"), output.path
    )
    bundle = ReportArchive(output / "exports").newest()

    gaps = [
        int(row[3])
        for file in read_csv_files(bundle.folder(UNSTAFFED.name))
        for row in file[1:]
    ]
    assert len(gaps) > 5 and gaps == sorted(gaps)

    files = read_csv_files(bundle.folder(OVERDUE.name))
    assert {file[0][9] for file in files} == {"Nota"}
    notes = [
        note or ""
        for (note,) in to_sorted_rows(weekly.overdue_invoices(spark, awkward), "notes")
    ]
    assert sorted(row[10] for file in files for row in file[1:]) == sorted(notes)


def test_empty_report_includes_headers(spark, books, output):
    weekly.weekly_run(
        spark, books(invoices=[invoice(1)]), output=output.path, file_format="csv"
    )
    assert read_csv_files(
        open_report_archive(output).newest().folder(COLLECTED.name)
    ) == [[COLLECTED.headers(STANDARD)]]


def test_rerun_overwrites_only_its_run_date_even_with_empty_report(
    spark, source, output
):
    for settings in (LAST_WEEK_SETTINGS, STANDARD, STANDARD.but(overdue_days=365)):
        weekly.weekly_run(spark, source, settings, output.path)
    overdue_counts = {
        run.run_date: run.report(OVERDUE.name).count()
        for run in open_report_archive(output).runs()
    }
    assert overdue_counts == {date(2026, 2, 23): 1, date(2026, 3, 2): 0}


def test_failed_publish_gate_skips_reports_but_writes_rejects(spark, source, output):
    manifest = weekly.weekly_run(
        spark, source, STANDARD.but(years=(2030,)), output.path
    ).first()
    assert (manifest.publish, manifest.pending, manifest.unstaffed) == (False, 1, 1)
    assert not (output / "reports").exists()
    assert read_table(rejects_folder(output, STANDARD)).count() == 1


def test_failed_run_is_not_visible_to_readers(spark, source, output):
    weekly.weekly_run(spark, source, LAST_WEEK_SETTINGS, output.path)
    with dies_in(DraftRun, "write", call=3):
        weekly.weekly_run(spark, source, STANDARD, output.path)
    assert [run.run_date for run in open_report_archive(output).runs()] == [
        LAST_WEEK_SETTINGS.run_date
    ]

    weekly.weekly_run(spark, source, STANDARD, output.path)
    run = open_report_archive(output).newest()
    assert (run.run_date, [run.report(name).count() for name in run.names]) == (
        STANDARD.run_date,
        [1, 1, 1, 1],
    )


def test_restart_drill_interrupts_real_run_and_detects_premature_commit_marker(
    spark, source, monkeypatch
):
    def run_restart_drill() -> set[tuple]:
        return set(
            to_sorted_rows(
                weekly.weekly_run_restart(spark, source),
                "stage",
                "run_date",
                "row_count",
            )
        )

    def publish_with_early_commit(draft: DraftRun, *other_writes):
        draft.write(OVERDUE.name)
        draft.attempt.complete({"reports": draft._written})
        draft.write(UNSTAFFED.name)

    assert run_restart_drill() == {
        ("stopped", LAST_WEEK_SETTINGS.run_date, 1),
        ("restarted", STANDARD.run_date, 1),
    }
    monkeypatch.setattr(DraftRun, "publish", publish_with_early_commit)
    assert ("stopped", STANDARD.run_date, 1) in run_restart_drill()


def test_rerun_and_publish_gate_drills_report_stored_row_counts(spark, books):
    source = books(
        invoices=[invoice(1), paid(2, "2026-01-06", "2026-01-20", issued="2026-01-05")]
    )
    rerun_df = weekly.weekly_run_same_day_rerun(spark, source).filter("row_count != 1")
    assert to_sorted_rows(rerun_df) == [(STANDARD.run_date, OVERDUE.name, 0)]
    gate_df = weekly.weekly_run_closed_gate(spark, source).filter(
        "report = 'pending_invoices'"
    )
    assert to_sorted_rows(gate_df.drop("report")) == [
        (2026, 1, True, 1),
        (2030, 1, False, None),
    ]


def test_backfill_matches_individual_runs_and_overwrites_only_its_dates(
    spark, awkward, output
):
    weekly.weekly_backfill(
        spark,
        awkward,
        output=output.path,
        first=date(2026, 2, 10),
        last=date(2026, 3, 3),
    )
    no_overdue_settings = STANDARD.but(overdue_days=5000)
    weekly.weekly_backfill(
        spark, awkward, no_overdue_settings, output.path, first=STANDARD.run_date
    )

    oldest_run, unchanged_run, overwritten_run = ReportArchive(
        output / "backfill"
    ).runs()
    assert oldest_run.run_date == date(2026, 2, 16)
    expected_df = weekly.overdue_invoices(spark, awkward, LAST_WEEK_SETTINGS)
    assert_same_rows(
        unchanged_run.report(OVERDUE.name).toDF(*OVERDUE.columns), expected_df
    )
    assert overwritten_run.report(OVERDUE.name).count() == 0


def test_invalid_arguments_raise_before_any_write(spark, source, output):
    with pytest.raises(ValueError, match="xlsx"):
        weekly.weekly_run(spark, source, output=output.path, file_format="xlsx")
    with pytest.raises(ValueError, match="no Monday"):
        weekly.weekly_backfill(
            spark,
            source,
            output=output.path,
            first=date(2026, 2, 24),
            last=date(2026, 2, 28),
        )
    assert not output.exists()
