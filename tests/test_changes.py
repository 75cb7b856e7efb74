"""Tests for the batch CDC jobs, covering late-arriving changes, duplicates and interrupted runs."""

from datetime import date, datetime

from duebook import STANDARD, Views
from duebook.plans import changes, weekly
from duebook.plans.changes.merging import read_pending_report
from duebook.sinks.attempts import Attempt, read_table
from duebook.sinks.tables import TableSet
from duebook.sources.schemas import CHANGES
from tests.support.books import change, make_delete_change, invoice, paid, make_tags
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.failures import dies_in

INITIAL_SNAPSHOT = [invoice(1), invoice(2), invoice(3), invoice(4, notes="vieja")]

CHANGE_LOG = [
    change(1, "2026-03-03 09:00", invoice(1, amount=111), received="2026-04-02 09:00"),
    change(2, "2026-03-04 09:00", invoice(1, amount=222)),
    change(3, "2026-03-04 10:00", invoice(2, amount=333), received="2026-04-02 10:00"),
    make_delete_change(4, "2026-03-05 09:00", 2),
    change(5, "2026-03-10 09:00", paid(4, "2026-03-01", "2026-03-10")),
    change(6, "2026-03-11 09:00", invoice(5), operation="I"),
]

EXPECTED_MERGED = [(1, 222, 2), (3, 100, None), (4, 100, 5), (5, 100, 6)]


def test_late_change_does_not_overwrite_newer_row_or_undo_delete(spark, books):
    merged = changes.invoice_upsert(
        spark, books(invoices=INITIAL_SNAPSHOT, changes=CHANGE_LOG + CHANGE_LOG)
    ).toArrow()
    assert to_sorted_rows(merged, "id", "imptotal", "last_change_id") == EXPECTED_MERGED
    assert (4, None) in to_sorted_rows(merged, "id", "factura_obs")


def test_interrupted_merge_resumes_from_change_log_only(spark, books, output):
    source = books(invoices=INITIAL_SNAPSHOT, changes=CHANGE_LOG)
    with dies_in(Attempt, "complete", call=3):
        changes.invoice_upsert(spark, source, output.path)
    assert list(TableSet(output / "invoice_copy").notes["deliveries"]) == ["2026-03-02"]

    log_only_views = Views.from_frames(
        spark, {CHANGES.name: Views.from_folder(spark, source).raw(CHANGES)}
    )
    assert (
        to_sorted_rows(
            changes.invoice_upsert(spark, log_only_views, output.path),
            "id",
            "imptotal",
            "last_change_id",
        )
        == EXPECTED_MERGED
    )
    steps_before_rerun = (output / "invoice_copy" / "steps").children()
    changes.invoice_upsert(spark, log_only_views, output.path)
    assert (output / "invoice_copy" / "steps").children() == steps_before_rerun


def test_incremental_report_starts_from_weekly_report_and_applies_new_changes(
    spark, books, output
):
    def refresh_report(change_log: list[dict]):
        source = books(
            invoices=INITIAL_SNAPSHOT,
            changes=change_log,
            tags=make_tags(1, "a", "a") + make_tags(4, "b", "c"),
        )
        return source, changes.pending_report_incremental(
            spark, source, output=output.path
        )

    source, _ = refresh_report([])
    stored_df = read_pending_report(
        TableSet(output / "pending_report"), STANDARD.run_date
    )
    assert_same_rows(stored_df.drop("id"), weekly.pending_invoices(spark, source))

    refresh_report(CHANGE_LOG[:2])
    _, report_df = refresh_report(CHANGE_LOG)
    expected = [
        (1, 222, 365, "a"),
        (1, 222, 365, "a"),
        (3, 100, 365, None),
        (5, 100, 365, None),
    ]
    assert to_sorted_rows(report_df, "id", "amount", "age_days", "tag") == expected


def test_status_history_normalizes_spelling_and_opens_new_version_after_delete(
    spark, books, output
):
    change_log = [
        change(1, "2026-03-03", invoice(1, status="pendiénte")),
        change(2, "2026-03-04", invoice(1, status="ANULADA")),
        change(3, "2026-03-04", invoice(1, status="Cobrada total")),
        change(4, "2026-03-05", invoice(1)),
        make_delete_change(5, "2026-03-06", 1),
        change(6, "2026-03-07", invoice(1)),
    ]
    source = books(invoices=[invoice(1), invoice(2, status=None)], changes=change_log)
    changes.invoice_status_history(spark, source, output.path)
    march = {day: datetime(2026, 3, day) for day in range(4, 8)}
    assert to_sorted_rows(read_table(output / "status_history")) == [
        (1, 1, "PENDIENTE", None, march[4]),
        (1, 2, "COBRADA TOTAL", march[4], march[5]),
        (1, 3, "PENDIENTE", march[5], march[6]),
        (1, 4, "PENDIENTE", march[7], None),
        (2, 1, None, None, None),
    ]
    assert to_sorted_rows(changes.bounced_payments(spark, source)) == [
        (1, "A-1", 1, "Norte", 100, march[4], march[5], march[6])
    ]


def test_bounced_payment_uses_payer_and_amount_from_last_collected_version(
    spark, books
):
    change_log = [
        change(1, "2026-03-03", paid(1, None, None, os_id=2, amount=80)),
        change(2, "2026-03-04", invoice(1, amount=999)),
        change(3, "2026-03-03", invoice(2, status="ANULADA")),
        change(4, "2026-03-04", invoice(2)),
    ]
    source = books(
        invoices=[paid(1, None, None), paid(2, None, None)], changes=change_log
    )
    bounced_df = changes.bounced_payments(spark, source)
    assert to_sorted_rows(bounced_df) == [
        (1, "A-1", 2, "Sur", 80, None, datetime(2026, 3, 4), None)
    ]


def test_as_of_report_uses_point_in_time_statuses_and_ages(spark, books):
    change_log = [
        change(1, "2026-03-09 11:00:00", paid(1, None, None)),
        make_delete_change(2, "2026-03-09 11:00:01", 2),
    ]
    snapshot = [
        invoice(1),
        invoice(2),
        invoice(3, issued="2026-01-22"),
        invoice(4, issued="2026-01-23"),
    ]
    report_df = changes.overdue_invoices_as_of(
        spark,
        books(invoices=snapshot, changes=change_log),
        until=datetime(2026, 3, 9, 11),
    )
    assert to_sorted_rows(report_df, "invoice_no", "age_days") == [
        ("A-2", 281),
        ("A-3", 46),
    ]


def test_edit_trail_compares_each_change_with_previous_version(spark, books, output):
    sparse_row = {"id": 2, "notes": ""}
    change_log = [
        change(2, "2026-03-03", invoice(1, amount="-0.5", sent="hoy")),
        change(1, "2026-03-03", invoice(1, sent="hoy")),
        change(3, "2026-03-04", sparse_row, operation="I"),
        make_delete_change(4, "2026-03-05", 2),
        change(5, "2026-03-06", invoice(2)),
    ]
    changes.invoice_edit_trail(
        spark,
        books(invoices=[invoice(1, sent="")], changes=change_log + change_log),
        output.path,
    )
    assert to_sorted_rows(
        read_table(output / "edit_trail").drop("id", "changed_ts")
    ) == [
        (1, "fec_envio_os", "", "hoy", False, False),
        (2, "imptotal", "100.00", "-0.50", False, True),
        (4, "factura_obs", "", None, True, False),
    ]


def test_rollforward_records_every_movement_type(spark, books):
    change_log = [
        change(1, "2026-03-31 23:59:59", invoice(1, os_id=2, amount=130)),
        change(2, "2026-04-01 00:00:00", paid(1, None, None, amount=5)),
        change(3, "2026-04-02", invoice(1, os_id=None, amount=7)),
        make_delete_change(4, "2026-03-05", 2),
        change(5, "2026-03-06", invoice(2, amount=20)),
        change(6, "2026-05-01", invoice(3, amount=1000)),
    ]
    source = books(
        invoices=[invoice(1), invoice(2, amount=50), invoice(4, amount=None)],
        changes=change_log + change_log,
    )
    march, april = date(2026, 3, 1), date(2026, 4, 1)
    assert to_sorted_rows(
        changes.receivables_rollforward(spark, source, until=datetime(2026, 4, 9))
    ) == [
        (None, march, 0, 0, 0, 0, 0, 0, 0, 0),
        (None, april, 0, 0, 7, 0, 0, 0, 0, 7),
        (1, march, 150, 20, 0, 0, -50, -100, 0, 20),
        (1, april, 20, 0, 0, 0, 0, 0, 0, 20),
        (2, march, 0, 0, 0, 0, 0, 100, 30, 130),
        (2, april, 130, 0, 0, -130, 0, 0, 0, 0),
    ]


def test_run_includes_changes_committed_up_to_its_as_of_timestamp(spark, books):
    change_log = [
        change(1, "2026-03-09 11:00:00", paid(1, None, None, amount=5)),
        make_delete_change(2, "2026-03-09 11:00:01", 2),
    ]
    source = books(
        invoices=[invoice(1), invoice(2), invoice(3, issued="2026-01-23", amount=7)],
        changes=change_log,
    )
    assert to_sorted_rows(
        changes.overdue_week_over_week(spark, source, STANDARD.but(follow_weeks=2))
    ) == [
        (date(2026, 3, 9), "collected", 1, 100),
        (date(2026, 3, 9), "stayed", 1, 100),
        (date(2026, 3, 16), "deleted", 1, 100),
        (date(2026, 3, 16), "entered", 1, 7),
    ]
