"""Tests for the streaming jobs: input feeds, out-of-order data, and results between micro-batches."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count

import pytest

from duebook import STANDARD, SourceError, streaming
from duebook.plans import changes, weekly
from duebook.sinks.tables import TableSet
from duebook.sources.schemas import (
    ASSIGNMENTS,
    CHANGES,
    INVOICES,
    PAYERS,
    SERVICES,
    TAGS,
)
from duebook.streaming.alerts import read_raised_alerts
from duebook.streaming.feeds import Feed
from duebook.streaming.payments import LATE_ARRIVALS
from tests.support.books import (
    assignment,
    change,
    make_delete_change,
    invoice,
    paid,
    service,
    make_tags,
    write_rows,
)
from tests.support.compare import assert_same_rows, to_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that adds a file to a job's feed, runs the job on the available data, and returns its result."""
    file_numbers = count()

    def write_and_run(job, source, rows, view=CHANGES):
        write_rows(tmp_path / "feed" / f"{next(file_numbers)}.parquet", view, rows)
        return job(spark, source, output=output.path, feed=Feed(str(tmp_path / "feed")))

    return write_and_run


def test_stream_matches_batch_report_as_source_files_are_added(spark, tmp_path, output):
    source = tmp_path / "views"
    write_rows(source / f"{PAYERS.name}.parquet", PAYERS, [{"os_id": 1}])
    write_rows(source / f"{SERVICES.name}.parquet", SERVICES, [service(1)])
    for file_count in range(1, 5):
        write_rows(
            source / f"{INVOICES.name}.parquet" / f"{file_count}.parquet",
            INVOICES,
            [invoice(file_count)],
        )
        write_rows(
            source / f"{TAGS.name}.parquet" / f"{file_count}.parquet",
            TAGS,
            make_tags(file_count, "nueva"),
        )
        stream_result = streaming.stream_overdue_invoices(
            spark, source, output=output.path
        ).toArrow()
        assert stream_result.num_rows == file_count
        assert_same_rows(stream_result, weekly.overdue_invoices(spark, source))


def test_replay_accepts_relocated_view_but_rejects_view_with_missing_rows(
    spark, books, output
):
    def stream_invoice_numbers(*ids: int):
        source = books(invoices=map(invoice, ids))
        return to_sorted_rows(
            streaming.stream_overdue_invoices(spark, source, output=output.path),
            "invoice_no",
        )

    stream_invoice_numbers(1, 2)
    assert stream_invoice_numbers(3, 2, 1) == [("A-1",), ("A-2",), ("A-3",)]
    with pytest.raises(SourceError, match="lost rows"):
        stream_invoice_numbers(2, 3, 4)


@pytest.mark.parametrize("lost", ["progress", "steps"])
def test_output_missing_checkpoint_or_commit_log_is_rejected(
    spark, books, deliver, tmp_path, output, lost
):
    deliver(
        streaming.stream_change_landing, books(), [change(1, "2026-03-03", invoice(1))]
    )
    restored_output = shutil.copytree(
        output.path, tmp_path / "restored", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(SourceError, match="doesn't belong"):
        streaming.stream_change_landing(
            spark, books(), restored_output, Feed(str(tmp_path / "feed"))
        )


def test_resuming_with_a_different_feed_is_rejected(
    spark, books, deliver, tmp_path, output
):
    deliver(
        streaming.stream_change_landing, books(), [change(1, "2026-03-03", invoice(1))]
    )
    other_feed_dir = shutil.copytree(tmp_path / "feed", tmp_path / "elsewhere")
    with pytest.raises(SourceError, match="use that feed"):
        streaming.stream_change_landing(
            spark, books(), output.path, Feed(str(other_feed_dir))
        )


@pytest.mark.parametrize(
    "job, other_rules",
    [
        (
            streaming.stream_sent_to_collected,
            {"settings": STANDARD.but(collection_days=30)},
        ),
        (
            streaming.stream_payer_balance,
            {"settings": STANDARD.but(pending_status="IMPAGA")},
        ),
        (streaming.stream_remittance_sessions, {"gap_minutes": 5}),
        (streaming.stream_remittance_sessions, {"max_delay_hours": 1}),
        (
            changes.pending_report_incremental,
            {"settings": STANDARD.but(null_name_text="?")},
        ),
    ],
)
def test_job_resumes_on_a_later_run_date_but_rejects_changed_rules(
    spark, books, output, job, other_rules
):
    for settings in (STANDARD, STANDARD.but(as_of=datetime(2026, 3, 9))):
        job(spark, books(), settings, output.path)
    with pytest.raises(ValueError, match="kept under"):
        job(spark, books(), output=output.path, **other_rules)


def test_empty_feed_returns_empty_result(spark, books, tmp_path):
    assert (
        streaming.stream_change_landing(
            spark, books(), feed=Feed(str(tmp_path))
        ).count()
        == 0
    )


def test_missing_feed_raises_source_error(spark, books, tmp_path):
    with pytest.raises(SourceError, match="feed"):
        streaming.stream_change_landing(
            spark, books(), feed=Feed(str(tmp_path / "nowhere"))
        )


def test_file_with_old_modification_time_is_still_read(books, deliver, tmp_path):
    deliver(
        streaming.stream_change_landing, books(), [change(2, "2026-03-03", invoice(1))]
    )
    write_rows(
        tmp_path / "feed" / "old.parquet",
        CHANGES,
        [change(1, "2026-03-03", invoice(1))],
    )
    os.utime(tmp_path / "feed" / "old.parquet", (1_000_000_000, 1_000_000_000))
    assert to_sorted_rows(
        deliver(streaming.stream_change_landing, books(), []), "changes"
    ) == [(2,)]


def test_job_with_trigger_interval_runs_until_stopped(spark, books, tmp_path, output):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while TableSet(output / "change_landing").notes.get("batch") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    (tmp_path / "feed").mkdir()
    feed = Feed(str(tmp_path / "feed"), interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_change_landing, spark, books(), output.path, feed
        )
        try:
            for batch_id in range(2):
                write_rows(
                    tmp_path / "next.parquet",
                    CHANGES,
                    [change(batch_id, "2026-03-03", invoice(1))],
                )
                (tmp_path / "next.parquet").rename(
                    tmp_path / "feed" / f"{batch_id}.parquet"
                )
                wait_for_batch(batch_id)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_sorted_rows(future.result(), "changes", "invoices") == [(2, 1)]


def test_balance_updates_each_batch_and_ignores_stale_changes(books, deliver):
    source = books(invoices=[invoice(1), invoice(2, amount=50)])

    def balances_after(*rows):
        return to_sorted_rows(deliver(streaming.stream_payer_balance, source, rows))

    payer_change = change(2, "2026-03-04", invoice(1, os_id=2, amount=70))
    assert balances_after(payer_change) == [(1, "Norte", 1, 50), (2, "Sur", 1, 70)]
    stale_change = change(1, "2026-03-03", invoice(1, amount=999))
    assert balances_after(stale_change, make_delete_change(3, "2026-03-05", 2)) == [
        (1, "Norte", 0, 0),
        (2, "Sur", 1, 70),
    ]


def test_alert_fires_without_a_change_event_and_is_revised_by_late_changes(
    books, deliver, output
):
    not_yet_due = {"issued": "2026-02-01"}
    source = books(
        invoices=[invoice(1, **not_yet_due), invoice(2, **not_yet_due), invoice(3)]
    )
    day_46 = datetime(2026, 3, 19)

    def alerts_after(*rows):
        return to_sorted_rows(
            deliver(streaming.stream_overdue_alerts, source, rows),
            "id",
            "alert_ts",
            "still_overdue",
        )

    assert alerts_after() == [(1, day_46, True), (2, day_46, True)]
    assert (
        read_raised_alerts(
            TableSet(output / "overdue_alerts"), by=datetime(2026, 3, 18, 23, 59)
        ).count()
        == 0
    )
    on_time_payments = [
        change(i, "2026-03-18", paid(i, None, None, **not_yet_due)) for i in (1, 2)
    ]
    payment_reversal = change(3, "2026-04-01 09:30", invoice(2, **not_yet_due))
    assert alerts_after(*on_time_payments, payment_reversal) == [
        (2, datetime(2026, 4, 1, 9, 30), True)
    ]


def test_out_of_order_events_match_and_an_earlier_sent_event_retracts_the_match(
    books, deliver
):
    def days_between_after(*rows):
        return to_sorted_rows(
            deliver(streaming.stream_sent_to_collected, books(), rows), "days_between"
        )

    assert days_between_after(change(3, "2026-05-04 23:00", paid(1, None, None))) == []
    assert days_between_after(
        change(2, "2026-03-05 08:00", invoice(1, sent="hoy"))
    ) == [(60,)]
    assert (
        days_between_after(change(1, "2026-03-04 23:59", invoice(1, sent="hoy"))) == []
    )


def test_posting_merges_two_sessions_unless_it_exceeds_max_delay(
    books, deliver, output
):
    def make_posting(change_id: int, time: str, received: str | None = None) -> dict:
        return change(
            change_id,
            f"2026-03-03 {time}",
            paid(change_id, None, "2026-03-03"),
            received=received,
        )

    def sessions_after(*rows):
        return to_sorted_rows(
            deliver(streaming.stream_remittance_sessions, books(), rows),
            "postings",
            "amount",
        )

    first = make_posting(1, "09:00")
    last = make_posting(2, "10:00")
    too_late = make_posting(3, "09:30", "2026-03-06 09:30:01")
    assert sessions_after(first, last, too_late) == [(1, 100), (1, 100)]
    assert sessions_after(
        first, too_late, make_posting(4, "09:30", "2026-03-06 09:30:00")
    ) == [(3, 300)]
    assert to_sorted_rows(
        TableSet(output / "remittances").read(LATE_ARRIVALS), "cambio_id"
    ) == [(3,)]


def test_service_is_removed_from_report_when_its_gap_drops_below_threshold(
    books, deliver
):
    source = books(services=[service(1), service(2)])

    def gaps_after(*rows):
        report_df = deliver(
            streaming.stream_unstaffed_services, source, rows, ASSIGNMENTS
        )
        return to_sorted_rows(report_df, "service_id", "gap_days")

    assert gaps_after(assignment(1, "2025-08-01", "2025-11-30")) == [(1, 92), (2, 416)]
    assert gaps_after(assignment(1, "2026-01-01", "2026-02-20")) == [(2, 416)]
