"""Tests for the four weekly reports on synthetic data with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from duebook import STANDARD
from duebook.plans import quality, weekly
from tests.support.books import (
    assignment,
    invoice,
    paid,
    service,
    make_tags,
    write_dataset,
)
from tests.support.compare import assert_same_rows, to_sorted_rows

INVOICES = [
    invoice(
        1,
        amount="100.50",
        issued="2026-01-15",
        sent="2026-01-20",
        period="01-2026",
        notes="reclamo",
    ),
    invoice(2, issued="2026-01-16"),
    invoice(3, issued="2025-01-01", status="pendiénte", os_id=2, service_id=2),
    invoice(4, issued="2024-12-31"),
    invoice(5, issued="2026-03-04"),
    invoice(6, issued=None),
    invoice(7, issued="sin fecha"),
    invoice(8, issued="2025-06-01 10:30:00"),
    invoice(9, status="PENDIENTE "),
    invoice(10, os_id=9),
    invoice(11, service_id=None),
    invoice(12, issued="2025-3-7"),
    paid(21, sent="2025-05-02", on="2025-05-02"),
    paid(
        22,
        sent="2025-05-02",
        on="2025-07-01 10:30:00",
        status="cobrada parcial",
        service_id=8,
    ),
    paid(23, sent="2025-05-02", on="2025-07-02"),
    paid(24, sent="2025-05-02", on="2025-05-01"),
    paid(25, sent=None, on="2025-05-10"),
    paid(26, sent="2025-05-02", on="sin fecha"),
    paid(27, sent="2025-01-02", on="2025-01-10", issued="2024-12-31"),
]

SERVICES = [
    service(1),
    service(2, first_name=None, surname="Gil", activated="2025-12-31"),
    service(3, activated="2026-01-01"),
    service(4, first_name="Sol", surname="Mar", activated="2025-10-01"),
    service(5, service_type="Terápias"),
    service(6, assignee_id=7),
    service(7, state=0),
    service(8, client_id=522),
    service(9, service_type=None),
    service(10, client_id=None),
    service(11, activated=None),
    service(12),
]

ASSIGNMENTS = [
    assignment(1, "2025-02-01", "2025-06-30"),
    assignment(1, "2025-08-01", "2025-11-30"),
    assignment(4, "2025-10-15"),
    assignment(4, "2025-11-20"),
    assignment(12, "2025-02-01", "2026-02-20"),
]

TAGS = [
    *make_tags(1, "auditar", "urgente"),
    *make_tags(21, "ok", "ok"),
    *make_tags(99, "suelta"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("by_hand")
    return write_dataset(
        folder, invoices=INVOICES, services=SERVICES, assignments=ASSIGNMENTS, tags=TAGS
    )


def test_overdue_starts_on_day_46_and_returns_one_row_per_tag(spark, source):
    report = weekly.overdue_invoices(spark, source).toArrow()
    assert to_sorted_rows(
        report, "invoice_no", "age_days", "status", "payer", "client", "tag"
    ) == [
        ("A-1", 46, "PENDIENTE", "Norte", "Paz, Ana", "auditar"),
        ("A-1", 46, "PENDIENTE", "Norte", "Paz, Ana", "urgente"),
        ("A-12", 360, "PENDIENTE", "Norte", "Paz, Ana", None),
        ("A-3", 425, "pendiénte", "Sur", "Gil, None", None),
    ]
    first_row = to_sorted_rows(
        report,
        "invoice_no",
        "amount",
        "issue_date",
        "sent_date",
        "period",
        "annotation",
        "notes",
    )[0]
    assert first_row == (
        "A-1",
        Decimal("100.50"),
        date(2026, 1, 15),
        "2026-01-20",
        "01-2026",
        "",
        "reclamo",
    )


def test_pending_includes_all_years_and_future_dated_invoices(spark, source):
    ages = to_sorted_rows(
        weekly.pending_invoices(spark, source), "invoice_no", "age_days"
    )
    assert ages == [
        ("A-1", 46),
        ("A-1", 46),
        ("A-12", 360),
        ("A-2", 45),
        ("A-3", 425),
        ("A-4", 426),
        ("A-5", -2),
    ]


def test_collection_window_includes_days_0_and_60_on_any_run_date(spark, source):
    report = weekly.collected_on_time(spark, source).toArrow()
    assert to_sorted_rows(report, "invoice_no", "paid_date", "tag") == [
        ("A-21", "2025-05-02", "ok"),
        ("A-21", "2025-05-02", "ok"),
        ("A-22", "2025-07-01 10:30:00", None),
    ]
    assert_same_rows(
        weekly.collected_on_time(
            spark, source, STANDARD.but(as_of=datetime(2020, 1, 1))
        ),
        report,
    )


def test_unstaffed_services_are_sorted_by_gap_ascending(spark, source):
    assert [
        tuple(row) for row in weekly.unstaffed_services(spark, source).collect()
    ] == [
        (2, None, None, 61),
        (1, "Paz, Ana", "30-11-2025", 92),
        (4, "Mar, Sol", "15-10-2025", 152),
    ]


def test_only_non_null_unparseable_dates_are_rejected(spark, source):
    assert to_sorted_rows(weekly.reject_bad_dates(spark, source)) == [
        ("A-7", "sin fecha", "unreadable_issue_date"),
        ("A-8", "2025-06-01 10:30:00", "text_beside_issue_date"),
    ]


def test_manifest_counts_rows_before_and_after_date_parsing(spark, source):
    assert weekly.weekly_run(spark, source).first().asDict() == {
        "run_date": date(2026, 3, 2),
        "pending_in_years": 7,
        "pending_all": 10,
        "overdue": 4,
        "pending": 7,
        "collected": 3,
        "unstaffed": 3,
        "rejected": 2,
        "publish": True,
    }


def test_digest_counts_each_invoice_once(spark, source):
    assert to_sorted_rows(
        weekly.weekly_digest(spark, source), "report", "items", "amount", "max_days"
    ) == [
        ("collected_on_time", 2, 200, 60),
        ("overdue_invoices", 3, Decimal("300.50"), 425),
        ("pending_invoices", 6, Decimal("600.50"), 426),
        ("unstaffed_services", 3, None, 152),
    ]


def test_reports_respect_custom_settings(spark, source):
    settings = STANDARD.but(
        years=(2024, 2026),
        overdue_days=44,
        collection_days=8,
        max_gap_days=400,
        excluded_types=(),
        excluded_clients=(),
    )
    overdue_df = weekly.overdue_invoices(spark, source, settings)
    assert to_sorted_rows(overdue_df, "invoice_no") == [
        ("A-1",),
        ("A-1",),
        ("A-2",),
        ("A-4",),
    ]
    assert to_sorted_rows(
        weekly.collected_on_time(spark, source, settings), "invoice_no"
    ) == [("A-27",)]
    assert to_sorted_rows(
        weekly.unstaffed_services(spark, source, settings), "service_id"
    ) == [(5,), (8,)]
    custom_status_settings = STANDARD.but(pending_status="pendiente ")
    assert to_sorted_rows(
        weekly.pending_invoices(spark, source, custom_status_settings), "invoice_no"
    ) == [("A-9",)]


def test_exclusion_reason_is_the_first_failed_check(spark, source):
    assert to_sorted_rows(
        quality.overdue_exclusion_reasons(spark, source).filter("id <= 12")
    ) == [
        (1, "reported", 2),
        (2, "not_due", 0),
        (3, "reported", 1),
        (4, "other_year", 0),
        (5, "not_due", 0),
        (6, "no_date", 0),
        (7, "bad_date", 0),
        (8, "bad_date", 0),
        (9, "not_pending", 0),
        (10, "unknown_payer", 0),
        (11, "unknown_service", 0),
        (12, "reported", 1),
    ]


def test_duplicate_service_rows_fan_out_invoice_rows_but_not_staffing_rows(
    spark, books
):
    source = books(
        invoices=[invoice(1)],
        services=2 * [service(1)],
        tags=make_tags(1, "a", "b", "b"),
    )
    assert weekly.overdue_invoices(spark, source).count() == 6
    assert weekly.unstaffed_services(spark, source).count() == 1
