"""Tests for the payment jobs, using small datasets with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from duebook.plans import payments
from tests.support.books import invoice, paid
from tests.support.compare import to_sorted_rows

SENT_DATE = date(2025, 6, 1)


def invoice_paid_after(invoice_id: int, days: int, **columns) -> dict:
    return paid(invoice_id, str(SENT_DATE), str(SENT_DATE + timedelta(days)), **columns)


def test_payment_is_late_after_60_days(spark, books):
    source = books(
        invoices=[
            invoice_paid_after(1, 60),
            invoice_paid_after(2, 61),
            invoice_paid_after(3, 90, issued="2024-12-31"),
        ]
    )
    assert to_sorted_rows(
        payments.collected_late(spark, source), "id", "deadline", "days_late"
    ) == [(2, date(2025, 7, 31), 1)]


def test_scorecard_classifies_invoices_into_four_categories_and_allows_tied_ranks(
    spark, books
):
    first_payer_invoices = [
        invoice_paid_after(1, 0),
        invoice_paid_after(2, 60),
        invoice_paid_after(3, 61),
        invoice_paid_after(4, -1),
        paid(5, str(SENT_DATE), None),
    ]
    first_payer_invoices += [
        invoice(6, sent="2025-12-31"),
        invoice(7, sent="2026-01-01"),
        invoice_paid_after(8, 5, status="ANULADA"),
    ]
    other_invoices = [
        invoice_paid_after(n, days, os_id=n // 10)
        for n, days in {20: 5, 21: 70, 22: 70, 30: 70}.items()
    ]
    source = books(
        invoices=first_payer_invoices + other_invoices,
        payers=[{"os_id": os_id} for os_id in range(1, 5)],
    )
    assert to_sorted_rows(payments.payer_scorecard(spark, source).drop("payer")) == [
        (1, 6, 2, 1, 2, 1, 1 / 3, 100, 1),
        (2, 3, 1, 2, 0, 0, 1 / 3, 0, 1),
        (3, 1, 0, 1, 0, 0, 0, 0, 3),
        (4, 0, 0, 0, 0, 0, None, 0, None),
    ]


def test_percentiles_use_nearest_rank_method(spark, books):
    invoices = [
        invoice_paid_after(n, 10 * n, amount=100 if n in (1, 4) else 0)
        for n in range(11)
    ] + [invoice_paid_after(99, -1)]
    assert to_sorted_rows(
        payments.days_to_pay_percentiles(spark, books(invoices=invoices))
    ) == [(1, 11, 50, 90, 100, 50, 25)]


def test_survival_curve_censors_unpaid_invoices_at_days_outstanding(spark, books):
    censored_invoices = [
        invoice(3, sent="2026-02-20"),
        invoice(4, sent="2026-02-21"),
        paid(5, "2026-03-01", "2026-03-03"),
    ]
    curve_df = payments.payment_survival_curve(
        spark,
        books(
            invoices=[
                invoice_paid_after(1, 10),
                invoice_paid_after(2, 11),
                *censored_invoices,
            ]
        ),
    )
    assert to_sorted_rows(curve_df) == [
        (1, 10, 3, 1, pytest.approx(2 / 3)),
        (1, 11, 1, 1, 0),
    ]


def test_cohort_has_one_row_per_month_through_last_complete_month(spark, books):
    december = {"issued": "2025-12-15"}
    invoices = [
        paid(1, None, "2025-12-31", **december),
        paid(2, None, "2026-02-01", **december),
    ]
    invoices += [
        paid(3, None, "2026-03-01", **december),
        invoice(4, **december),
        invoice(5, issued="2026-03-01"),
    ]
    cohorts_df = payments.collection_cohorts(spark, books(invoices=invoices))
    assert to_sorted_rows(cohorts_df.drop("cohort")) == [
        (0, 400, 100, 0.25),
        (1, 400, 100, 0.25),
        (2, 400, 200, 0.5),
    ]


def test_on_time_dispatch_threshold_is_inclusive(spark, books):
    sent_dates = ["2025-06-01", "2025-06-08", "2025-06-09", "2025-05-31", None]
    source = books(
        invoices=[
            *(invoice(n, sent=day) for n, day in enumerate(sent_dates)),
            invoice(9, issued="2026-03-03"),
        ]
    )
    assert to_sorted_rows(payments.dispatch_delays(spark, source, days=7)) == [
        (SENT_DATE, 5, 2, 1, 2, 5, 100)
    ]


def test_late_payment_cost_uses_lower_median_of_fee_increases(spark, books):
    fees = [
        (1, "01", 100),
        (1, "02", 110),
        (1, "02", 125),
        (2, "01", 100),
        (2, "02", 200),
        (1, "04", 900),
    ]
    price_index_invoices = [
        invoice(
            invoice_id,
            os_id=None,
            service_id=service_id,
            period=f"{month}-2023",
            amount=fee,
        )
        for invoice_id, (service_id, month, fee) in enumerate(fees)
    ]
    january = {"issued": "2023-01-31", "period": None}
    included_invoices = [
        invoice(11, **january),
        paid(12, None, "2023-01-31", **january),
        paid(13, None, "2023-02-01", **january),
    ]
    excluded_invoices = [
        paid(21, None, "2026-03-03", **january),
        invoice(22, issued="2022-12-31", period=None),
    ]
    source = books(
        invoices=[
            *price_index_invoices,
            *included_invoices,
            *excluded_invoices,
            invoice(14, issued="2026-03-02", period=None),
        ]
    )
    assert to_sorted_rows(payments.late_payment_cost(spark, source)) == [
        (1, date(2023, 1, 1), 1, 3, 300, pytest.approx(20), pytest.approx(20)),
        (1, date(2026, 3, 1), 1.25, 1, 100, 0, 0),
    ]
