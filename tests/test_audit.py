"""Tests for the audit and data quality jobs, using hand-computed expected results."""

from datetime import date
from decimal import Decimal

from duebook.plans import audit, quality
from tests.support.books import assignment, invoice, paid, service
from tests.support.compare import to_sorted_rows


def test_outlier_requires_group_of_ten_and_more_than_five_deviations(spark, books):
    amounts = [98, 99, 99, 100, 100, 101, 101, 102, 105, "105.01"]
    peer_group = [
        invoice(invoice_id, amount=amount) for invoice_id, amount in enumerate(amounts)
    ]
    small_group = [
        invoice(100 + n, amount=amount, period="06-2025")
        for n, amount in enumerate(amounts[:8] + [900])
    ]
    outliers_df = audit.amount_outliers(spark, books(invoices=peer_group + small_group))
    assert to_sorted_rows(outliers_df) == [
        (9, "APOYO", "05-2025", Decimal("105.01"), 100, 1)
    ]


def test_sampling_point_on_boundary_selects_invoice_ending_there(spark, books):
    amounts = {1: 1, 2: "1.99", 3: "0.01", 4: 397, 5: -50}
    source = books(
        invoices=[
            *(invoice(n, amount=amount) for n, amount in amounts.items()),
            paid(6, None, None),
        ]
    )
    sample_df = audit.audit_sample(spark, source)
    assert to_sorted_rows(sample_df, "id", "running_amount", "hits") == [
        (1, 1, 1),
        (3, 3, 1),
        (4, 400, 198),
    ]


def test_double_billing_requires_same_payer_service_period_and_amount(spark, books):
    duplicates = [
        invoice(1),
        paid(2, None, None, invoice_no="A-1"),
        invoice(3, invoice_no=None),
    ]
    non_duplicates = [
        invoice(4, os_id=2),
        invoice(5, amount="100.01"),
        invoice(6, status="ANULADA"),
        invoice(7, service_id=2),
    ]
    invalid_period = [invoice(8, period="13-2025"), invoice(9, period="13-2025")]
    result_df = audit.double_billing(
        spark, books(invoices=duplicates + non_duplicates + invalid_period)
    )
    assert to_sorted_rows(
        result_df, "id", "original_id", "group_size", "same_number"
    ) == [(2, 1, 3, True), (3, 1, 3, False)]


def test_clients_cluster_transitively_by_first_name_within_one_edit(spark, books):
    names = {1: "Ana", 2: "ÁNAS ", 3: "Anis", 4: "Eva", 5: "Evita", 6: ""}
    services = [
        service(service_id, first_name=name) for service_id, name in names.items()
    ]
    services += [
        service(7, surname="Pas"),
        service(8, client_id=522),
        service(9, client_id=104),
    ]
    clusters_df = audit.duplicate_client_clusters(spark, books(services=services))
    assert to_sorted_rows(clusters_df) == [(101, 101, 3), (102, 101, 3), (103, 101, 3)]


def test_detects_invoice_number_gaps_and_reuse_per_series(spark, books):
    numbers = [
        "00001-00000003",
        "1-3",
        "1-4",
        "1-8",
        "2-20",
        "2-22",
        "1-5 ",
        "000001-6",
        None,
    ]
    source = books(
        invoices=[
            invoice(invoice_id, invoice_no=number)
            for invoice_id, number in enumerate(numbers)
        ]
    )
    gaps_df = audit.invoice_number_gaps(spark, source)
    assert to_sorted_rows(gaps_df) == [
        (1, 3, 3, "reused", 2),
        (1, 5, 7, "gap", 0),
        (2, 21, 21, "gap", 0),
    ]


def test_reissue_links_to_nearest_earlier_invoice_with_referenced_number(spark, books):
    first_number = "00001-00000001"
    second_number = "00001-00000002"
    invoices = [
        invoice(1, invoice_no=first_number, issued="2024-01-01"),
        invoice(2, invoice_no=first_number, issued="2026-02-20 10:00"),
        invoice(
            3, invoice_no=second_number, notes=f"Reemplaza a {first_number}. urgente"
        ),
        invoice(4, invoice_no=first_number, notes=f"Reemplaza a {second_number}"),
        invoice(5, notes=f"reemplaza a {second_number}"),
    ]
    chains_df = audit.reissue_chains(spark, books(invoices=invoices))
    assert to_sorted_rows(chains_df) == [
        (3, 2, 1, date(2026, 2, 20), 10, False),
        (4, 2, 2, date(2026, 2, 20), 10, True),
    ]


def test_date_strings_are_classified_by_first_matching_rule(spark, books):
    date_strings = [
        None,
        "",
        "2025-3-7",
        "2025-03-07",
        "2025-03-08\n",
        " 2024-01-01",
        "2025-02-30",
        "0000-01-01",
    ]
    source = books(
        invoices=[
            invoice(invoice_id, issued=text)
            for invoice_id, text in enumerate(date_strings)
        ]
    )
    audit_df = (
        quality.date_text_audit(spark, source)
        .filter("column_name = 'cbtefch'")
        .drop("column_name")
    )
    assert to_sorted_rows(audit_df) == [
        ("empty", 1, 1, None, None),
        ("lenient_only", 2, 2, date(2024, 1, 1), date(2025, 3, 8)),
        ("missing", 1, 0, None, None),
        ("strict", 2, 2, date(2025, 3, 7), date(2025, 3, 7)),
        ("unreadable", 2, 2, None, None),
    ]


def test_status_matching_ignores_only_case_and_accents(spark, books):
    spellings = [
        None,
        "pendiénte",
        " COBRADA  TOTAL",
        "PEND\u200bIENTE",
        "COBRADA TOTAL",
    ]
    source = books(
        invoices=[
            invoice(invoice_id, status=status)
            for invoice_id, status in enumerate(spellings)
        ]
    )
    assert to_sorted_rows(
        quality.status_spelling_audit(spark, source), "spelling", "matched", "near_miss"
    ) == [
        (None, None, None),
        (" COBRADA  TOTAL", None, "COBRADA TOTAL"),
        ("COBRADA TOTAL", "COBRADA TOTAL", None),
        ("PEND\u200bIENTE", None, None),
        ("pendiénte", "PENDIENTE", None),
    ]


def test_each_service_gets_first_matching_exclusion_reason(spark, books):
    cases = {
        "inactive": {"state": None, "assignee_id": 5},
        "staffed": {"assignee_id": 5, "service_type": None},
        "no_type": {"service_type": None, "client_id": None},
        "excluded_type": {"service_type": "térapias"},
        "no_client": {"client_id": None},
        "excluded_client": {"client_id": 522},
        "no_date": {"activated": None},
        "recent": {"activated": "2026-01-01"},
        "reported": {},
    }
    services = [
        service(service_id, **columns)
        for service_id, columns in enumerate(cases.values())
    ]
    source = books(
        services=services, assignments=2 * [assignment(8, "2025-06-01", "2025-12-31")]
    )
    reasons = to_sorted_rows(quality.unstaffed_exclusion_reasons(spark, source))
    assert [row[-1] for row in reasons] == list(cases)
    assert reasons[-2:] == [(7, 0, 60, "recent"), (8, 2, 61, "reported")]
