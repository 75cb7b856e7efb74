"""Tests for the receivables jobs, with hand-computed results. An invoice issued 2026-01-15 is 46 days old on the run date."""

from datetime import date
from pathlib import Path

import pytest

from duebook.plans import receivables, steps, weekly
from tests.support.books import invoice, paid, service, make_tags
from tests.support.compare import to_sorted_rows

DUE, NOT_DUE = "2026-01-15", "2026-01-16"


def test_aging_step_applies_optional_age_threshold(spark, books):
    issue_dates = {1: DUE, 2: NOT_DUE, 3: "2024-03-02", 4: "2026-03-05", 5: "ayer"}
    source = books(
        invoices=[
            *(
                invoice(invoice_id, issued=day)
                for invoice_id, day in issue_dates.items()
            ),
            paid(6, None, None),
        ]
    )
    assert to_sorted_rows(steps.age_invoices(spark, source), "age_days") == [
        (-3,),
        (45,),
        (46,),
        (730,),
    ]
    assert to_sorted_rows(
        steps.age_invoices(spark, source, older_than=45), "age_days", "annotation"
    ) == [(46, ""), (730, "")]


def test_timestamp_age_is_floored_to_whole_elapsed_days(spark, books):
    issue_timestamps = [
        "2026-01-15 11:00:00",
        "2026-01-15 11:00:01",
        "2026-03-02 12:00:00",
        "2024-12-31 11:00:00",
    ]
    source = books(
        typed_invoices=[
            invoice(invoice_id, issued=timestamp)
            for invoice_id, timestamp in enumerate(issue_timestamps)
        ]
    )
    report_df = weekly.pending_invoices_typed_dates(spark, source)
    assert to_sorted_rows(report_df, "age_days", "overdue") == [
        (-1, False),
        (45, False),
        (46, True),
        (426, False),
    ]


def test_ledger_has_one_row_per_invoice_partitioned_by_year(spark, books, output):
    source = books(
        invoices=[
            invoice(1, status="pendiénte "),
            invoice(2, issued="ayer", os_id=9, service_id=9),
        ],
        typed_invoices=[invoice(3, issued="2024-12-31 23:59")],
        services=2 * [service(1, first_name=None)],
        tags=make_tags(1, "b", "B", "b", None),
    )
    ledger_df = receivables.invoice_ledger(spark, source, output=output.path)
    assert to_sorted_rows(
        ledger_df, "id", "issue_date", "status", "payer", "client", "tags"
    ) == [
        (1, date(2025, 6, 1), "PENDIENTE ", "Norte", "Paz, None", ["B", "b"]),
        (2, None, "PENDIENTE", None, None, []),
        (3, date(2024, 12, 31), "PENDIENTE", "Norte", "Paz, None", []),
    ]
    year_partitions = {
        Path(file).parent.name.partition("=")[2] for file in ledger_df.inputFiles()
    }
    assert year_partitions == {"2024", "2025", "__HIVE_DEFAULT_PARTITION__"}


def test_worklist_returns_top_20_by_amount_then_age_then_id(spark, books):
    edge_cases = [
        invoice(30, amount=500, issued=DUE),
        invoice(31, issued="2025-05-31"),
        invoice(32, amount=None),
    ]
    source = books(
        invoices=[
            *map(invoice, range(1, 21)),
            *edge_cases,
            invoice(33, amount=900, issued=NOT_DUE),
        ]
    )
    worklist = to_sorted_rows(
        receivables.overdue_worklist(spark, source), "priority", "id", "payer_overdue"
    )
    assert worklist == [
        (priority, invoice_id, 23)
        for priority, invoice_id in enumerate([30, 31, *range(1, 19)], start=1)
    ]


def test_statement_orders_charges_before_same_day_payments(spark, books):
    invoices = [
        paid(1, None, "2025-06-01", amount=70),
        invoice(2, paid="2025-06-05"),
        paid(3, None, "2025-05-31"),
    ]
    invoices.append(invoice(4, issued="2025-1-9", amount=-5))
    statement_df = receivables.payer_statement(spark, books(invoices=invoices))
    assert to_sorted_rows(
        statement_df, "line_no", "kind", "id", "movement", "balance"
    ) == [
        (1, "charge", 4, -5, -5),
        (2, "charge", 1, 70, 65),
        (3, "charge", 2, 100, 165),
        (4, "payment", 1, -70, 95),
    ]


def test_tier_uses_cumulative_share_of_higher_ranked_clients(spark, books):
    invoices = [
        invoice(n, service_id=n, amount=amount)
        for n, amount in {1: 5, 2: 40, 3: 40, 4: 15}.items()
    ]
    source = books(
        invoices=[*invoices, invoice(5, amount=-9)], services=map(service, range(1, 5))
    )
    ranking_df = receivables.overdue_client_concentration(spark, source)
    expected = [
        (1, 102, 0.4, "A"),
        (2, 103, 0.8, "A"),
        (3, 104, 0.95, "B"),
        (4, 101, 1.0, "C"),
    ]
    assert (
        to_sorted_rows(ranking_df, "place", "client_id", "running_share", "tier")
        == expected
    )


def test_client_is_at_risk_with_overdue_invoice_on_any_service(spark, books):
    services = [
        service(1, assignee_id=5),
        service(2, client_id=101, activated="2025-12-31"),
    ]
    services += [service(3, activated="2026-01-01"), service(4)]
    invoices = [
        invoice(1, issued=DUE),
        invoice(2, service_id=3),
        invoice(3, service_id=4, issued=NOT_DUE),
    ]
    at_risk_df = receivables.clients_at_risk(
        spark, books(invoices=invoices, services=2 * services)
    )
    assert to_sorted_rows(at_risk_df) == [(101, 1, 100, 46, 1, 61)]


def test_unsent_invoices_are_overdue_with_missing_or_unparseable_sent_date(
    spark, books
):
    sent_dates = [None, "", "2025-02-30", " 2025-6-2 por correo"]
    source = books(
        invoices=[
            *(invoice(n, sent=text) for n, text in enumerate(sent_dates)),
            invoice(9, issued=NOT_DUE),
        ]
    )
    unsent_df = receivables.unsent_invoices(spark, source)
    assert to_sorted_rows(unsent_df, "id", "cause") == [
        (0, "never_sent"),
        (1, "never_sent"),
        (2, "unreadable_date"),
    ]


def test_overdue_amount_is_split_across_distinct_invoice_tags(spark, books):
    invoices = [
        invoice(1, issued=DUE),
        invoice(2, issued="2026-01-11", amount=30),
        invoice(3, issued=DUE, amount=7),
    ]
    source = books(
        invoices=invoices,
        tags=make_tags(1, "a", " Á", "b") + make_tags(2, "A") + make_tags(3, " ", None),
    )
    by_tag_df = receivables.overdue_by_tag(spark, source)
    assert to_sorted_rows(by_tag_df) == [
        ("", 1, 7, 7, 46),
        ("A", 2, 130, 80, 48),
        ("B", 1, 100, 50, 46),
    ]


def test_tag_pair_requires_minimum_support_of_five_invoices(spark, books):
    tags_by_invoice = {
        0: "abc",
        1: "abc",
        2: "abc",
        3: "abc",
        4: "ab",
        5: "a",
        6: "d",
        7: "d",
        8: "d",
        99: "abc",
    }
    tags = [
        tag
        for invoice_id, names in tags_by_invoice.items()
        for tag in make_tags(invoice_id, *names)
    ]
    pairs_df = receivables.tag_pairs(
        spark,
        books(invoices=[paid(0, None, None), *map(invoice, range(1, 10))], tags=tags),
    )
    assert to_sorted_rows(pairs_df) == [
        ("A", "B", 5, pytest.approx(5 * 9 / (6 * 5)), 0.8)
    ]


@pytest.fixture
def new_and_old_payer(books) -> str:
    """Build a dataset where payer 1 pays half of its invoices at 0-45 days and the rest at 46-90, and payer 2 is new."""
    paid_invoices = [
        paid(1, None, "2025-07-10", issued="2025-06-10"),
        paid(2, None, "2025-08-10", issued="2025-06-10"),
    ]
    return books(
        invoices=[
            *paid_invoices,
            invoice(3, os_id=2, issued="2026-01-05"),
            invoice(4, os_id=2, issued="2026-03-01"),
        ]
    )


def test_collection_odds_follow_markov_chain_and_band_without_transitions_is_absorbing(
    spark, new_and_old_payer
):
    assert to_sorted_rows(
        receivables.collection_odds_by_horizon(spark, new_and_old_payer, months=2)
    ) == [
        (1, "0-45", 1, 2, 0.5),
        (1, "0-45", 2, 2, 1.0),
        (1, "46-90", 1, 1, 1.0),
        (1, "46-90", 2, 1, 1.0),
        (2, "0-45", 1, 1, 0.0),
        (2, "0-45", 2, 1, 0.0),
    ]


@pytest.mark.parametrize("months, provision_when_young", [(1, 100), (12, 0)])
def test_new_payer_falls_back_to_pooled_rates_for_later_bands(
    spark, new_and_old_payer, months, provision_when_young
):
    provision_df = receivables.doubtful_debt_provision(
        spark, new_and_old_payer, months=months
    )
    assert to_sorted_rows(provision_df, "os_id", "band", "provision") == [
        (2, "0-45", provision_when_young),
        (2, "46-90", 0),
    ]
