"""Tests for the staffing jobs against hand-computed results. The run date is 60 days after 2026-01-01."""

from datetime import date

from duebook.plans import staffing
from tests.support.books import assignment, invoice, service
from tests.support.compare import to_sorted_rows


def test_finds_gaps_between_assignments_and_open_gaps_only_for_active_services(
    spark, books
):
    periods = [
        ("2025-01-12", "2025-03-31"),
        ("2025-02-01", "2025-02-10"),
        ("2025-04-01", "2025-04-30"),
    ]
    assignments = [
        assignment(1, *period) for period in [*periods, ("2025-06-30", "2025-12-31")]
    ]
    services = [service(1), service(2, state=0), service(3, activated="2026-03-03")]
    assert to_sorted_rows(
        staffing.staffing_gaps(spark, books(services=services, assignments=assignments))
    ) == [
        (1, date(2025, 1, 10), date(2025, 1, 11), 2, False, False),
        (1, date(2025, 5, 1), date(2025, 6, 29), 60, False, False),
        (1, date(2026, 1, 1), date(2026, 3, 2), 61, True, True),
    ]


def test_assignments_overlap_on_a_shared_day_but_not_when_adjacent_or_duplicated(
    spark, books
):
    overlapping = [
        ("2025-01-01", "2025-01-10"),
        ("2025-01-10", None),
        ("2026-03-01", None),
        ("2026-03-02", "2026-09-01"),
    ]
    adjacent = 2 * [("2025-01-01", "2025-01-10"), ("2025-01-11", None)]
    source = books(
        assignments=[
            *(assignment(1, *p) for p in overlapping),
            *(assignment(2, *p) for p in adjacent),
        ]
    )
    assert to_sorted_rows(staffing.overlapping_assignments(spark, source)) == [
        (1, 3, date(2025, 1, 10), date(2026, 3, 2), 3)
    ]


def test_assignee_is_compared_with_assignments_active_on_run_date(spark, books):
    services = [
        service(1, assignee_id=7),
        service(2),
        service(3, state=None, assignee_id=7),
        service(4, assignee_id=7),
    ]
    end_dates = {1: "2026-03-01", 2: "2026-03-02", 4: None}
    source = books(
        services=services,
        assignments=2
        * [assignment(n, "2025-01-01", end) for n, end in end_dates.items()],
    )
    assert to_sorted_rows(staffing.assignee_mismatches(spark, source)) == [
        (1, 7, 0, "assignee_without_assignment"),
        (2, None, 1, "assignment_without_assignee"),
        (3, 7, 0, "inactive_but_staffed"),
    ]


def test_time_to_first_assignment_counts_services_unassigned_after_sixty_days(
    spark, books
):
    activation_dates = {
        1: "2025-12-01",
        2: "2025-12-01",
        3: "2025-12-01",
        4: "2025-12-31",
        5: "2026-01-01",
    }
    start_dates = {1: "2025-11-01", 2: "2026-01-30", 3: "2026-01-31", 4: "2026-03-03"}
    source = books(
        services=[
            service(service_id, activated=day)
            for service_id, day in activation_dates.items()
        ],
        assignments=[assignment(*start) for start in start_dates.items()],
    )
    assert to_sorted_rows(staffing.time_to_first_assignment(spark, source)) == [
        (date(2025, 12, 1), "APOYO", 4, 3, 121 / 3, 61, 2),
        (date(2026, 1, 1), "APOYO", 1, 0, None, None, 0),
    ]


def test_month_is_billed_by_any_non_void_invoice_in_either_view(spark, books):
    source = books(
        assignments=[
            assignment(1, "2024-12-01", "2025-05-02"),
            assignment(1, "2025-05-01", "2025-05-03"),
        ],
        invoices=[
            invoice(1, period="01-2025", status=None),
            invoice(2, period="02-2025", status="anulada"),
            invoice(3, period="5-2025"),
        ],
        typed_invoices=[invoice(4, period="03-2025"), invoice(5, period="04-2025")],
    )
    unbilled_df = staffing.unbilled_service_months(spark, source)
    assert to_sorted_rows(unbilled_df) == [
        (1, date(2025, 2, 1), 101, 28),
        (1, date(2025, 5, 1), 101, 3),
    ]
