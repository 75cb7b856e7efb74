"""Tests that the approximate jobs stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from duebook.plans import payments, receivables
from duebook.plans.receivables.ledger import merge_client_sketches
from duebook.sinks.attempts import read_table
from tests.support.books import invoice, paid, service, write_dataset
from tests.support.compare import assert_same_rows, run_reference_sql, to_sorted_rows


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """A high-cardinality dataset with more distinct values than any of the sketches can represent exactly."""
    rng = Random(6)

    def random_foreign_keys() -> dict:
        return {"os_id": rng.choice([1, 1, 2]), "service_id": rng.randint(1, 30_000)}

    def random_note(invoice_id: int) -> str:
        return (
            f"motivo {int(rng.expovariate(0.05))}"
            if rng.random() < 0.4
            else f"trámite {invoice_id}"
        )

    def random_paid_date() -> str:
        return f"{rng.choice([2020, 2020, 2021, 2025])}-{rng.randint(1, 12)}-{rng.randint(1, 28)}"

    pending = [
        invoice(i, notes=random_note(i), **random_foreign_keys()) for i in range(40_000)
    ]
    collected = [
        paid(
            -i,
            "2020-1-1",
            random_paid_date(),
            issued="2020-1-1",
            **random_foreign_keys(),
        )
        for i in range(1, 9000)
    ]
    services = map(service, range(1, 30_001))
    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        invoices=pending + collected,
        services=services,
    )


@pytest.fixture(params=["awkward", "crowded"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percentage_point(spark, source):
    exact_sql = "SELECT os_id, list(days_to_pay ORDER BY days_to_pay) FROM payments GROUP BY ROLLUP (os_id)"
    days_by_payer = dict(to_sorted_rows(run_reference_sql(exact_sql, source)))
    quantiles = to_sorted_rows(payments.approx_days_to_pay_quantiles(spark, source))
    assert [row[:2] for row in quantiles] == [
        (os_id, pct) for os_id in days_by_payer for pct in (50, 75, 90, 99)
    ]
    for os_id, pct, invoice_count, value in quantiles:
        days = days_by_payer[os_id]
        assert invoice_count == len(days) and value in days
        assert 100 * bisect_left(days, value) <= (pct + 1) * invoice_count
        assert 100 * bisect_right(days, value) >= (pct - 1) * invoice_count


def test_client_counts_are_within_five_percent_and_match_stored_sketches(
    spark, source, output
):
    exact_sql = """
        SELECT os_id, year(issue_date), count(*), count(DISTINCT prestacion_alumno)
        FROM invoices JOIN services USING (prestacion_id)
        WHERE os_id IS NOT NULL AND issue_date IS NOT NULL AND prestacion_alumno IS NOT NULL
        GROUP BY CUBE (1, 2)
    """
    result_df = receivables.approx_billed_clients(spark, source, output.path)
    for estimate, exact in zip(
        to_sorted_rows(result_df),
        to_sorted_rows(run_reference_sql(exact_sql, source)),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])
    assert_same_rows(
        merge_client_sketches(read_table(output / "client_summaries")), result_df
    )


def test_frequent_notes_are_all_reported_and_rare_notes_are_excluded(spark, source):
    exact_sql = """
        SELECT trim(upper(strip_accents(notes)), ' ') AS note, count(*)
        FROM invoices WHERE is_pending AND note <> '' GROUP BY note
    """
    exact_counts = dict(to_sorted_rows(run_reference_sql(exact_sql, source)))
    total = sum(exact_counts.values())
    reported_rows = to_sorted_rows(
        receivables.approx_frequent_pending_notes(spark, source)
    )
    assert {note for note, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in reported_rows
    }
    for note, estimate, reported_total in reported_rows:
        assert reported_total == total
        assert (
            exact_counts[note] >= 0.004 * total
            and abs(estimate - exact_counts[note]) <= 0.001 * total
        )
