WITH windows AS (
    SELECT os_id, monday::DATE AS run_date,
        count(*) FILTER (monday::DATE - paid_date BETWEEN 1 AND 28) AS recent_invoices,
        sum(days_to_pay) FILTER (monday::DATE - paid_date BETWEEN 1 AND 28) AS recent_sum,
        count(*) FILTER (monday::DATE - paid_date BETWEEN 29 AND 210) AS base_invoices,
        sum(days_to_pay) FILTER (monday::DATE - paid_date BETWEEN 29 AND 210) AS base_sum
    FROM payments, generate_series(DATE '2025-01-06', DATE '2026-03-02', INTERVAL 7 DAY) AS mondays(monday)
    GROUP BY os_id, monday
)
SELECT os_id, run_date, recent_invoices, recent_sum / recent_invoices AS recent_days,
    base_invoices, base_sum / base_invoices AS base_days,
    recent_invoices >= 5 AND base_invoices >= 5 AND 4 * recent_sum * base_invoices > 5 * base_sum * recent_invoices
        AS slowing
FROM windows
