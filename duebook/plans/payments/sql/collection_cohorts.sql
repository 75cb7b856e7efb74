WITH followed AS (
    SELECT date_trunc('month', issue_date)::DATE AS cohort, amount, paid_date,
        unnest(generate_series(0, date_diff('month', issue_date, DATE '2026-02-01')))::INT AS months_after
    FROM booked
    WHERE amount > 0 AND issue_date BETWEEN DATE '2023-01-01' AND DATE '2026-02-28'
)
SELECT cohort, months_after, sum(amount)::DECIMAL(28, 2) AS billed,
    coalesce(sum(amount) FILTER (paid_date <= last_day(cohort + to_months(months_after))), 0)::DECIMAL(28, 2)
        AS collected,
    collected::DOUBLE / billed::DOUBLE AS collected_share
FROM followed
GROUP BY cohort, months_after
