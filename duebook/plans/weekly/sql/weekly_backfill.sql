SELECT monday::DATE AS run_date, count(issue_date) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS listed_amount, max(monday::DATE - issue_date)::INT AS max_age_days
FROM generate_series(DATE '2025-09-01', DATE '2026-03-02', INTERVAL 7 DAY) AS mondays(monday)
LEFT JOIN pending_lines ON year(issue_date) IN (2025, 2026) AND issue_date + 45 < monday::DATE
GROUP BY monday
