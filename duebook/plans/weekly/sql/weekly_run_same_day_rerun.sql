WITH runs(run_no, run_date, years, overdue_days) AS (
    VALUES (1, DATE '2026-02-23', [2025, 2026], 45),
        (2, DATE '2026-03-02', [2025, 2026], 45),
        (3, DATE '2026-03-02', [2026], 365)
),
computed AS (
    SELECT run_no, run_date, report, opens_gate, (
        SELECT count(*)
        FROM report_candidates AS candidate
        WHERE candidate.report = reports.report
            AND (issue_year IS NULL OR list_contains(years, issue_year))
            AND (days IS NULL OR days - (DATE '2026-03-02' - run_date) > if(opens_gate, overdue_days, 60))
    ) AS row_count
    FROM runs, reports
),
published AS (
    SELECT * FROM computed QUALIFY bool_or(opens_gate AND row_count > 0) OVER (PARTITION BY run_no)
)
SELECT run_date, report, arg_max(row_count, run_no) AS row_count
FROM (SELECT run_no, run_date, report, row_count FROM published UNION ALL SELECT 0, run_date, report, 0 FROM computed)
GROUP BY ALL
