WITH computed AS (
    SELECT run_date, report, opens_gate, (
        SELECT count(*)
        FROM report_candidates AS candidate
        WHERE candidate.report = reports.report
            AND (issue_year IS NULL OR issue_year IN (2025, 2026))
            AND (days IS NULL OR days - (DATE '2026-03-02' - run_date) > if(opens_gate, 45, 60))
    ) AS row_count
    FROM (VALUES (DATE '2026-02-23'), (DATE '2026-03-02')) AS runs(run_date), reports
),
published AS (
    SELECT * FROM computed QUALIFY bool_or(opens_gate AND row_count > 0) OVER (PARTITION BY run_date)
)
SELECT 'stopped' AS stage, report, run_date, row_count FROM published WHERE run_date = DATE '2026-02-23'
UNION ALL
SELECT 'restarted', report, run_date, row_count FROM published QUALIFY run_date = max(run_date) OVER ()
