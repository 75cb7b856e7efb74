WITH computed AS (
    SELECT report_year, report, opens_gate, (
        SELECT count(*)
        FROM report_candidates AS candidate
        WHERE candidate.report = reports.report
            AND (issue_year IS NULL OR issue_year = report_year) AND (days IS NULL OR days > 45)
    ) AS computed_rows
    FROM (VALUES (2026), (2030)) AS runs(report_year), reports
)
SELECT report_year, report, computed_rows,
    bool_or(opens_gate AND computed_rows > 0) OVER (PARTITION BY report_year) AS publish,
    CASE WHEN publish THEN computed_rows END AS stored_rows
FROM computed
