SELECT *, overdue + collected > 0 AS publish
FROM (
    SELECT DATE '2026-03-02' AS run_date,
        (SELECT count(*) FROM pending_lines WHERE year(issue_date) IN (2025, 2026) AND age_days > 45) AS overdue,
        (SELECT count(*) FROM on_time_lines WHERE year(issue_date) IN (2025, 2026)) AS collected
)
