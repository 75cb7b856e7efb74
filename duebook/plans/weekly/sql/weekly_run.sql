WITH counts AS (
    SELECT
        count(*) FILTER (is_pending AND year(issue_date) IN (2025, 2026)) AS pending_in_years,
        count(*) FILTER (is_pending) AS pending_all,
        count(*) FILTER (is_pending AND year(issue_date) IN (2025, 2026) AND age_days > 45) AS overdue,
        count(*) FILTER (is_pending AND strict_issue_date IS NOT NULL) AS pending,
        count(*) FILTER (is_collected AND year(issue_date) IN (2025, 2026) AND days_to_pay BETWEEN 0 AND 60)
            AS collected,
        (SELECT count(*) FROM unstaffed) AS unstaffed,
        count(*) FILTER (is_pending AND cbtefch <> '' AND strict_issue_date IS NULL) AS rejected
    FROM report_lines
)
SELECT DATE '2026-03-02' AS run_date, *, overdue + collected > 0 AS publish
FROM counts
