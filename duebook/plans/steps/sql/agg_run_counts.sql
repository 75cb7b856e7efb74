SELECT DATE '2026-03-02' AS run_date,
    (SELECT count(*) FROM report_lines WHERE is_pending AND year(issue_date) IN (2025, 2026)) AS pending_in_years,
    (SELECT count(*) FROM report_lines WHERE is_pending) AS pending_all,
    (SELECT count(*) FROM on_time_lines WHERE year(issue_date) IN (2025, 2026)) AS collected,
    (SELECT count(*) FROM unstaffed) AS unstaffed
