SELECT invoice_no, cbtefch AS raw_value,
    CASE WHEN issue_date IS NULL THEN 'unreadable_issue_date' ELSE 'text_beside_issue_date' END AS reason
FROM report_lines
WHERE is_pending AND cbtefch <> '' AND strict_issue_date IS NULL
