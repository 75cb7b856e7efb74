SELECT id, strict_issue_date AS issue_date, TIMESTAMP '2026-03-02 11:00:00' AS as_of, age_days FROM invoices
