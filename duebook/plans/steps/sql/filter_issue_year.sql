SELECT id, cbtefch AS issued FROM invoices WHERE year(issue_date) IN (2025, 2026)
