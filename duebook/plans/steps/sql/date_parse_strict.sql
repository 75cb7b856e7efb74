SELECT id, cbtefch AS issued, strict_issue_date AS issue_date FROM invoices
