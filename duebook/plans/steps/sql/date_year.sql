SELECT id, cbtefch AS issued, year(issue_date)::INT AS issue_year FROM invoices
