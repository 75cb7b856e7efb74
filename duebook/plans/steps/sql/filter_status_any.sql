SELECT id, status FROM invoices WHERE is_collected
