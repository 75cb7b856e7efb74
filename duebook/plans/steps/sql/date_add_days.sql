SELECT id, sent_date, sent_date + 60 AS deadline FROM invoices
