SELECT id, invoice_no, os_nombre AS payer, amount, sent_date, sent_date + 60 AS deadline, paid_date,
    days_to_pay - 60 AS days_late
FROM invoices JOIN v_os USING (os_id) JOIN services USING (prestacion_id)
WHERE is_collected AND year(issue_date) IN (2025, 2026) AND days_to_pay > 60
