SELECT id, invoice_no, os_id, payer, amount, age_days,
    CASE WHEN fec_envio_os <> '' THEN 'unreadable_date' ELSE 'never_sent' END AS cause
FROM overdue
WHERE sent_date IS NULL
