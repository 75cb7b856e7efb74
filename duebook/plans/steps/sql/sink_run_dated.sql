SELECT DATE '2026-03-02' AS run_date, invoice_no, amount, issue_date, fec_envio_os AS sent_date, age_days, status,
    period, payer, client, annotation, notes, tag
FROM pending_lines
WHERE year(issue_date) IN (2025, 2026) AND age_days > 45
