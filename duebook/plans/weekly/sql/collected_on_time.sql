SELECT invoice_no, amount, cbtefch AS issue_date, fec_envio_os AS sent_date, cobro_fec AS paid_date, status, period,
    payer, client, annotation, notes, tag
FROM on_time_lines
WHERE year(on_time_lines.issue_date) IN (2025, 2026)
