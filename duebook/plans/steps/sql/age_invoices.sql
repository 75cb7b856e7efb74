SELECT invoice_no, amount, issue_date, fec_envio_os AS sent_date, age_days, status, period, payer, client, notes, tag
FROM pending_lines
