SELECT invoice_no, amount, issue_date, sent_date,
    (DATE '2026-03-02' - issue_date - (cbtefch::TIME > TIME '11:00:00')::INT)::INT AS age_days,
    status, period, payer, client, notes, tag,
    age_days > 45 AND year(issue_date) IN (2025, 2026) AS overdue
FROM typed_report_lines
WHERE upper(strip_accents(status)) = 'PENDIENTE' AND cbtefch IS NOT NULL
