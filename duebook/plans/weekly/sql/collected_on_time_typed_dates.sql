SELECT invoice_no, amount, issue_date, sent_date, paid_date, status, period, payer, client, annotation, notes, tag
FROM typed_report_lines
WHERE upper(strip_accents(status)) IN ('COBRADA TOTAL', 'COBRADA PARCIAL')
    AND year(issue_date) IN (2025, 2026) AND paid_date - sent_date BETWEEN 0 AND 60
