WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM v_os WHERE v_os.os_id = invoices.os_id) AS payer_rows,
        (SELECT count(*) FROM v_prestaciones AS known WHERE known.prestacion_id = invoices.prestacion_id) AS copies,
        (SELECT count(*) FROM v_etiquetas_facturas WHERE comprobante_id = id) AS tag_rows
    FROM invoices
)
SELECT id,
    CASE
        WHEN NOT is_pending THEN 'not_pending'
        WHEN payer_rows = 0 THEN 'unknown_payer'
        WHEN copies = 0 THEN 'unknown_service'
        WHEN coalesce(cbtefch, '') = '' THEN 'no_date'
        WHEN strict_issue_date IS NULL THEN 'bad_date'
        WHEN year(issue_date) NOT IN (2025, 2026) THEN 'other_year'
        WHEN age_days <= 45 THEN 'not_due'
        ELSE 'reported'
    END AS reason,
    CASE WHEN reason = 'reported' THEN copies * greatest(tag_rows, 1) ELSE 0 END AS report_rows
FROM counted
