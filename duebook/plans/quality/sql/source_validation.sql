WITH checks(rule_name, checked_rows, failed_rows) AS (
    SELECT 'unknown_payer', count(*), count(*) FILTER (os_id IS NULL OR os_id NOT IN (SELECT os_id FROM v_os))
    FROM invoices
    UNION ALL
    SELECT 'unknown_service', count(*),
        count(*) FILTER (prestacion_id IS NULL OR prestacion_id NOT IN (SELECT prestacion_id FROM services))
    FROM invoices
    UNION ALL SELECT 'bad_amount', count(*), count(*) FILTER (amount IS NULL OR amount <= 0) FROM invoices
    UNION ALL SELECT 'no_issue_date', count(*), count(*) FILTER (issue_date IS NULL) FROM invoices
    UNION ALL SELECT 'sent_before_issue', count(*), count(*) FILTER (sent_date < issue_date) FROM invoices
    UNION ALL SELECT 'paid_before_sent', count(*), count(*) FILTER (paid_date < sent_date) FROM invoices
    UNION ALL SELECT 'collected_undated', count(*), count(*) FILTER (is_collected AND paid_date IS NULL) FROM invoices
    UNION ALL
    SELECT 'orphan_tag', count(*), count(*) FILTER (
        comprobante_id IS NULL
        OR comprobante_id NOT IN (SELECT id FROM v_comprobantes UNION SELECT id FROM v_comprobantes_dt))
    FROM v_etiquetas_facturas
    UNION ALL
    SELECT 'repeated_tag', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM v_etiquetas_facturas))
    FROM v_etiquetas_facturas
    UNION ALL SELECT 'repeated_service', count(*), count(*) - (SELECT count(*) FROM services) FROM v_prestaciones
    UNION ALL
    SELECT 'orphan_assignment', count(*),
        count(*) FILTER (asignpa_prest IS NULL OR asignpa_prest NOT IN (SELECT prestacion_id FROM services))
    FROM v_asignaciones_pa
    UNION ALL
    SELECT 'ends_before_start', count(*), count(*) FILTER (asignpa_pa_fec_baja < asignpa_fec1) FROM v_asignaciones_pa
)
SELECT * FROM checks
