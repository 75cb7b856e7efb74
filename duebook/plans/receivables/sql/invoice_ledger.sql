WITH both_views AS (
    SELECT 'v_comprobantes' AS source_view, id, invoice_no, amount, issue_date, sent_date, paid_date, status, os_id,
        prestacion_id
    FROM invoices
    UNION ALL
    SELECT 'v_comprobantes_dt', id, nrocomprobante, imptotal, cbtefch::DATE, fec_envio_os, cobro_fec::DATE,
        factura_cobro_descrip, os_id, prestacion_id
    FROM v_comprobantes_dt
)
SELECT source_view, id, invoice_no, amount, issue_date, sent_date, paid_date, upper(strip_accents(status)) AS status,
    os_id, os_nombre AS payer, prestacion_id AS service_id, client, coalesce(tags, []) AS tags
FROM both_views
LEFT JOIN v_os USING (os_id)
LEFT JOIN services USING (prestacion_id)
LEFT JOIN tag_lists USING (id)
