SELECT invoice_no, amount, issue_date, fec_envio_os AS sent_date, (DATE '2026-06-01' - issue_date)::INT AS age_days,
    status, period, os_nombre AS payer, client, '' AS annotation, notes, etiqueta AS tag
FROM held_versions
JOIN v_os USING (os_id)
JOIN service_rows USING (prestacion_id)
LEFT JOIN v_etiquetas_facturas ON comprobante_id = id
WHERE held_from <= TIMESTAMP '2026-06-01 11:00:00' AND held_until > TIMESTAMP '2026-06-01 11:00:00'
    AND is_pending AND year(strict_issue_date) IN (2025, 2026) AND DATE '2026-06-01' - issue_date > 45
