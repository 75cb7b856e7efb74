SELECT id, invoice_no, amount, issue_date, fec_envio_os AS sent_date,
    (DATE '2026-06-01' - issue_date)::INT AS age_days, status, period, os_nombre AS payer, client, notes,
    etiqueta AS tag
FROM final_invoices
JOIN v_os USING (os_id)
JOIN service_rows USING (prestacion_id)
LEFT JOIN v_etiquetas_facturas ON comprobante_id = id
WHERE is_pending AND strict_issue_date IS NOT NULL
