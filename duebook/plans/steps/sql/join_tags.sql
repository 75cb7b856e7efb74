SELECT id, amount, etiqueta AS tag FROM invoices LEFT JOIN v_etiquetas_facturas ON comprobante_id = id
