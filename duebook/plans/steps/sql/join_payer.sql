SELECT id, os_id, os_nombre AS payer FROM invoices JOIN v_os USING (os_id)
