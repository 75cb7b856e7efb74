SELECT v_os.os_id, os_nombre AS payer, count(id) AS pending_invoices,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS pending_amount
FROM v_os LEFT JOIN final_invoices ON final_invoices.os_id = v_os.os_id AND is_pending
GROUP BY ALL
