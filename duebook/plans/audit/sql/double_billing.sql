SELECT id, min(id) OVER charge AS original_id, os_id, prestacion_id AS service_id, period, amount,
    count(*) OVER charge AS group_size,
    coalesce(invoice_no = first_value(invoice_no) OVER (charge ORDER BY id), false) AS same_number
FROM invoices
WHERE (is_pending OR is_collected) AND amount > 0 AND os_id IS NOT NULL AND prestacion_id IS NOT NULL AND has_period
WINDOW charge AS (PARTITION BY os_id, prestacion_id, period, amount)
QUALIFY id <> original_id
