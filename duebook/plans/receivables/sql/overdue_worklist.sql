SELECT os_id,
    row_number() OVER (PARTITION BY os_id ORDER BY amount DESC NULLS LAST, age_days DESC, id)::INT AS priority,
    id, invoice_no, amount, age_days, client, coalesce(tags, []) AS tags,
    count(*) OVER (PARTITION BY os_id) AS payer_overdue
FROM overdue LEFT JOIN tag_lists USING (id)
QUALIFY priority <= 20
