WITH used AS (
    SELECT split_part(invoice_no, '-', 1)::INT AS series, split_part(invoice_no, '-', 2)::BIGINT AS serial,
        count(*) AS invoices
    FROM invoices
    WHERE regexp_full_match(invoice_no, '\d{1,5}-\d{1,8}')
    GROUP BY ALL
)
SELECT series, serial AS first_serial, serial AS last_serial, 'reused' AS kind, invoices FROM used WHERE invoices > 1
UNION ALL
SELECT series, serial + 1, lead(serial) OVER (PARTITION BY series ORDER BY serial) - 1 AS last_unused, 'gap', 0
FROM used
QUALIFY last_unused > serial
