WITH cells(column_name, entered, day_read) AS (
    SELECT 'cbtefch', cbtefch, issue_date FROM invoices
    UNION ALL SELECT 'fec_envio_os', fec_envio_os, sent_date FROM invoices
    UNION ALL SELECT 'cobro_fec', cobro_fec, paid_date FROM invoices
)
SELECT column_name,
    CASE
        WHEN entered IS NULL THEN 'missing'
        WHEN entered = '' THEN 'empty'
        WHEN day_read IS NULL THEN 'unreadable'
        WHEN regexp_full_match(entered, '\d{4}-\d\d?-\d\d?') THEN 'strict'
        ELSE 'lenient_only'
    END AS verdict,
    count(*) AS invoices, count(DISTINCT entered) AS distinct_values,
    min(day_read) AS first_date, max(day_read) AS last_date
FROM cells
GROUP BY ALL
