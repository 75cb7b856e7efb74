SELECT status AS spelling,
    CASE WHEN is_pending OR is_collected THEN plain_status END AS matched,
    CASE WHEN tidied <> plain_status AND tidied IN ('PENDIENTE', 'COBRADA TOTAL', 'COBRADA PARCIAL')
        THEN tidied END AS near_miss,
    count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT *, regexp_replace(trim(plain_status, ' '), ' +', ' ', 'g') AS tidied FROM invoices)
GROUP BY ALL
