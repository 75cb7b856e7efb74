WITH ranked AS (
    SELECT client_id, count(*) AS invoices, sum(amount)::DECIMAL(28, 2) AS owed,
        row_number() OVER by_size AS place, sum(sum(amount)) OVER by_size AS so_far, sum(sum(amount)) OVER () AS debt
    FROM overdue
    WHERE amount > 0 AND client_id IS NOT NULL
    GROUP BY client_id
    WINDOW by_size AS (ORDER BY sum(amount) DESC, client_id)
)
SELECT client_id, invoices, owed AS amount, place, so_far::DOUBLE / debt::DOUBLE AS running_share,
    CASE WHEN (so_far - owed) * 100 < debt * 80 THEN 'A' WHEN (so_far - owed) * 100 < debt * 95 THEN 'B' ELSE 'C' END
        AS tier
FROM ranked
