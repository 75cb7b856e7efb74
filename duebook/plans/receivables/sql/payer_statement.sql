WITH entries AS (
    SELECT os_id, issue_date AS entry_date, 'charge' AS kind, id, amount AS movement FROM booked
    UNION ALL SELECT os_id, paid_date, 'payment', id, -amount FROM booked WHERE paid_date IS NOT NULL
)
SELECT os_id, row_number() OVER account AS line_no, entry_date, kind, id, movement,
    (sum(movement) OVER account)::DECIMAL(28, 2) AS balance
FROM entries
WINDOW account AS (PARTITION BY os_id ORDER BY entry_date, kind = 'payment', id)
