WITH positions AS (
    SELECT *, issue_date <= month_end AND (paid_date IS NULL OR paid_date > month_end) AS is_open
    FROM booked, month_ends
),
balances AS (
    SELECT os_id, month_end,
        coalesce(sum(amount) FILTER (last_day(issue_date) = month_end), 0)::DECIMAL(28, 2) AS billed,
        coalesce(sum(amount) FILTER (last_day(paid_date) = month_end), 0)::DECIMAL(28, 2) AS collected,
        coalesce(sum(amount) FILTER (is_open), 0)::DECIMAL(28, 2) AS open_amount,
        coalesce(sum(amount) FILTER (is_open AND month_end - issue_date > 45), 0)::DECIMAL(28, 2) AS overdue_amount,
        sum(amount) FILTER (month_end - issue_date BETWEEN 0 AND 89) AS recent
    FROM positions
    GROUP BY os_id, month_end
)
SELECT * EXCLUDE (recent), CASE WHEN recent > 0 THEN 90 * open_amount::DOUBLE / recent::DOUBLE END AS dso
FROM balances
