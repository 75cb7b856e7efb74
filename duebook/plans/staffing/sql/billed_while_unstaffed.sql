WITH billed AS (
    SELECT id, prestacion_id, period, amount,
        try_cast(period[4:] || '-' || period[:2] || '-01' AS DATE) AS month_start, last_day(month_start) AS month_end
    FROM invoices JOIN services USING (prestacion_id)
    WHERE (is_pending OR is_collected) AND has_period AND period NOT LIKE '%0000'
        AND plain_type <> 'TERAPIAS' AND prestacion_alumno <> 522
)
SELECT id, prestacion_id AS service_id, period, amount,
    max(final_day) FILTER (final_day < month_start) AS previous_end,
    min(first_day) FILTER (first_day > month_end) AS next_start
FROM billed LEFT JOIN assignments ON assignments.service_id = prestacion_id
GROUP BY id, prestacion_id, period, amount
HAVING count(*) FILTER (first_day <= month_end AND final_day >= month_start) = 0
