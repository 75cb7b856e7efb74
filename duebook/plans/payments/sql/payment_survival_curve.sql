WITH observed AS (
    SELECT os_id, is_collected, if(is_pending, DATE '2026-03-02' - sent_date, days_to_pay)::INT AS days
    FROM invoices
    WHERE os_id IS NOT NULL AND sent_date <= DATE '2026-03-02'
        AND (is_pending OR is_collected AND paid_date BETWEEN sent_date AND DATE '2026-03-02')
),
steps AS (
    SELECT os_id, days AS days_since_sent,
        sum(count(*)) OVER (PARTITION BY os_id ORDER BY days DESC)::BIGINT AS at_risk,
        count(*) FILTER (is_collected) AS paid
    FROM observed
    GROUP BY os_id, days
)
SELECT *, product(1 - paid / at_risk) OVER (PARTITION BY os_id ORDER BY days_since_sent) AS still_unpaid
FROM steps
WHERE paid > 0
