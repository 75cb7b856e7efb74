WITH centred AS (
    SELECT id, service_type, period, amount, count(*) OVER peers AS peer_count,
        quantile_disc(amount, 0.5) OVER peers AS median_amount
    FROM invoices JOIN services USING (prestacion_id)
    WHERE amount > 0 AND has_period
    WINDOW peers AS (PARTITION BY service_type, period)
)
SELECT id, service_type, period, amount, median_amount,
    quantile_disc(abs(amount - median_amount), 0.5) OVER (PARTITION BY service_type, period)::DECIMAL(18, 2)
        AS deviation
FROM centred
WHERE peer_count >= 10
QUALIFY deviation > 0 AND abs(amount - median_amount) > 5 * deviation::DECIMAL(28, 2)
