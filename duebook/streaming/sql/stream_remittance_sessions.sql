WITH postings AS (
    SELECT os_id, cambio_ts, amount,
        cambio_ts > lag(cambio_ts) OVER (PARTITION BY os_id ORDER BY cambio_ts) + INTERVAL 30 MINUTE AS opens
    FROM changes
    WHERE recibido_ts <= cambio_ts + INTERVAL 72 HOUR
        AND is_collected AND os_id IS NOT NULL AND paid_date = cambio_ts::DATE
)
SELECT os_id, min(cambio_ts) AS first_ts, max(cambio_ts) AS last_ts, count(*) AS postings,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY os_id ORDER BY cambio_ts) AS sitting FROM postings)
GROUP BY os_id, sitting
