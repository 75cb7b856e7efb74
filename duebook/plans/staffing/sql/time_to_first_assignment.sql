WITH waits AS (
    SELECT prestacion_fec_pase_activo AS activated, service_type,
        CASE WHEN earliest_start <= DATE '2026-03-02' THEN greatest(earliest_start - activated, 0) END AS wait_days
    FROM service_gaps
    WHERE activated <= DATE '2026-03-02'
)
SELECT date_trunc('month', activated)::DATE AS activation_month, service_type, count(*) AS services,
    count(wait_days) AS assigned, avg(wait_days) AS mean_wait_days, max(wait_days)::INT AS max_wait_days,
    count(*) FILTER (wait_days > 60 OR wait_days IS NULL AND DATE '2026-03-02' - activated > 60) AS waited_over_60
FROM waits
GROUP BY ALL
