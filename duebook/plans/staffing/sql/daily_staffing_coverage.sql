WITH service_days AS (
    SELECT prestacion_id, service_type, prestacion_fec_pase_activo AS activated,
        unnest(generate_series(DATE '2025-01-01', DATE '2026-03-02', INTERVAL 1 DAY))::DATE AS calendar_day
    FROM services
    WHERE prestacion_estado = 1 AND prestacion_fec_pase_activo IS NOT NULL
),
counted AS (
    SELECT service_type, calendar_day, count(*) FILTER (activated <= calendar_day) AS services,
        count(*) FILTER (activated <= calendar_day AND EXISTS (
            SELECT 1 FROM assignments WHERE service_id = prestacion_id AND calendar_day BETWEEN first_day AND final_day
        )) AS staffed
    FROM service_days
    GROUP BY service_type, calendar_day
)
SELECT *, staffed / nullif(services, 0) AS coverage FROM counted
