WITH worked AS (
    SELECT DISTINCT service_id, prestacion_alumno AS client_id, unnest(generate_series(
        greatest(first_day, DATE '2025-01-01'), least(final_day, DATE '2026-01-31'), INTERVAL 1 DAY)) AS worked_day
    FROM assignments JOIN services ON service_id = prestacion_id
),
billed AS (
    SELECT prestacion_id, mes_anio FROM invoices WHERE plain_status IS DISTINCT FROM 'ANULADA'
    UNION
    SELECT prestacion_id, mes_anio FROM v_comprobantes_dt
    WHERE upper(strip_accents(factura_cobro_descrip)) IS DISTINCT FROM 'ANULADA'
)
SELECT service_id, date_trunc('month', worked_day)::DATE AS month_start, client_id, count(*)::INT AS staffed_days
FROM worked ANTI JOIN billed ON service_id = prestacion_id AND mes_anio = strftime(worked_day, '%m-%Y')
GROUP BY ALL
