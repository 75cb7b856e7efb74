SELECT prestacion_id AS service_id, coalesce(latest_end, prestacion_fec_pase_activo) AS counted_from,
    coalesce(latest_end, earliest_start) AS shown
FROM service_gaps
