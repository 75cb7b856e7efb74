SELECT prestacion_id AS service_id, strftime(coalesce(latest_end, earliest_start), '%d-%m-%Y') AS last_end_date
FROM service_gaps
