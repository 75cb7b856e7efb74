SELECT prestacion_id AS service_id, gap_days FROM service_gaps WHERE gap_days > 60 ORDER BY gap_days, service_id
