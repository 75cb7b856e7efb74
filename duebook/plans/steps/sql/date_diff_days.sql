SELECT prestacion_id AS service_id, gap_days FROM service_gaps
