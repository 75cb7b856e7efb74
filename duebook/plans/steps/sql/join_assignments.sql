SELECT prestacion_id AS service_id, prestacion_fec_pase_activo AS activated, assignment_rows AS assignments,
    latest_end, earliest_start, gap_days
FROM service_gaps
