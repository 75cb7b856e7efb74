SELECT prestacion_id AS service_id, prestacion_fec_pase_activo AS activated
FROM service_rows
WHERE prestacion_estado = 1
