SELECT prestacion_id AS service_id, prestipo_nombre_corto AS service_type
FROM service_rows
WHERE plain_type <> 'TERAPIAS'
