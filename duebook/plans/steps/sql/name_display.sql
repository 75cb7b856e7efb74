SELECT prestacion_id AS service_id, client FROM service_rows
