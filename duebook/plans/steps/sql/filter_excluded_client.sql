SELECT prestacion_id AS service_id, prestacion_alumno AS client_id FROM service_rows WHERE prestacion_alumno <> 522
