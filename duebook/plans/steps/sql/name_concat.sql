SELECT prestacion_id AS service_id, alumno_apellido || ', ' || alumno_nombre AS client FROM service_rows
