SELECT id, prestacion_id AS service_id, alumno_nombre AS first_name, alumno_apellido AS surname
FROM invoices JOIN service_rows USING (prestacion_id)
