SELECT invoice_no, amount, cbtefch AS issued, fec_envio_os AS sent, cobro_fec AS paid, status, period, payer,
    alumno_nombre AS first_name, alumno_apellido AS surname, notes, tag
FROM on_time_lines
WHERE year(issue_date) IN (2025, 2026)
