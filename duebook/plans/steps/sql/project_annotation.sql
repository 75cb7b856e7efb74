SELECT invoice_no, amount, cbtefch AS issued, fec_envio_os AS sent, status, period, payer,
    alumno_nombre AS first_name, alumno_apellido AS surname, notes, tag, annotation
FROM report_lines
WHERE is_pending
