-- The title and the headers under which the accountants know each report.
WITH layouts(report, title, headers) AS (
    VALUES
        ('overdue_invoices', 'Alertas', [
            'ID_Factura', 'Importe', 'Fecha de fact.', 'Fecha envío OS', 'Días desde fecha de fact.', 'Estado',
            'Periodo', 'OS', 'Alumno', 'Anotación', 'Observaciones', 'Etiqueta']),
        ('pending_invoices', 'Alertas (todas)', [
            'ID_Factura', 'Importe', 'Fecha de fact.', 'Fecha envío OS', 'Días desde fecha de fact.', 'Estado',
            'Periodo', 'OS', 'Alumno', 'Observaciones', 'Etiqueta']),
        ('collected_on_time', 'Cobradas dentro de los 60 días', [
            'ID_Factura', 'Importe', 'Fecha de fact.', 'Fecha envío OS', 'Fecha de cobro', 'Estado',
            'Periodo', 'OS', 'Alumno', 'Anotación', 'Observaciones', 'Etiqueta']),
        ('unstaffed_services', 'Prestaciones sin PA > 60 días', [
            'PRESTACION ID', 'ALUMNO', 'FEC. DE ÚLTIMA BAJA', 'DÍAS SIN PA'])
),
written(report, cells) AS (
    SELECT 'overdue_invoices', [invoice_no, amount::TEXT, issue_date::TEXT, fec_envio_os, age_days::TEXT, status,
        period, payer, client, annotation, notes, tag]
    FROM pending_lines WHERE year(issue_date) IN (2025, 2026) AND age_days > 45
    UNION ALL
    SELECT 'pending_invoices', [invoice_no, amount::TEXT, issue_date::TEXT, fec_envio_os, age_days::TEXT, status,
        period, payer, client, notes, tag]
    FROM pending_lines
    UNION ALL
    SELECT 'collected_on_time', [invoice_no, amount::TEXT, cbtefch, fec_envio_os, cobro_fec, status,
        period, payer, client, annotation, notes, tag]
    FROM on_time_lines WHERE year(issue_date) IN (2025, 2026)
    UNION ALL
    SELECT 'unstaffed_services', [service_id::TEXT, client, last_end_date, gap_days::TEXT] FROM unstaffed
),
report_columns AS (
    SELECT report, generate_subscripts(headers, 1)::INT AS column_no, title, unnest(headers) AS header FROM layouts
)
SELECT report, column_no, title, header, count(cells) AS row_count,
    count(cells) FILTER (cells[column_no] IS NULL) AS null_cells,
    count(cells) FILTER (cells[column_no] = '') AS empty_cells
FROM report_columns LEFT JOIN written USING (report)
GROUP BY report, column_no, title, header
