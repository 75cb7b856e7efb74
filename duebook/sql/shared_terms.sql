-- Each invoice as the view holds it, with a null cambio_id, and as each different change leaves it.
versions AS NOT MATERIALIZED (
    SELECT *,
        nrocomprobante AS invoice_no,
        imptotal AS amount,
        factura_cobro_descrip AS status,
        mes_anio AS period,
        factura_obs AS notes,
        upper(strip_accents(factura_cobro_descrip)) AS plain_status,
        operacion IS NOT DISTINCT FROM 'D' AS is_deleted,
        coalesce(plain_status = 'PENDIENTE', false) AND NOT is_deleted AS is_pending,
        coalesce(plain_status IN ('COBRADA TOTAL', 'COBRADA PARCIAL'), false) AND NOT is_deleted AS is_collected,
        CASE WHEN ltrim(cbtefch, ' ') NOT LIKE '0000%'
            THEN try_cast(regexp_extract(cbtefch, '^ *(\d{4}-\d\d?-\d\d?)', 1) AS DATE) END AS issue_date,
        CASE WHEN ltrim(fec_envio_os, ' ') NOT LIKE '0000%'
            THEN try_cast(regexp_extract(fec_envio_os, '^ *(\d{4}-\d\d?-\d\d?)', 1) AS DATE) END AS sent_date,
        CASE WHEN ltrim(cobro_fec, ' ') NOT LIKE '0000%'
            THEN try_cast(regexp_extract(cobro_fec, '^ *(\d{4}-\d\d?-\d\d?)', 1) AS DATE) END AS paid_date,
        CASE WHEN regexp_full_match(cbtefch, '\d{4}-\d\d?-\d\d?') THEN issue_date END AS strict_issue_date,
        (DATE '2026-03-02' - strict_issue_date)::INT AS age_days,
        (paid_date - sent_date)::INT AS days_to_pay,
        regexp_full_match(mes_anio, '(0[1-9]|1[0-2])-\d{4}') AS has_period
    FROM (SELECT * FROM v_comprobantes UNION ALL BY NAME SELECT DISTINCT * FROM comprobantes_cambios)
),
invoices AS (SELECT * FROM versions WHERE cambio_id IS NULL),
changes AS (SELECT * FROM versions WHERE cambio_id IS NOT NULL),
-- A version that held for some time, which one replaced in the same instant did not.
held_versions AS (
    SELECT *, coalesce(cambio_ts, TIMESTAMP '-infinity') AS held_from,
        lead(cambio_ts, 1, TIMESTAMP 'infinity') OVER (PARTITION BY id ORDER BY cambio_ts NULLS FIRST, cambio_id)
            AS held_until
    FROM versions
    QUALIFY held_from < held_until
),
final_invoices AS (SELECT * FROM held_versions WHERE held_until = TIMESTAMP 'infinity' AND NOT is_deleted),
service_rows AS (
    SELECT *,
        coalesce(alumno_apellido, 'None') || ', ' || coalesce(alumno_nombre, 'None') AS client,
        upper(strip_accents(prestipo_nombre_corto)) AS plain_type,
        coalesce(trim(plain_type, ' '), '') AS service_type
    FROM v_prestaciones
),
services AS (SELECT DISTINCT * FROM service_rows),
invoice_tags AS (
    SELECT DISTINCT comprobante_id AS id, trim(upper(strip_accents(etiqueta)), ' ') AS tag
    FROM v_etiquetas_facturas
    WHERE tag <> ''
),
tag_lists AS (
    SELECT comprobante_id AS id, list(DISTINCT etiqueta ORDER BY etiqueta) AS tags
    FROM v_etiquetas_facturas
    WHERE etiqueta IS NOT NULL
    GROUP BY ALL
),
-- An invoice once for each row of its service and each of its tag rows.
report_lines AS (
    SELECT invoices.*, os_nombre AS payer, alumno_nombre, alumno_apellido, client, '' AS annotation, etiqueta AS tag
    FROM invoices
    JOIN v_os USING (os_id)
    JOIN service_rows USING (prestacion_id)
    LEFT JOIN v_etiquetas_facturas ON comprobante_id = id
),
typed_report_lines AS (
    SELECT nrocomprobante AS invoice_no, imptotal AS amount, cbtefch, cbtefch::DATE AS issue_date,
        fec_envio_os AS sent_date, cobro_fec::DATE AS paid_date, factura_cobro_descrip AS status, mes_anio AS period,
        os_nombre AS payer, client, '' AS annotation, factura_obs AS notes, etiqueta AS tag
    FROM v_comprobantes_dt
    JOIN v_os USING (os_id)
    JOIN service_rows USING (prestacion_id)
    LEFT JOIN v_etiquetas_facturas ON comprobante_id = id
),
pending_lines AS (SELECT * FROM report_lines WHERE is_pending AND strict_issue_date IS NOT NULL),
on_time_lines AS (SELECT * FROM report_lines WHERE is_collected AND days_to_pay BETWEEN 0 AND 60),
-- A pending invoice of a known payer and service, once.
pending AS (
    SELECT invoices.*, os_nombre AS payer, prestacion_alumno AS client_id, client
    FROM invoices JOIN v_os USING (os_id) JOIN services USING (prestacion_id)
    WHERE is_pending AND strict_issue_date IS NOT NULL
),
overdue AS (SELECT * FROM pending WHERE year(issue_date) IN (2025, 2026) AND age_days > 45),
booked AS (
    SELECT id, os_id, amount, issue_date, CASE WHEN is_collected THEN paid_date END AS paid_date
    FROM invoices
    WHERE os_id IS NOT NULL AND amount IS NOT NULL AND issue_date IS NOT NULL
        AND (is_pending OR is_collected AND invoices.paid_date >= issue_date)
),
payments AS (SELECT * FROM invoices WHERE is_collected AND os_id IS NOT NULL AND days_to_pay >= 0),
month_ends AS (
    SELECT last_day(month_start) AS month_end
    FROM generate_series(DATE '2025-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS months(month_start)
),
-- An invoice that is open at a month end, with its band then and a month later.
band_moves AS (
    SELECT os_id, amount, month_end, last_day(month_end + 1) AS next_end,
        CASE WHEN month_end - issue_date <= 45 THEN '0-45' WHEN month_end - issue_date <= 90 THEN '46-90'
            WHEN month_end - issue_date <= 180 THEN '91-180' ELSE 'over_180' END AS from_band,
        CASE WHEN paid_date <= next_end THEN 'paid'
            WHEN next_end - issue_date <= 45 THEN '0-45' WHEN next_end - issue_date <= 90 THEN '46-90'
            WHEN next_end - issue_date <= 180 THEN '91-180' ELSE 'over_180' END AS to_band
    FROM booked JOIN month_ends ON issue_date <= month_end AND (paid_date IS NULL OR paid_date > month_end)
    WHERE month_end <= DATE '2026-01-31'
),
assignments AS (
    SELECT DISTINCT asignpa_prest AS service_id, asignpa_fec1 AS first_day,
        coalesce(asignpa_pa_fec_baja, DATE 'infinity') AS final_day
    FROM v_asignaciones_pa
    WHERE service_id IS NOT NULL AND first_day <= final_day
),
assignment_summaries AS (
    SELECT asignpa_prest AS prestacion_id, count(*) AS assignment_rows, max(asignpa_pa_fec_baja) AS latest_end,
        min(asignpa_fec1) AS earliest_start
    FROM v_asignaciones_pa
    WHERE asignpa_prest IS NOT NULL
    GROUP BY ALL
),
service_gaps AS (
    SELECT *, (DATE '2026-03-02' - coalesce(latest_end, prestacion_fec_pase_activo))::INT AS gap_days
    FROM services LEFT JOIN assignment_summaries USING (prestacion_id)
),
unstaffed AS (
    SELECT prestacion_id AS service_id, prestacion_alumno AS client_id,
        alumno_apellido || ', ' || alumno_nombre AS client,
        strftime(coalesce(latest_end, earliest_start), '%d-%m-%Y') AS last_end_date, gap_days
    FROM service_gaps
    WHERE gap_days > 60 AND prestacion_estado = 1 AND prestacion_pa IS NULL
        AND prestacion_alumno <> 522 AND plain_type <> 'TERAPIAS'
),
-- A row that one of the four reports could list, with what decides whether a given run does.
report_candidates AS (
    SELECT 'overdue_invoices' AS report, year(issue_date) AS issue_year, age_days AS days FROM pending_lines
    UNION ALL SELECT 'pending_invoices', NULL, NULL FROM pending_lines
    UNION ALL SELECT 'collected_on_time', year(issue_date), NULL FROM on_time_lines WHERE issue_date IS NOT NULL
    UNION ALL SELECT 'unstaffed_services', NULL, gap_days FROM unstaffed
),
reports(report, opens_gate) AS (
    VALUES ('overdue_invoices', true), ('pending_invoices', false),
        ('collected_on_time', true), ('unstaffed_services', false)
)
