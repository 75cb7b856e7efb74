SELECT 'overdue_invoices' AS report, 'Alertas' AS title, count(*) AS items,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, avg(age_days) AS mean_days, max(age_days) AS max_days
FROM overdue
UNION ALL
SELECT 'pending_invoices', 'Alertas (todas)', count(*), coalesce(sum(amount), 0)::DECIMAL(28, 2),
    avg(age_days), max(age_days)
FROM pending
UNION ALL
SELECT 'collected_on_time', 'Cobradas dentro de los 60 días', count(*), coalesce(sum(amount), 0)::DECIMAL(28, 2),
    avg(days_to_pay), max(days_to_pay)
FROM payments JOIN v_os USING (os_id) JOIN services USING (prestacion_id)
WHERE year(issue_date) IN (2025, 2026) AND days_to_pay <= 60
UNION ALL
SELECT 'unstaffed_services', 'Prestaciones sin PA > 60 días', count(*), NULL, avg(gap_days), max(gap_days)
FROM unstaffed
