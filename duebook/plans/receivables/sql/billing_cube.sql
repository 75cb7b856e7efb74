SELECT grouping(os_id, issue_year, service_type)::INT AS rolled_up, os_id, issue_year, service_type,
    count(*) AS invoices, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS billed,
    coalesce(sum(amount) FILTER (is_pending), 0)::DECIMAL(28, 2) AS pending_amount,
    count(DISTINCT prestacion_alumno) AS clients
FROM (SELECT *, year(issue_date)::INT AS issue_year FROM invoices WHERE is_pending OR is_collected)
JOIN v_os USING (os_id)
JOIN services USING (prestacion_id)
GROUP BY CUBE (os_id, issue_year, service_type)
HAVING count(*) > 0
